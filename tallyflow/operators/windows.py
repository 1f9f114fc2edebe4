"""Time windows, empty-window filling and per-group top-k.

Windows are ``[start, start + size)`` with starts at multiples of the slide
from the Unix epoch, as ``window()`` computes them. A row belongs to every
window holding its time, so a sliding window copies each row ``size / slide``
times before the partial aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNITS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}

# Window starts generated per task when filling empty windows; bounds per-row explode size.
FILL_CHUNK = 4096


def micros(duration: str) -> int:
    """Microseconds in a duration such as ``'12 seconds'`` or ``'1 hour'``."""
    amount, unit = duration.split()
    return int(amount) * _UNITS[unit.rstrip("s")]


def time_window(ts: str | Column, size: str, slide: str | None = None) -> Column:
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.window(col, size, slide) if slide else F.window(col, size)


def window_agg(
    df: DataFrame,
    ts: str,
    size: str,
    slide: str | None,
    keys: Sequence[str],
    aggs: Sequence[Column],
) -> DataFrame:
    """Aggregate per window and key; empty windows produce no row.

    Works on a streaming DataFrame as well. The output has ``window_start`` and
    ``window_end`` first, then the keys and the aggregates.
    """
    grouped = df.groupBy(time_window(ts, size, slide).alias("w"), *keys).agg(*aggs)
    return grouped.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        *keys,
        *[c for c in grouped.columns if c not in ("w", *keys)],
    )


def first_window_start(ts: Column, size: str, slide: str) -> Column:
    """Start of the earliest sliding window that holds ``ts``."""
    s, z = micros(slide), micros(size)
    m = F.unix_micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(s)) - F.lit(z - s))


def last_window_start(ts: Column, slide: str) -> Column:
    """Start of the window that begins at ``ts`` rounded down to the slide."""
    s = micros(slide)
    m = F.unix_micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(s)))


def fill_empty_windows(
    values: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    value: str,
    size: str,
    slide: str,
) -> DataFrame:
    """One row per key and window start from ``first`` to ``last``, zero where empty.

    ``spans`` holds ``keys``, ``first`` and ``last`` window starts; ``values``
    holds ``keys``, ``window_start`` and ``value``. Window starts are generated
    in two steps, chunks per key and then starts within each chunk after a
    shuffle on the chunk, so no task expands a long span alone. The counts join
    the grid on key and start, an equi-join.
    """
    s, z = micros(slide), micros(size)
    chunk = s * FILL_CHUNK
    k = [F.col(c) for c in keys]
    first = F.unix_micros(F.col("first"))
    last = F.unix_micros(F.col("last"))
    chunks = spans.select(
        *k,
        "first",
        "last",
        F.explode(F.sequence(F.floor(first / chunk), F.floor(last / chunk))).alias("chunk"),
    ).repartition(*k, "chunk")
    lo = F.greatest(first, F.col("chunk") * chunk)
    hi = F.least(last, F.col("chunk") * chunk + (chunk - s))
    grid = chunks.select(
        *k, F.explode(F.sequence(lo, hi, F.lit(s))).alias("start_us")
    ).select(
        *k,
        F.timestamp_micros("start_us").alias("window_start"),
        F.timestamp_micros(F.col("start_us") + F.lit(z)).alias("window_end"),
    )
    filled = grid.join(values.select(*keys, "window_start", value), [*keys, "window_start"], "left")
    return filled.select(
        "window_start",
        "window_end",
        *keys,
        F.coalesce(F.col(value), F.lit(0)).cast("bigint").alias(value),
    )


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    k: int,
    order: Sequence[Column],
    rank: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with a 1-based ``rank``.

    The ``rank <= k`` filter over ``row_number`` lets Spark keep only the top
    ``k`` rows per group inside each task before the shuffle, so a group with
    a large share of the rows sends at most ``k`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
