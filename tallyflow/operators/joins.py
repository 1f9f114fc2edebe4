"""Joins: stop-list exclusion, lookups against static tables, and time-bounded joins.

A side is broadcast only when its size is known to be small: either Catalyst's
own size estimate is under ``spark.sql.autoBroadcastJoinThreshold`` (it then
picks a broadcast by itself) or a bounded count taken here proves it. Beyond
the bound the join falls back to a shuffled join, so a lookup table that grows
with the data never has to fit in one executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of rows a list such as a stop list may have to be broadcast by hand.
BROADCAST_ROW_LIMIT = 100_000


def has_at_most(df: DataFrame, rows: int) -> bool:
    """True when ``df`` has no more than ``rows`` rows; counts at most ``rows + 1`` on the executors."""
    return df.limit(rows + 1).count() <= rows


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only when the row count is proven to be within ``rows``."""
    return F.broadcast(df) if has_at_most(df, rows) else df


def exclude_words(
    df: DataFrame, stop: DataFrame, col: str = "word", stop_col: str = "word"
) -> DataFrame:
    """Drop rows whose ``col`` equals a stop word exactly (case- and space-sensitive).

    Duplicated stop words and duplicated rows are fine: this is an anti-join,
    not a set difference, so kept rows keep their multiplicity.
    """
    words = stop.select(F.col(stop_col).alias("__stop")).where(F.col("__stop").isNotNull())
    words = broadcast_if_small(words.dropDuplicates())
    return df.join(words, F.col(col) == F.col("__stop"), "left_anti")


# Buckets each key is spread over when a streaming lookup join cannot broadcast.
LOOKUP_SALT = 16


def enrich(
    facts: DataFrame,
    lookup: DataFrame,
    on: str,
    how: str = "left",
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
    salt: int | None = None,
) -> DataFrame:
    """Attach lookup columns to every fact row by an equal key, keeping the key once.

    ``lookup`` holds at most one row per key (a dimension such as cards).

    * When a bounded count proves it small, it is broadcast.
    * Otherwise a batch join is shuffled on the key and adaptive execution
      splits the partitions of busy keys (``spark.sql.adaptive.skewJoin``).
    * A streaming ``facts`` gets no adaptive execution, so both sides are
      shuffled on the key plus a salt: each fact row takes a salt from a hash
      of its own columns and the lookup rows are copied once per salt, so a
      busy key is spread over ``salt`` tasks. Pass ``salt`` to force this.
    """
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    if salt is None and has_at_most(lookup, max_broadcast_rows):
        return facts.join(F.broadcast(lookup), on=on, how=how)
    if salt is None and not facts.isStreaming:
        return facts.join(lookup, on=on, how=how)
    buckets = salt or LOOKUP_SALT
    salted_facts = facts.withColumn("__salt", F.pmod(F.xxhash64(*facts.columns), F.lit(buckets)).cast("int"))
    salted_lookup = lookup.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted_facts.join(salted_lookup, on=[on, "__salt"], how=how).drop("__salt")


def interval_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_time: str,
    right_time: str,
    within: str = "15 minutes",
    how: str = "left",
) -> DataFrame:
    """Join rows with equal keys whose right time lies in ``[left, left + within]``.

    Both bounds are inclusive. The equality makes this a hash- or sort-merge
    join on the key with the time range as a residual filter, never a cross
    join. On streams with watermarks Spark derives from the bound when state
    can be dropped.
    """
    cond: Column = (
        (F.col(left_key) == F.col(right_key))
        & (F.col(right_time) >= F.col(left_time))
        & (F.col(right_time) <= F.col(left_time) + F.expr(f"INTERVAL {within}"))
    )
    return left.join(right, cond, how)
