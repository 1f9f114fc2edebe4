"""Ordered computations over groups too large for one task.

A window over a whole group sorts all of it in one task. Here a group is cut
into slices of consecutive time; each slice is summed up in one row, what
precedes or follows a slice is taken from those few rows, and only the rows of
one slice are sorted together.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyflow.functions.time import floor_time
from tallyflow.operators.windows import micros
from tallyflow.tables import stored


def with_neighbouring_slices(
    rows: DataFrame,
    key: str,
    at: str,
    width: str,
    summary: Sequence[Column],
    carried: Callable[[WindowSpec], Sequence[Column]],
) -> DataFrame:
    """``rows`` with their ``slice`` and columns taken from the other slices of their ``key``.

    A slice is ``width`` of the time ``at``; rows need a key and a time.
    ``summary`` aggregates a slice; ``carried`` gets the slices of a key in
    order and states what each takes from the others. The rows are stored
    first, as they are read twice.
    """
    sliced = stored(rows.withColumn("slice", floor_time(F.col(at), micros(width))), "slices")
    slices = sliced.groupBy(key, "slice").agg(*summary)
    in_order = Window.partitionBy(key).orderBy("slice")
    return sliced.join(slices.select(key, "slice", *carried(in_order)), [key, "slice"])
