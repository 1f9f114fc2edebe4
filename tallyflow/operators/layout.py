"""Partition layout, prefix filters and SQL over a named view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rebalance(df: DataFrame, n: int = 20) -> DataFrame:
    """Spread rows evenly over ``n`` partitions (round-robin shuffle)."""
    return df.repartition(n)


def compact(df: DataFrame, n: int = 10) -> DataFrame:
    """Merge down to ``n`` partitions by combining neighbours, with no shuffle."""
    return df.coalesce(n)


def with_prefix(df: DataFrame, col: str, prefix: str, lowercase: bool = True) -> DataFrame:
    """Rows whose ``col`` starts with ``prefix``, after lower-casing when asked."""
    value = F.lower(F.col(col)) if lowercase else F.col(col)
    return df.where(value.startswith(prefix))


def sql_over(df: DataFrame, view: str, query: str) -> DataFrame:
    """Run SQL over a DataFrame (batch or streaming) registered as a temporary view."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(query)
