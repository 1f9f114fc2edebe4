"""Keyed aggregates.

All of them are single ``groupBy().agg()`` steps, so Spark combines partial
aggregates on the map side before the shuffle and a key holding a large share
of the rows costs one small partial row per task, not one hot reducer input.
Money is summed as an exact DECIMAL so totals do not depend on row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Exact money arithmetic: 38 digits with 10 after the point.
MONEY = "decimal(38,10)"


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def exact_sum(value: Column) -> Column:
    """Sum of a DOUBLE as an exact decimal, returned as DOUBLE; null when all are null."""
    return F.sum(value.cast(MONEY)).cast("double")


def count_by(df: DataFrame, keys: str | Sequence[str], out: str = "count") -> DataFrame:
    """Rows per key; a null key is one group."""
    return df.groupBy(*_keys(keys)).agg(F.count(F.lit(1)).alias(out))


def group_sizes(df: DataFrame, key: str, out: str = "size") -> DataFrame:
    """Rows per key. Grouping the values themselves is never needed to know a group's size."""
    return count_by(df, key, out)


def sum_by(
    df: DataFrame,
    keys: str | Sequence[str],
    value: str,
    out: str = "total",
    truncate: bool = False,
) -> DataFrame:
    """Sum per key. With ``truncate`` each value is cut toward zero to a whole
    number first and the sum is a BIGINT; otherwise the sum is exact decimal
    arithmetic returned as DOUBLE."""
    v = F.col(value)
    agg = F.sum(v.cast("bigint")) if truncate else exact_sum(v)
    return df.groupBy(*_keys(keys)).agg(agg.alias(out))


def integer_mean_by(df: DataFrame, keys: str | Sequence[str], value: str, out: str) -> DataFrame:
    """Sum divided by the row count per key, truncated toward zero."""
    return df.groupBy(*_keys(keys)).agg(
        F.expr(f"sum(cast({value} as bigint)) div count({value})").alias(out)
    )


def mean_and_count_by(
    df: DataFrame, keys: str | Sequence[str], value: str, mean: str, count: str
) -> DataFrame:
    """Floating-point mean and non-null count per key in one pass."""
    return df.groupBy(*_keys(keys)).agg(
        F.count(value).alias(count), F.avg(value).alias(mean)
    )


def minimum_by(df: DataFrame, keys: str | Sequence[str], value: str, out: str) -> DataFrame:
    return df.groupBy(*_keys(keys)).agg(F.min(value).alias(out))


def order_by_measure(df: DataFrame, measure: str, keys: str | Sequence[str]) -> DataFrame:
    """Highest measure first, nulls last, ties by key ascending."""
    return df.orderBy(F.col(measure).desc_nulls_last(), *[F.col(k).asc() for k in _keys(keys)])
