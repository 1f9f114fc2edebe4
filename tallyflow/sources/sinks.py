"""Batch sinks: printed results, text tuples, and quarantine folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def show(df: DataFrame, n: int = 20) -> None:
    """Print the first ``n`` rows in full."""
    df.show(n, truncate=False)


def tuple_text(cols: Sequence[str]) -> Column:
    """A row as the text ``(a,b,...)``."""
    return F.concat(F.lit("("), F.concat_ws(",", *[F.col(c).cast("string") for c in cols]), F.lit(")"))


def write_tuples(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write each row as a ``(a,b)`` text line, one file per partition."""
    df.select(tuple_text(df.columns).alias("value")).write.mode(mode).text(path)


def read_tuples(spark: SparkSession, path: str, schema: Sequence[tuple[str, str]]) -> DataFrame:
    """Read ``(a,b)`` text lines back into typed columns."""
    body = F.regexp_extract(F.col("value"), r"^\((.*)\)$", 1)
    parts = F.split(body, ",", -1)
    return spark.read.text(path).select(
        *[parts[i].cast(t).alias(name) for i, (name, t) in enumerate(schema)]
    )


def quarantine(tagged: DataFrame, path: str, columns: Sequence[str], reason: str = "reason") -> dict[str, int]:
    """Write the rows of ``tagged`` that carry a ``reason`` and report good and bad counts.

    Both counts are observed on the one pass that writes the quarantine; they
    are returned and also saved as ``counts`` beside the quarantined rows.
    """
    seen = Observation("lines")
    observed = tagged.observe(
        seen,
        F.count_if(F.col(reason).isNull()).alias("good"),
        F.count_if(F.col(reason).isNotNull()).alias("bad"),
    )
    observed.where(F.col(reason).isNotNull()).select(*columns).write.mode("overwrite").parquet(
        f"{path}/rows"
    )
    counts = {k: int(v) for k, v in seen.get.items()}
    tagged.sparkSession.range(1).select(
        F.lit(counts["good"]).cast("bigint").alias("good"), F.lit(counts["bad"]).cast("bigint").alias("bad")
    ).write.mode("overwrite").json(f"{path}/counts")
    return counts


def split_good_bad(tagged: DataFrame, reason: str = "reason") -> tuple[DataFrame, DataFrame]:
    """Rows with a null ``reason`` are good; the rest are quarantined with it."""
    good = tagged.where(F.col(reason).isNull()).drop(reason)
    bad = tagged.where(F.col(reason).isNotNull())
    return good, bad
