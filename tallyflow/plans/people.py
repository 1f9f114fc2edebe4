"""People with their age, city and number of connections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators.aggregates import integer_mean_by, order_by_measure
from tallyflow.tables import load_table


def flag_above(df: DataFrame, col: str, threshold: int = 18, out: str = "flag") -> DataFrame:
    """Add ``'Y'`` when ``col`` is strictly above ``threshold``, else ``'N'`` (null gives ``'N'``)."""
    return df.withColumn(out, F.when(F.col(col) > threshold, "Y").otherwise("N"))


def age_flag(people: DataFrame, threshold: int = 18) -> DataFrame:
    """Name, age and city of every person with ``'Y'`` when older than ``threshold``."""
    return flag_above(people.select("person_id", "name", "age", "city"), "age", threshold)


def mean_connections(people: DataFrame) -> DataFrame:
    """Integer mean of connections per age, highest mean first, ties by age."""
    known = people.where(F.col("age").isNotNull() & F.col("connections").isNotNull())
    means = integer_mean_by(known, "age", "connections", "mean_connections")
    return order_by_measure(means, "mean_connections", ["age"])


def age_flag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return age_flag(load_table(spark, tables_dir, "people"))


def mean_connections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mean_connections(load_table(spark, tables_dir, "people"))


# ------------------------------------- expected results as SQL (DuckDB dialect)

AGE_FLAGS_SQL = """
SELECT person_id, name, age, city, CASE WHEN age > 18 THEN 'Y' ELSE 'N' END AS flag FROM people
"""

INTEGER_MEAN_CONNECTIONS_SQL = """
SELECT age, CAST(trunc(sum(connections) / count(*)) AS BIGINT) AS mean_connections
FROM people WHERE age IS NOT NULL AND connections IS NOT NULL
GROUP BY age ORDER BY mean_connections DESC, age
"""
