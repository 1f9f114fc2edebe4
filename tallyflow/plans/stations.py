"""Weather-station observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators.aggregates import minimum_by
from tallyflow.tables import load_table


def station_minimum(readings: DataFrame, kind: str = "TMIN") -> DataFrame:
    """Lowest reading of one kind per station, ordered by station, with a printable form.

    The kind matches exactly and every non-null value counts, missing-value
    markers included; there is no unit conversion.
    """
    rows = readings.where((F.col("kind") == kind) & F.col("value").isNotNull())
    mins = minimum_by(rows, "station", "value", "min_value")
    return mins.select(
        "station", "min_value", F.format_string("%.2f F", F.col("min_value")).alias("shown")
    ).orderBy("station")


def station_maximum(readings: DataFrame, kind: str = "TMAX") -> DataFrame:
    """Highest reading of one kind per station, ordered by station, with a printable form."""
    rows = readings.where((F.col("kind") == kind) & F.col("value").isNotNull())
    maxs = rows.groupBy("station").agg(F.max("value").alias("max_value"))
    return maxs.select(
        "station", "max_value", F.format_string("%.2f F", F.col("max_value")).alias("shown")
    ).orderBy("station")


def station_minimum_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_minimum(load_table(spark, tables_dir, "station_readings"))


def station_maximum_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_maximum(load_table(spark, tables_dir, "station_readings"))


# ------------------------------------- expected results as SQL (DuckDB dialect)

LOWEST_TMIN_PER_STATION_SQL = """
SELECT station, min(value) AS min_value, printf('%.2f F', min(value)) AS shown
FROM station_readings WHERE kind = 'TMIN' AND value IS NOT NULL GROUP BY station ORDER BY station
"""

HIGHEST_TMAX_PER_STATION_SQL = """
SELECT station, max(value) AS max_value, printf('%.2f F', max(value)) AS shown
FROM station_readings WHERE kind = 'TMAX' AND value IS NOT NULL GROUP BY station ORDER BY station
"""
