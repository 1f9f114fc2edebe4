"""Application and batch logs dropped as files.

Application logs (``*.log``) start with a level before the first colon.
Batch logs (``*.csv``) are ``LEVEL,yyyy-MM-dd HH:mm:ss[,...]``. Levels are
kept exactly as written: ``ERROR``, ``ERROR `` and ``error`` are different.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.decode import parse_once
from tallyflow.functions.text import split_drop_trailing, text_before
from tallyflow.functions.time import parse_plain_utc, utc_hour
from tallyflow.operators.aggregates import count_by, group_sizes
from tallyflow.sources.files import dropped_lines
from tallyflow.sources.sinks import quarantine
from tallyflow.tables import load_table, run_dir

LOG_FOLDER = "logs/"


def log_level_counts(lines: DataFrame) -> DataFrame:
    """Lines per level, the untrimmed text before the first colon."""
    return count_by(lines.select(text_before("value", ":").alias("level")), "level")


def tag_comma_log(lines: DataFrame) -> DataFrame:
    """Comma-log lines with key, time and a reason when they have fewer than two fields."""
    split = parse_once(lines, ["file_path", "line_no", "value"], fields=split_drop_trailing(F.col("value"), ","))
    fields = F.col("fields")
    return split.select(
        "file_path",
        "line_no",
        "value",
        F.get(fields, 0).alias("key"),
        parse_plain_utc(F.get(fields, 1)).alias("logged_at"),
        F.when(F.size(fields) < 2, F.lit("fewer than two fields")).alias("reason"),
    )


def log_group_sizes(tagged: DataFrame) -> DataFrame:
    """Good comma-log lines per first field, kept as written."""
    good = tagged.where(F.col("reason").isNull())
    return group_sizes(good, "key", out="lines")


def log_level_hourly(tagged: DataFrame) -> DataFrame:
    """Comma-log lines per UTC hour of their own timestamp and level."""
    timed = tagged.where(F.col("logged_at").isNotNull())
    counts = count_by(
        timed.select(utc_hour(F.col("logged_at")).alias("hour_start"), F.col("key").alias("level")),
        ["hour_start", "level"],
        out="lines",
    )
    return counts


def _comma_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    drops = load_table(spark, tables_dir, "file_drops")
    return tag_comma_log(dropped_lines(drops, LOG_FOLDER, ".csv"))


def log_group_sizes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tagged = _comma_log(spark, tables_dir)
    quarantine(tagged, f"{run_dir(spark, 'log_group_sizes')}/quarantine", ["file_path", "line_no", "value", "reason"])
    return log_group_sizes(tagged)


def log_level_hourly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tagged = _comma_log(spark, tables_dir)
    timed = tagged.withColumn(
        "reason", F.when(F.col("logged_at").isNull(), F.lit("no readable time in field 1"))
    )
    quarantine(timed, f"{run_dir(spark, 'log_level_hourly')}/quarantine", ["file_path", "line_no", "value", "reason"])
    return log_level_hourly(tagged)


def log_level_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    drops = load_table(spark, tables_dir, "file_drops")
    return log_level_counts(dropped_lines(drops, LOG_FOLDER, ".log"))


# ------------------------------------- expected results as SQL (DuckDB dialect)

_COMMA_LOG_CTE = r"""
WITH raw AS (
  SELECT value, regexp_replace(value, ',+$', '') AS stripped FROM file_drops
  WHERE starts_with(file_path, 'logs/') AND ends_with(file_path, '.csv')),
f AS (SELECT CASE WHEN value <> '' AND stripped = '' THEN []::VARCHAR[] ELSE string_split(stripped, ',') END AS fs,
             string_split(value, ',') AS all_fs
      FROM raw)
"""

COMMA_LOG_KEY_COUNTS_SQL = _COMMA_LOG_CTE + """
SELECT fs[1] AS key, count(*) AS lines FROM f WHERE len(fs) >= 2 GROUP BY 1
"""

LEVEL_PREFIX_COUNTS_SQL = """
SELECT split_part(value, ':', 1) AS level, count(*) AS count FROM file_drops
WHERE starts_with(file_path, 'logs/') AND ends_with(file_path, '.log') GROUP BY 1
"""

HOURLY_LEVEL_COUNTS_SQL = _COMMA_LOG_CTE + r"""
, t AS (SELECT all_fs[1] AS level, TRY_CAST(all_fs[2] || 'Z' AS TIMESTAMPTZ) AS ts FROM f
        WHERE len(all_fs) >= 2 AND regexp_full_match(all_fs[2], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}'))
SELECT to_timestamp(CAST(floor(epoch(ts) / 3600) * 3600 AS BIGINT)) AS hour_start, level, count(*) AS lines
FROM t WHERE ts IS NOT NULL GROUP BY ALL
"""
