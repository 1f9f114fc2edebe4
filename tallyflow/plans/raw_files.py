"""Raw files as their producers leave them: a check before loading, and loading them as a table.

Every folder has its own format. A line is good if the jobs that read the
folder can use it; header lines are not data and count as bad.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.decode import is_json_object
from tallyflow.functions.text import DECIMAL_TEXT, split_drop_trailing
from tallyflow.plans.campaigns import CAMPAIGN_FOLDER, COST_FIELD
from tallyflow.plans.orders import ORDER_FOLDER
from tallyflow.sources.files import number_lines, read_dropped_files

BLANK = r"^[ \t]*\z"
# One CSV field: in double quotes, doubled inside, or without any at its start.
CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
# Six fields, the second one captured.
SIX_FIELDS = rf"^{CSV_FIELD},({CSV_FIELD})(?:,{CSV_FIELD}){{4}}\z"


def is_good(path: Column, line: Column) -> Column:
    """Whether a non-blank line fits the format of its file."""
    number = F.regexp_replace(F.regexp_extract(line, SIX_FIELDS, 1), r'^"|"\z', "")
    return (
        F.when(path.startswith(ORDER_FOLDER), is_json_object(line))
        .when(path.startswith("weather/"), number.rlike(DECIMAL_TEXT))
        .when(path.startswith("logs/") & path.endswith(".log"), F.contains(line, F.lit(":")))
        .when(path.startswith("logs/") & path.endswith(".csv"), F.size(split_drop_trailing(line, ",")) >= 2)
        .when(path.startswith(CAMPAIGN_FOLDER),
              F.coalesce(F.get(F.split(line, ",", -1), COST_FIELD).rlike(DECIMAL_TEXT), F.lit(False)))
        .otherwise(F.lit(False))
    )


def file_report(lines: DataFrame) -> DataFrame:
    """Lines per file, and how many of them are blank, good and bad."""
    blank = F.col("value").rlike(BLANK)
    good = ~blank & is_good(F.col("file_path"), F.col("value"))
    counts = lines.select("file_path", blank.alias("blank"), good.alias("good")).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("blank").alias("blank"), F.count_if("good").alias("good"))
    return counts.withColumn("bad", F.col("lines") - F.col("blank") - F.col("good"))


def raw_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """``file_report`` of all files in the folders below ``folder``, read once."""
    return file_report(read_dropped_files(spark, folder))


def load_raw_files(spark: SparkSession, folder: str, tables_dir: str) -> None:
    """Store the lines of all files below ``folder`` as the table that the jobs on dropped files read."""
    lines = number_lines(read_dropped_files(spark, folder))
    lines.select("file_path", "line_no", "modified_at", "value").write.mode("errorifexists").parquet(
        f"{tables_dir.rstrip('/')}/file_drops.parquet")


# ------------------------------------- expected results as SQL (DuckDB dialect)

LINES_PER_FILE_SQL = r"""
WITH l AS (
  SELECT DISTINCT file_path, line_no, value, regexp_full_match(value, '[ \t]*') AS blank,
    string_split(value, ',') AS f, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)' AS number,
    '("([^"]|"")*"|[^",][^,]*|)' AS field
  FROM file_drops),
g AS (
  SELECT file_path, blank, NOT blank AND coalesce(CASE
    WHEN starts_with(file_path, 'orders/') THEN (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT'
    WHEN starts_with(file_path, 'weather/')
      THEN regexp_full_match(value, field || ',("' || number || '"|' || number || ')(,' || field || '){4}')
    WHEN starts_with(file_path, 'logs/') AND ends_with(file_path, '.log') THEN contains(value, ':')
    WHEN starts_with(file_path, 'logs/') AND ends_with(file_path, '.csv')
      THEN len(string_split(regexp_replace(value, ',+$', ''), ',')) >= 2
    WHEN starts_with(file_path, 'campaigns/') THEN len(f) >= 11 AND regexp_full_match(f[11], number) END, false) AS good
  FROM l)
SELECT file_path, count(*) AS lines, count(*) FILTER (WHERE blank) AS blank, count(*) FILTER (WHERE good) AS good,
       count(*) FILTER (WHERE NOT blank AND NOT good) AS bad
FROM g GROUP BY file_path
"""
