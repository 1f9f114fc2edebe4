"""Ad-campaign exports: parsing search-term rows and costing keywords.

Campaign files are unquoted comma-separated exports. A row is usable when it
has at least eleven fields and field 10 is a signed decimal cost; headers,
blank lines, cut-short rows and costs such as ``--`` are quarantined with a
reason. Keyword totals give every token of a phrase the row's whole cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.decode import parse_once
from tallyflow.functions.text import split_drop_trailing, strict_decimal
from tallyflow.operators.aggregates import order_by_measure
from tallyflow.operators.joins import exclude_words
from tallyflow.plans.search import SPACE_SPLIT_SQL, tokens, unicode_lower_sql
from tallyflow.sources.files import dropped_lines
from tallyflow.sources.sinks import quarantine, split_good_bad
from tallyflow.tables import load_table, run_dir

CAMPAIGN_FOLDER = "campaigns/"
COST_FIELD = 10


def tag_campaign_lines(lines: DataFrame) -> DataFrame:
    """Every campaign line with phrase, exact cost and a reason when it is unusable."""
    split = parse_once(lines, ["file_path", "line_no", "value"], fields=split_drop_trailing(F.col("value"), ","))
    fields = F.col("fields")
    cost = strict_decimal(F.get(fields, COST_FIELD))
    reason = (
        F.when(F.size(fields) <= COST_FIELD, F.lit("fewer than 11 fields"))
        .when(cost.isNull(), F.lit("cost is not a number"))
    )
    return split.select(
        "file_path",
        "line_no",
        "value",
        F.get(fields, 0).alias("phrase"),
        cost.alias("cost"),
        reason.alias("reason"),
    )


def campaign_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Good rows ``(file_path, line_no, phrase, cost)`` and quarantined lines with a reason."""
    good, bad = split_good_bad(tag_campaign_lines(lines))
    good = good.select("file_path", "line_no", "phrase", F.col("cost").cast("double").alias("cost"))
    return good, bad.select("file_path", "line_no", "value", "reason")


def keyword_cost(rows: DataFrame, stop: DataFrame, lowercase: bool = True) -> DataFrame:
    """Cost per keyword of the phrase, stop words removed, costliest first.

    ``rows`` carry ``phrase`` and an exact ``cost``. Each token occurrence gets
    the whole row cost, so a repeated token adds it twice. Stop words match
    tokens exactly; they are not lower-cased themselves.
    """
    kw = tokens(rows.select(F.col("phrase").alias("value"), "cost"), lowercase=lowercase, keep=("cost",))
    kept = exclude_words(kw, stop, col="word")
    totals = kept.groupBy(F.col("word").alias("keyword")).agg(
        F.sum("cost").cast("double").alias("total_cost")
    )
    return order_by_measure(totals, "total_cost", ["keyword"])


def _tagged_good(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    """Good campaign rows, after quarantining and counting the bad ones for ``job``."""
    lines = dropped_lines(load_table(spark, tables_dir, "file_drops"), CAMPAIGN_FOLDER)
    tagged = tag_campaign_lines(lines)
    quarantine(tagged, f"{run_dir(spark, job)}/quarantine", ["file_path", "line_no", "value", "reason"])
    return split_good_bad(tagged)[0]


def campaign_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    good = _tagged_good(spark, tables_dir, "campaign_rows")
    return good.select("file_path", "line_no", "phrase", F.col("cost").cast("double").alias("cost"))


def keyword_cost_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    good = _tagged_good(spark, tables_dir, "keyword_cost")
    return keyword_cost(good, load_table(spark, tables_dir, "stop_words"), lowercase=True)


def keyword_cost_cased_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    good = _tagged_good(spark, tables_dir, "keyword_cost_cased")
    return keyword_cost(good, load_table(spark, tables_dir, "stop_words"), lowercase=False)


# ------------------------------------- expected results as SQL (DuckDB dialect)

_GOOD_CAMPAIGN_ROWS_CTE = r"""
WITH raw AS (
  SELECT file_path, line_no, value, regexp_replace(value, ',+$', '') AS stripped
  FROM file_drops WHERE starts_with(file_path, 'campaigns/')),
f AS (SELECT file_path, line_no,
             CASE WHEN value <> '' AND stripped = '' THEN []::VARCHAR[] ELSE string_split(stripped, ',') END AS fs
      FROM raw),
good AS (SELECT file_path, line_no, fs[1] AS phrase, CAST(fs[11] AS DECIMAL(38,10)) AS cost
         FROM f WHERE len(fs) >= 11 AND regexp_full_match(fs[11], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
"""

GOOD_CAMPAIGN_ROWS_SQL = _GOOD_CAMPAIGN_ROWS_CTE + """
SELECT file_path, line_no, phrase, CAST(cost AS DOUBLE) AS cost FROM good
"""


def _keyword_cost_sql(lowercase: bool) -> str:
    word = unicode_lower_sql("w") if lowercase else "w"
    split = SPACE_SPLIT_SQL.replace("value", "phrase")
    return _GOOD_CAMPAIGN_ROWS_CTE + f"""
, toks AS (SELECT cost, unnest({split}) AS w FROM good),
kw AS (SELECT cost, {word} AS keyword FROM toks)
SELECT keyword, CAST(sum(cost) AS DOUBLE) AS total_cost
FROM kw WHERE keyword NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
GROUP BY keyword ORDER BY total_cost DESC, keyword
"""


LOWERCASED_KEYWORD_COSTS_SQL = _keyword_cost_sql(True)
CASED_KEYWORD_COSTS_SQL = _keyword_cost_sql(False)
