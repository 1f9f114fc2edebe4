"""Ad impressions and clicks from one message feed.

Impressions carry ``impressionID``, ``ImpressionTime`` and ``CampaignName``;
clicks carry ``clickID`` (the clicked impression) and ``ClickTime``. A click
is attributed to an impression with the same id when it comes no earlier than
the impression and at most 15 minutes after it, both ends inclusive. The join
is an equi-join on the id with the time range as a residual condition, so it
shuffles by id and never pairs unrelated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.decode import AD_FIELDS, ad_columns, is_json_object, parse_once
from tallyflow.operators.joins import interval_join
from tallyflow.operators.windows import window_agg
from tallyflow.sources.sinks import quarantine
from tallyflow.tables import load_table, run_dir

ATTRIBUTION_WINDOW = "15 minutes"
TOPICS = ("impressions", "clicks")


def tag_ad_messages(feed: DataFrame) -> DataFrame:
    """Every message decoded to ``ad_id``, ``event_time`` and ``campaign``, or given a reason."""
    parsed = parse_once(
        feed, ["msg_seq", "topic", "received_at", "value"],
        j=F.from_json("value", AD_FIELDS), valid=is_json_object(F.col("value")),
        document=F.try_parse_json("value"),
    )
    reason = F.when(~F.col("topic").isin(*TOPICS), F.lit("unknown topic")).when(
        ~F.col("valid"), F.lit("not a JSON object")
    )
    return parsed.select(
        "msg_seq", "topic", "received_at", "value",
        *ad_columns(F.col("topic"), F.col("j"), F.col("document")),
        reason.alias("reason"),
    )


def decode_ad_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid messages in one typed shape, and invalid ones with a reason."""
    tagged = tag_ad_messages(feed)
    good = tagged.where(F.col("reason").isNull()).select(
        "msg_seq", "topic", "received_at", "ad_id", "event_time", "campaign"
    )
    bad = tagged.where(F.col("reason").isNotNull()).select("msg_seq", "topic", "received_at", "value", "reason")
    return good, bad


def impressions(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("topic") == "impressions").select(
        "msg_seq",
        F.col("ad_id").alias("impressionID"),
        F.col("event_time").alias("ImpressionTime"),
        F.col("campaign").alias("CampaignName"),
    )


def clicks(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("topic") == "clicks").select(
        F.col("msg_seq").alias("click_seq"),
        F.col("ad_id").alias("clickID"),
        F.col("event_time").alias("ClickTime"),
    )


def attribute_clicks(imps: DataFrame, clks: DataFrame, how: str = "left") -> DataFrame:
    """Impressions paired with clicks that came within the attribution window.

    ``how`` is ``left`` (every impression, null ``ClickTime`` when unclicked),
    ``inner`` (matched pairs only) or ``right`` (every click with its own
    ``clickID``, null impression columns when none matches).
    """
    joined = interval_join(
        imps, clks, "impressionID", "clickID", "ImpressionTime", "ClickTime", ATTRIBUTION_WINDOW, how
    )
    if how == "right":
        return joined.select("clickID", "ClickTime", "impressionID", "ImpressionTime", "CampaignName")
    return joined.select("impressionID", "ImpressionTime", "CampaignName", "ClickTime")


def campaign_click_through(imps: DataFrame, clks: DataFrame) -> DataFrame:
    """Impressions, clicked impressions and click-through rate per campaign.

    An impression counts as clicked once however many clicks match it: a
    semi-join keeps each impression message at most once.
    """
    cond = (
        (F.col("impressionID") == F.col("clickID"))
        & (F.col("ClickTime") >= F.col("ImpressionTime"))
        & (F.col("ClickTime") <= F.col("ImpressionTime") + F.expr(f"INTERVAL {ATTRIBUTION_WINDOW}"))
    )
    clicked = imps.join(clks, cond, "left_semi").select("CampaignName", F.lit(1).alias("clicked"))
    shown = imps.select("CampaignName", F.lit(0).alias("clicked"))
    totals = shown.unionByName(clicked).groupBy("CampaignName").agg(
        F.count_if(F.col("clicked") == 0).alias("impressions"),
        F.count_if(F.col("clicked") == 1).alias("clicked"),
    )
    return totals.select(
        "CampaignName", "impressions", "clicked",
        (F.col("clicked") / F.col("impressions")).alias("ctr"),
    )


def impressions_per_campaign_window(imps: DataFrame, size: str = "15 minutes") -> DataFrame:
    """Impressions per campaign per event-time window; null campaign is one group."""
    timed = imps.where(F.col("ImpressionTime").isNotNull())
    return window_agg(
        timed, "ImpressionTime", size, None, ["CampaignName"], [F.count(F.lit(1)).alias("impressions")]
    )


# ------------------------------------------------------------ table bindings


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_ad_feed(load_table(spark, tables_dir, "ad_feed"))[0]


def decode_ad_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tagged = tag_ad_messages(load_table(spark, tables_dir, "ad_feed"))
    quarantine(tagged, f"{run_dir(spark, 'decode_ad_feed')}/quarantine",
               ["msg_seq", "topic", "received_at", "value", "reason"])
    return tagged.where(F.col("reason").isNull()).select(
        "msg_seq", "topic", "received_at", "ad_id", "event_time", "campaign"
    )


def attribution_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = _decoded(spark, tables_dir)
    return attribute_clicks(impressions(decoded), clicks(decoded), "left")


def campaign_click_through_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = _decoded(spark, tables_dir)
    return campaign_click_through(impressions(decoded), clicks(decoded))


def impressions_per_campaign_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impressions_per_campaign_window(impressions(_decoded(spark, tables_dir)))


# ------------------------------------- expected results as SQL (DuckDB dialect)

DECODED_ADS_CTE = r"""
WITH m AS (
  SELECT msg_seq, topic, received_at, value FROM ad_feed
  WHERE topic IN ('impressions', 'clicks') AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT'),
e AS (
  SELECT msg_seq, topic, received_at,
    CASE WHEN topic = 'impressions' THEN json_extract_string(value, '$.impressionID')
         ELSE json_extract_string(value, '$.clickID') END AS ad_id,
    CASE WHEN topic = 'impressions' THEN json_extract_string(value, '$.ImpressionTime')
         ELSE json_extract_string(value, '$.ClickTime') END AS t,
    CASE WHEN topic = 'impressions' THEN json_extract_string(value, '$.CampaignName') END AS campaign
  FROM m),
d AS (
  SELECT msg_seq, topic, received_at, ad_id,
    CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(t || 'Z' AS TIMESTAMPTZ) END
      AS event_time,
    campaign
  FROM e),
imps AS (SELECT msg_seq, ad_id AS impressionID, event_time AS ImpressionTime, campaign AS CampaignName
         FROM d WHERE topic = 'impressions'),
clks AS (SELECT ad_id AS clickID, event_time AS ClickTime FROM d WHERE topic = 'clicks')
"""

DECODED_AD_MESSAGES_SQL = DECODED_ADS_CTE + """
SELECT msg_seq, topic, received_at, ad_id, event_time, campaign FROM d
"""

IMPRESSIONS_WITH_CLICKS_SQL = DECODED_ADS_CTE + """
SELECT i.impressionID, i.ImpressionTime, i.CampaignName, c.ClickTime
FROM imps i LEFT JOIN clks c ON i.impressionID = c.clickID
  AND c.ClickTime >= i.ImpressionTime AND c.ClickTime <= i.ImpressionTime + INTERVAL 15 MINUTE
"""

CAMPAIGN_CLICK_RATES_SQL = DECODED_ADS_CTE + """
, flagged AS (
  SELECT i.CampaignName, EXISTS (
    SELECT 1 FROM clks c WHERE c.clickID = i.impressionID
      AND c.ClickTime >= i.ImpressionTime AND c.ClickTime <= i.ImpressionTime + INTERVAL 15 MINUTE) AS hit
  FROM imps i)
SELECT CampaignName, count(*) AS impressions, count(*) FILTER (WHERE hit) AS clicked,
       count(*) FILTER (WHERE hit) / count(*) AS ctr
FROM flagged GROUP BY CampaignName
"""

CAMPAIGN_WINDOW_IMPRESSIONS_SQL = DECODED_ADS_CTE + """
, w AS (SELECT CAST(floor(epoch(ImpressionTime) / 900) * 900 AS BIGINT) AS ws, CampaignName
        FROM imps WHERE ImpressionTime IS NOT NULL)
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 900) AS window_end, CampaignName,
       count(*) AS impressions
FROM w GROUP BY ws, CampaignName
"""
