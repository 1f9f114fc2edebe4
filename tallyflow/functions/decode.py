"""Decoding raw JSON and CSV messages into typed columns.

A message is valid when its text is one JSON object; field names are matched
exactly and case-sensitively, and a field of the wrong type becomes null
without invalidating the other fields. Invalid messages are kept apart with a
reason so that jobs can quarantine them instead of dropping them silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.time import parse_plain_utc, parse_utc

# Card transaction messages; the time is decoded from text separately.
TRANSACTION_FIELDS = (
    "card_id BIGINT, amount INT, postal_code BIGINT, post_id BIGINT, transaction_dt STRING"
)
# Order records in dropped JSON files.
ORDER_SCHEMA = (
    "order_id BIGINT, order_customer_id BIGINT, order_date STRING, order_status STRING, amount DOUBLE"
)
# Ad impressions and clicks share one feed; each message uses one of the two shapes.
IMPRESSION_FIELDS = "impressionID STRING, ImpressionTime STRING, CampaignName STRING"
CLICK_FIELDS = "clickID STRING, ClickTime STRING"
# Weather readings as comma-separated text, in field order.
WEATHER_FIELDS = (
    "DateTime STRING, Temperature DOUBLE, Humidity FLOAT, WindSpeed DOUBLE, Pressure DOUBLE, "
    "Summary STRING"
)


def parse_once(df: DataFrame, keep: list[str], **parsed: Column) -> DataFrame:
    """Evaluate each parse once per row and expose it as a column.

    The parsed values come out of a one-row generator, so later projections
    and filters read the parsed columns instead of Catalyst inlining the
    parse into each field that uses it (which would parse the text once per
    field, and again in pushed-down filters).
    """
    row = F.struct(*[expr.alias(name) for name, expr in parsed.items()])
    return df.select(*keep, F.inline(F.array(row)))


def is_json_object(value: Column) -> Column:
    """True when the whole text is one JSON object.

    False for arrays, scalars and broken text, for text after the object, for
    several objects, single-quoted names and an object that repeats a name.
    """
    alone = F.from_json(
        F.concat(F.lit("["), value, F.lit("]")), "array<struct<x:string>>", {"allowSingleQuotes": "false"}
    )
    return F.coalesce(
        F.json_object_keys(value).isNotNull() & F.try_parse_json(value).isNotNull()
        & (F.size(alone) == 1) & F.get(alone, 0).isNotNull(),
        F.lit(False),
    )


def text_field(j: Column, document: Column, name: str) -> Column:
    """A text field of a parsed struct; null when ``document`` (a variant) holds another type there."""
    return F.when(_json_type(document, name) == "STRING", j[name])


def number_field(j: Column, document: Column, name: str) -> Column:
    """A number field of a parsed struct; null when ``document`` holds text such as "NaN" there."""
    return F.when(_json_type(document, name) != "STRING", j[name])


def _json_type(document: Column, name: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(document, f"$.{name}", "variant"))


def decode_json(df: DataFrame, schema: str, col: str = "value") -> DataFrame:
    """A column of JSON text as typed columns; missing or mistyped fields are null."""
    return parse_once(df, [], v=F.from_json(F.col(col), schema)).select("v.*")


def transaction_columns(j: Column) -> list[Column]:
    """The five transaction fields of a parsed struct, with the time read as UTC."""
    return [
        j["card_id"].alias("card_id"),
        j["amount"].alias("amount"),
        j["postal_code"].alias("postal_code"),
        j["post_id"].alias("post_id"),
        parse_utc(j["transaction_dt"]).alias("transaction_dt"),
    ]


def order_columns(j: Column, document: Column, parse_date: bool) -> list[Column]:
    """The five order fields of a parsed struct; ``order_date`` stays text unless ``parse_date``."""
    text_date = text_field(j, document, "order_date")
    date = parse_plain_utc(text_date) if parse_date else text_date
    return [
        j["order_id"].alias("order_id"),
        date.alias("order_date"),
        j["order_customer_id"].alias("order_customer_id"),
        text_field(j, document, "order_status").alias("order_status"),
        number_field(j, document, "amount").alias("amount"),
    ]


# Both ad message shapes in one schema, so each message is parsed once.
AD_FIELDS = f"{IMPRESSION_FIELDS}, {CLICK_FIELDS}"


def ad_columns(topic: Column, j: Column, document: Column) -> list[Column]:
    """Impressions and clicks of a parsed struct in one shape: id, event time and campaign."""
    is_imp = topic == F.lit("impressions")

    def text(name: str) -> Column:
        return text_field(j, document, name)

    return [
        F.when(is_imp, text("impressionID")).otherwise(text("clickID")).alias("ad_id"),
        parse_plain_utc(F.when(is_imp, text("ImpressionTime")).otherwise(text("ClickTime"))).alias("event_time"),
        F.when(is_imp, text("CampaignName")).alias("campaign"),
    ]


def weather_struct(value: Column) -> Column:
    """The six CSV fields; quotes are removed, nothing is trimmed, bad fields are null."""
    return F.from_csv(value, WEATHER_FIELDS, {"mode": "PERMISSIVE", "escape": '"'})


def weather_columns(c: Column) -> list[Column]:
    return [c[name].alias(name) for name in
            ("DateTime", "Temperature", "Humidity", "WindSpeed", "Pressure", "Summary")]


def is_blank(value: Column) -> Column:
    """An empty line or one holding nothing but whitespace."""
    return value.rlike(r"^\s*$")
