"""Inputs that arrive late, damaged or incomplete; all messages are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyflow.functions.decode import WEATHER_FIELDS, is_json_object, weather_columns, weather_struct
from tallyflow.functions.text import split_drop_trailing, strict_bigint, strict_decimal
from tallyflow.functions.time import parse_plain_utc, parse_utc, parse_with_offset
from tallyflow.plans import search
from tallyflow.streaming import jobs
from tallyflow.streaming.run import finish

from .test_streaming import FEED, MESSAGES, T0, _folder, _txn, add_batch, feed_of, search_batches

ADS = "msg_seq bigint, topic string, received_at timestamp, value string"


@pytest.mark.parametrize(("start", "read", "window"), [
    (jobs.start_batch_word_count, jobs.read_batch_word_count, "batch_start"),
    (jobs.start_sliding_word_count, jobs.read_sliding_word_count, "window_start"),
    (jobs.start_sliding_value_count, jobs.read_sliding_value_count, "window_start"),
    (jobs.start_sliding_top_words, jobs.read_sliding_top_words, "window_start"),
])
def test_a_line_a_minute_late_still_counts(spark, start, read, window):
    source = search_batches(spark, [[(100, "a")], [(104, "a")], [(108, "a")], [(20, "late")]])
    out = _folder("out")
    finish(start(feed_of(spark, source, FEED), out, available_now=True))
    assert read(spark, out).where("'late' IN (" + ("value" if "value" in read.__name__ else "word") + ")").count() > 0


def test_only_one_whole_object_is_a_message(spark):
    good = ['{"a": 1}', ' {"a": {"b": [1, 2]}} ', "{}"]
    bad = ['{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "{'a':1}", "[1]", '[{"a":1}]', "3", "", '{"a":', None]
    frame = spark.createDataFrame([(v,) for v in good + bad], "value string")
    assert [r[0] for r in frame.select(is_json_object(F.col("value"))).collect()] == [True] * len(good) + [False] * len(bad)


def test_doubled_quotes_and_carriage_returns(spark):
    line = spark.createDataFrame([('2024-03-01,1.5,0.5,3,0,"say ""hi"", please"',)], "value string")
    row = line.select(weather_struct(F.col("value")).alias("c")).select(*weather_columns(F.col("c"))).first()
    assert len(row) == WEATHER_FIELDS.count(",") + 1 and row.Summary == 'say "hi", please'
    cut = spark.createDataFrame([("a,b,,\r",), ("a,,",)], "s string").select(split_drop_trailing("s", ",")).collect()
    assert [r[0] for r in cut] == [["a", "b", "", "\r"], ["a"]]


def test_twenty_terms_on_flat_and_long_tailed_feeds(spark):
    flat = spark.range(50_000).selectExpr("concat('w', id) AS value")
    tail = flat.union(spark.range(3000).selectExpr("concat('top', id % 5) AS value"))
    assert [(r["rank"], r.approx_count) for r in search.approx_top_search_terms(flat).collect()] == [(k, 1) for k in range(1, 21)]
    rows = search.approx_top_search_terms(tail).collect()
    assert len(rows) == 20 and [r.word for r in rows[:5]] == [f"top{k}" for k in range(5)]


def test_rejected_messages_are_kept_also_after_a_restart(spark):
    source, out = _folder("src"), _folder("out")
    for turn, bad in enumerate(["not json", '{"card_id": 1} twice']):
        add_batch(spark, source, [_txn(turn, "2024-03-01 10:01:00", 5), (10 + turn, T0, bad)], MESSAGES, turn)
        finish(jobs.start_tumbling_invoice_total(feed_of(spark, source, MESSAGES), out, available_now=True))
        assert {r.value: r.reason for r in spark.read.parquet(f"{out}/quarantine").collect()}[bad] == "not a JSON object"
    assert [r.Total_invoice for r in jobs.read_tumbling_invoice_total(spark, out).collect()] == [10]


def _ads(spark, rows):
    folder = _folder("ads")
    add_batch(spark, folder, [(k, topic, T0, value) for k, (topic, value) in enumerate(rows)], ADS, 0)
    return feed_of(spark, folder, ADS)


def test_impressions_and_clicks_without_id_or_time_are_emitted(spark):
    shown = [("impressions", '{"impressionID": "1", "ImpressionTime": "2024-03-01 10:00:00", "CampaignName": "x"}'),
             ("impressions", '{"impressionID": "2", "ImpressionTime": "soon", "CampaignName": "x"}'),
             ("impressions", '{"ImpressionTime": "2024-03-01 10:00:00", "CampaignName": "y"}')]
    clicked = [("clicks", '{"clickID": "1", "ClickTime": "2024-03-01 10:05:00"}'), ("clicks", '{"clickID": "2", "ClickTime": "?"}')]
    at = dt.datetime(2024, 3, 1, 10)
    expected = {
        "left": [("1", at, at + dt.timedelta(minutes=5)), ("2", None, None), (None, at, None)],
        "inner": [("1", at, at + dt.timedelta(minutes=5))],
        "right": [("1", at, at + dt.timedelta(minutes=5)), (None, None, None)],
    }
    for how, rows in expected.items():
        out = _folder("out")
        finish(jobs.start_attribute_clicks(_ads(spark, shown), _ads(spark, clicked), out, how, available_now=True))
        found = jobs.read_attribute_clicks(spark, out).collect()
        assert sorted(map(repr, ((r.impressionID, r.ImpressionTime, r.ClickTime) for r in found))) == sorted(map(repr, rows)), how


@pytest.mark.parametrize(("parse", "text"), [
    (strict_bigint, "12"), (strict_decimal, "1.50"), (parse_plain_utc, "2024-03-01 10:00:00"),
    (parse_utc, "2024-03-01T10:00:00Z"), (parse_with_offset, "2024-03-21 23:00:00.000 -0500"),
])
def test_a_value_with_a_line_end_behind_it_is_not_one(spark, parse, text):
    frame = spark.createDataFrame([(text,), (f"{text}\r",), (f"{text}\n",)], "value string")
    assert [r[0] is None for r in frame.select(parse(F.col("value"))).collect()] == [False, True, True]
