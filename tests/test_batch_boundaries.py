"""Boundary cases of the batch jobs on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tallyflow.operators.layout import rebalance
from tallyflow.plans import campaigns, logs, people, purchases, ratings, search, stations, transactions

UTC = dt.timezone.utc


def test_age_flag_is_strict_and_null_is_n(spark):
    # Made-up people for the test.
    df = spark.createDataFrame(
        [(1, "a", 17, "x", 5), (2, "b", 18, "y", 5), (3, "c", 19, None, 5), (4, "d", None, "z", 5)],
        "person_id bigint, name string, age int, city string, connections int",
    )
    got = {r.person_id: r.flag for r in people.age_flag(df).collect()}
    assert got == {1: "N", 2: "N", 3: "Y", 4: "N"}


def test_integer_mean_truncates_toward_zero(spark):
    df = spark.createDataFrame(
        [(1, "a", 30, "x", 3), (2, "b", 30, "x", 4), (3, "c", 40, "x", None), (4, "d", None, "x", 9),
         (5, "e", 21, "x", 2807), (6, "f", 21, "x", 0)] + [(10 + i, "g", 21, "x", 0) for i in range(6)],
        "person_id bigint, name string, age int, city string, connections int",
    )
    got = [tuple(r) for r in people.mean_connections(df).collect()]
    assert got == [(21, 350), (30, 3)]


def test_high_value_truncates_each_row_first(spark):
    df = spark.createDataFrame(
        [(1, 1, 250.9), (1, 2, 250.9), (2, 1, 250.9), (2, 1, 250.9), (2, 1, 0.5), (2, 3, 1.0), (3, 1, None),
         (4, 1, 600.0), (4, 1, -3.7)],
        "customer_id bigint, item_id bigint, amount double",
    )
    got = {r.customer_id: r.total for r in purchases.high_value_customers(df).collect()}
    assert got == {2: 501, 4: 597}


def test_customer_spend_orders_nulls_last_and_keeps_refunds(spark):
    df = spark.createDataFrame(
        [(1, 1, 10.0), (1, 1, 10.0), (2, 1, None), (3, 1, 20.0), (3, 1, -5.0), (4, 1, 20.0), (5, 1, 15.0)],
        "customer_id bigint, item_id bigint, amount double",
    )
    got = [tuple(r) for r in purchases.customer_spend(df).collect()]
    assert got == [(1, 20.0), (4, 20.0), (3, 15.0), (5, 15.0), (2, None)]
    top = [tuple(r) for r in purchases.top_customers(df, 3).collect()]
    assert top == [(1, 1, 20.0), (2, 4, 20.0), (3, 3, 15.0)]


def test_station_minimum_counts_markers_and_is_case_sensitive(spark):
    df = spark.createDataFrame(
        [("S1", dt.date(2020, 1, 1), "TMIN", -19.0, None), ("S1", dt.date(2020, 1, 2), "tmin", -50.0, None),
         ("S2", dt.date(2020, 1, 1), "TMIN", -9999.0, "X"), ("S2", dt.date(2020, 1, 2), "TMIN", None, None),
         ("S0", dt.date(2020, 1, 1), "TMAX", 5.0, None)],
        "station string, obs_date date, kind string, value double, qflag string",
    )
    got = [tuple(r) for r in stations.station_minimum(df).collect()]
    assert got == [("S1", -19.0, "-19.00 F"), ("S2", -9999.0, "-9999.00 F")]


def test_top_rated_thresholds_are_strict(spark):
    now = dt.datetime(2024, 3, 1, tzinfo=UTC)
    rows = [(u, 1, 5.0, now) for u in range(500)]
    rows += [(u, 2, 5.0, now) for u in range(501)]
    rows += [(u, 3, 4.5, now) for u in range(600)]
    rows += [(u, 4, 5.0, now) for u in range(501)]
    rows += [(1, 2, None, now)]
    r = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double, rated_at timestamp")
    titles = spark.createDataFrame([(1, "One (1999)", "Drama"), (2, "Two (2001)", "Drama"), (3, "Three (2002)", "Drama")],
                                   "item_id bigint, title string, genres string")
    got = [tuple(x) for x in ratings.top_rated(r, titles).collect()]
    assert got == [(2, "Two (2001)", 501, 5.0)]


def test_keyword_cost_lower_and_cased(spark):
    # Made-up campaign export rows for the test.
    rows = spark.createDataFrame([("The red red", "2.50")], "phrase string, cost string").select(
        "phrase", F.col("cost").cast("decimal(38,10)").alias("cost")
    )
    stop = spark.createDataFrame([("the",), ("the",)], "word string")
    lower = {r.keyword: r.total_cost for r in campaigns.keyword_cost(rows, stop, True).collect()}
    cased = {r.keyword: r.total_cost for r in campaigns.keyword_cost(rows, stop, False).collect()}
    assert lower == {"red": 5.0}
    assert cased == {"The": 2.5, "red": 5.0}


def test_campaign_rows_quarantine_reasons(spark):
    lines = spark.createDataFrame(
        [("campaigns/a.csv", 1, "phrase,c,g,m,i,cl,ctr,cpc,conv,rate,cost,cur"),
         ("campaigns/a.csv", 2, "big data,c,g,m,1,2,3%,0.1,1,2%,12.50,USD"),
         ("campaigns/a.csv", 3, "short,row"),
         ("campaigns/a.csv", 4, "x,c,g,m,1,2,3%,0.1,1,2%,--,USD"),
         ("campaigns/a.csv", 5, ""),
         ("campaigns/a.csv", 6, "y,c,g,m,1,2,3%,0.1,1,2%,-4"),
         ("campaigns/a.csv", 7, "z,c,g,m,1,2,3%,0.1,1,2%,,USD")],
        "file_path string, line_no int, value string",
    )
    good, bad = campaigns.campaign_rows(lines)
    assert sorted(tuple(r) for r in good.collect()) == [
        ("campaigns/a.csv", 2, "big data", 12.5), ("campaigns/a.csv", 6, "y", -4.0)]
    reasons = {r.line_no: r.reason for r in bad.collect()}
    assert reasons == {1: "cost is not a number", 3: "fewer than 11 fields", 4: "cost is not a number",
                       5: "fewer than 11 fields", 7: "cost is not a number"}


def test_log_levels_untrimmed(spark):
    # Made-up log lines for the test.
    lines = spark.createDataFrame(
        [("WARN: a",), ("ERROR : b",), ("ERROR : c",), ("error: d",), ("continued line",), ("",)], "value string"
    )
    got = {r.level: r["count"] for r in logs.log_level_counts(lines).collect()}
    assert got == {"WARN": 1, "ERROR ": 2, "error": 1, "continued line": 1, "": 1}


def test_comma_log_groups_and_hours(spark):
    # Made-up batch-log lines for the test.
    lines = spark.createDataFrame(
        [("logs/b.csv", 1, "WARN,2024-03-01 10:15:00"), ("logs/b.csv", 2, "WARN,2024-03-01 10:59:59,extra"),
         ("logs/b.csv", 3, "WARN,,"), ("logs/b.csv", 4, "ERROR"), ("logs/b.csv", 5, ""),
         ("logs/b.csv", 6, "error,2024-03-01 11:00:00"), ("logs/b.csv", 7, "INFO,03/01/2024")],
        "file_path string, line_no int, value string",
    )
    tagged = logs.tag_comma_log(lines)
    sizes = {r.key: r.lines for r in logs.log_group_sizes(tagged).collect()}
    assert sizes == {"WARN": 2, "error": 1, "INFO": 1}
    hourly = sorted((r.hour_start.hour, r.level, r.lines) for r in logs.log_level_hourly(tagged).collect())
    assert hourly == [(10, "WARN", 2), (11, "error", 1)]


def test_empty_line_count_as_side_metric(spark):
    lines = spark.createDataFrame([("a",), ("",), (" ",), ("b",), ("",), ("\t",)], "value string")
    assert search.empty_line_count(lines).first()["empty_lines"] == 2


def test_word_counts_keep_punctuation_and_lower_case(spark):
    lines = spark.createDataFrame([("Big data  big,",), ("",), ("   ",), ("BIG",)], "value string")
    got = [tuple(r) for r in search.word_frequency(lines).collect()]
    assert got == [("", 2), ("big", 2), ("big,", 1), ("data", 1)]


def test_relayout_partition_counts(spark):
    df = spark.range(1000)
    assert rebalance(df, 20).rdd.getNumPartitions() == 20
    final = search.relayout(df)
    assert final.rdd.getNumPartitions() == 10
    assert sorted(r.id for r in final.collect()) == list(range(1000))


def test_transaction_decoding_rules(spark):
    # Made-up card messages for the test.
    msgs = [
        (1, '{"card_id": 5100000000000001, "amount": 26, "postal_code": 1, "post_id": 2, "transaction_dt": "2024-03-01 00:00:05"}'),
        (2, '{"card_id":5100000000000001,"amount":12.5,"transaction_dt":"2024-03-01T13:47:24.000Z"}'),
        (3, '{"card_id":5100000000000001,"amount":7,"transaction_dt":"03/09/2024"}'),
        (4, '{"card_id":5100000000000001,"amount":3,"postal_co'),
        (5, '{"Card_id":5100000000000001,"amount":-4}'),
        (6, '[1, 2]'),
    ]
    now = dt.datetime(2024, 3, 2, tzinfo=UTC)
    df = spark.createDataFrame([(s, now, v) for s, v in msgs], "msg_seq bigint, received_at timestamp, value string")
    good, bad = transactions.decode_transactions(df)
    g = {r.msg_seq: r for r in good.collect()}
    assert sorted(g) == [1, 2, 3, 5]
    assert g[1].amount == 26 and g[1].transaction_dt == dt.datetime(2024, 3, 1, 0, 0, 5)
    assert g[2].amount is None and g[2].transaction_dt == dt.datetime(2024, 3, 1, 13, 47, 24)
    assert g[3].transaction_dt is None
    assert g[5].card_id is None and g[5].amount == -4
    assert sorted(r.msg_seq for r in bad.collect()) == [4, 6]


def test_delay_is_strictly_more_than_thirty_minutes(spark):
    t0 = dt.datetime(2024, 3, 1, 10, 0, tzinfo=UTC)
    rows = [(1, 1, 5, 1, 1, t0, t0 + dt.timedelta(minutes=30)), (2, 1, 5, 1, 1, t0, t0 + dt.timedelta(minutes=30, seconds=1)),
            (3, 1, 5, 1, 1, None, t0)]
    df = spark.createDataFrame(rows, "msg_seq bigint, card_id bigint, amount int, postal_code bigint, post_id bigint, "
                                     "transaction_dt timestamp, received_at timestamp")
    got = [(r.msg_seq, r.delay_seconds) for r in transactions.delayed_transactions(df).collect()]
    assert got == [(2, 1801)]


def test_lookup_join_broadcast_and_salted_paths_agree(spark):
    from tallyflow.operators.joins import enrich
    from tests.compare import sort_key

    facts = spark.createDataFrame(
        [(i, 7 if i % 3 else (i % 5) + 1, i) for i in range(200)] + [(500, None, 1), (501, 99, 2)],
        "msg_seq bigint, card_id bigint, amount int",
    )
    cards = spark.createDataFrame([(k, k * 10) for k in range(1, 8)], "card_id bigint, member_id bigint")
    small = sorted((tuple(r) for r in enrich(facts, cards, "card_id").collect()), key=sort_key)
    shuffled = enrich(facts, cards, "card_id", max_broadcast_rows=0)
    assert sorted((tuple(r) for r in shuffled.collect()), key=sort_key) == small
    salted = enrich(facts, cards, "card_id", salt=4)
    assert "BroadcastHashJoin" not in salted._sc._jvm.PythonSQLUtils.explainString(
        salted._jdf.queryExecution(), "simple")
    assert sorted((tuple(r) for r in salted.collect()), key=sort_key) == small
    assert len(small) == 202
    inner = enrich(facts, cards, "card_id", "inner", salt=4).count()
    assert inner == 200


def test_late_messages_are_those_behind_the_watermark_of_earlier_batches(spark):
    t = dt.datetime(2024, 3, 1, 10, 0, tzinfo=UTC)
    rows = [
        (1, 1, 5, 1, 1, t, t + dt.timedelta(seconds=5)),                               # batch 10:00:00
        (2, 1, 5, 1, 1, t - dt.timedelta(minutes=45), t + dt.timedelta(seconds=15)),   # behind 09:30: late
        (3, 1, 5, 1, 1, t - dt.timedelta(minutes=20), t + dt.timedelta(seconds=16)),   # within 30 minutes
        (4, 1, 5, 1, 1, t - dt.timedelta(hours=2), t + dt.timedelta(seconds=7)),       # same batch as the max
        (5, 1, 5, 1, 1, None, t + dt.timedelta(seconds=30)),
    ]
    df = spark.createDataFrame(rows, "msg_seq bigint, card_id bigint, amount int, postal_code bigint, post_id bigint, "
                                     "transaction_dt timestamp, received_at timestamp")
    late = transactions.late_transactions(df).collect()
    assert [(r.msg_seq, r.behind_seconds) for r in late] == [(2, 900)]


def test_ad_messages_with_unknown_topic_or_broken_json_are_quarantined(spark):
    from tallyflow.plans import ads

    now = dt.datetime(2024, 3, 1, tzinfo=UTC)
    # Made-up ad messages for the test.
    feed = spark.createDataFrame(
        [(1, "impressions", now, '{"impressionID":"i1","ImpressionTime":"2024-03-01 10:00:00","CampaignName":"C"}'),
         (2, "clicks", now, '{"clickID":"i1","ClickTime":"2024-03-01 10:05:00"}'),
         (3, "impressions", now, '{"impressionId":"i2","ImpressionTime":"2024-03-01 10:00:00"}'),
         (4, "clicks", now, '{"clickID":"i1","ClickTi'),
         (5, "views", now, '{"x":1}')],
        "msg_seq bigint, topic string, received_at timestamp, value string",
    )
    good, bad = ads.decode_ad_feed(feed)
    g = {r.msg_seq: (r.ad_id, r.campaign) for r in good.collect()}
    assert g == {1: ("i1", "C"), 2: ("i1", None), 3: (None, None)}
    assert {r.msg_seq: r.reason for r in bad.collect()} == {4: "not a JSON object", 5: "unknown topic"}


def test_late_messages_match_a_sequential_watermark_replay(spark, small):
    from tallyflow.tables import load_table

    txns, _ = transactions.decode_transactions(load_table(spark, small, "txn_messages"))
    got = {r.msg_seq for r in transactions.late_transactions(txns).collect()}
    rows = sorted((r.received_at, r.msg_seq, r.transaction_dt) for r in
                  txns.where(F.col("transaction_dt").isNotNull()).select("received_at", "msg_seq", "transaction_dt").collect())
    # Plain sequential replay: batches of 10 s of arrival, watermark from earlier batches only.
    expected, seen_max, batch, batch_max = set(), None, None, None
    for received, seq, t in rows:
        b = int(received.timestamp()) // 10
        if b != batch:
            if batch_max is not None:
                seen_max = batch_max if seen_max is None else max(seen_max, batch_max)
            batch, batch_max = b, None
        if seen_max is not None and t < seen_max - dt.timedelta(minutes=30):
            expected.add(seq)
        batch_max = t if batch_max is None else max(batch_max, t)
    assert got == expected and len(expected) > 0
