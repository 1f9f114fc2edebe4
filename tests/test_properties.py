"""Properties: results do not depend on partitioning or on how a feed is cut into batches."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyflow.plans import purchases, search
from tallyflow.streaming import jobs
from tallyflow.streaming.run import finish

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 1, 10, 0, tzinfo=UTC)
FEED = "line_id bigint, channel string, arrived_at timestamp, value string"

words = st.sampled_from(["big", "Big", "data", "", "ΛΟΓΟΣ", "İleri", "a\tb", "x,"])
line_text = st.lists(words, min_size=0, max_size=5).map(" ".join)


def _rows(texts, gaps):
    rows, t = [], 0
    for i, (text, gap) in enumerate(zip(texts, gaps)):
        t += gap
        rows.append((i, "search", T0 + dt.timedelta(seconds=t), text))
    return rows


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(line_text, min_size=1, max_size=30), parts=st.integers(1, 7))
def test_word_counts_do_not_depend_on_partitioning(spark, texts, parts):
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    one = [tuple(r) for r in search.word_frequency(df.coalesce(1)).collect()]
    many = [tuple(r) for r in search.word_frequency(df.repartition(parts)).collect()]
    assert one == many


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(amounts=st.lists(st.one_of(st.none(), st.floats(-1000, 1000, allow_nan=False).map(lambda x: round(x, 2))),
                        min_size=1, max_size=40), parts=st.integers(1, 7))
def test_exact_totals_do_not_depend_on_row_order(spark, amounts, parts):
    df = spark.createDataFrame([(i % 3, 1, a) for i, a in enumerate(amounts)],
                               "customer_id bigint, item_id bigint, amount double")
    forward = sorted(tuple(r) for r in purchases.customer_spend(df.coalesce(1)).collect())
    shuffled = sorted(tuple(r) for r in purchases.customer_spend(df.repartition(parts).orderBy("amount")).collect())
    assert forward == shuffled


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(line_text, min_size=2, max_size=20), gaps=st.lists(st.integers(0, 9), min_size=20, max_size=20),
       cut=st.integers(1, 19))
def test_stream_equals_batch_however_the_feed_is_cut(spark, texts, gaps, cut):
    rows = _rows(texts, gaps)
    cut = min(cut, len(rows) - 1)
    src = tempfile.mkdtemp(prefix="tallyflow-prop-")
    for i, part in enumerate([rows[:cut], rows[cut:]]):
        before = set(os.listdir(src))
        spark.createDataFrame(part, FEED).coalesce(1).write.mode("append").parquet(src)
        for name in set(os.listdir(src)) - before:
            if name.startswith("part-"):
                os.utime(os.path.join(src, name), (time.time() - 100 + i, time.time() - 100 + i))
    out = tempfile.mkdtemp(prefix="tallyflow-prop-out-")
    feed = spark.readStream.schema(FEED).option("maxFilesPerTrigger", 1).parquet(src)
    finish(jobs.start_sliding_word_count(feed, out, available_now=True))
    streamed = sorted(tuple(r) for r in jobs.read_sliding_word_count(spark, out).collect())
    batch = sorted(tuple(r) for r in search.sliding_word_counts(spark.createDataFrame(rows, FEED)).collect())
    assert streamed == batch
