"""Stream jobs run for real: files arrive one per micro-batch and results are read back."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

from pyspark.sql import functions as F

from tallyflow.plans import search
from tallyflow.functions.decode import WEATHER_FIELDS
from tallyflow.operators.layout import sql_over
from tallyflow.sources.files import stream_csv, stream_dropped_files, stream_json
from tallyflow.streaming import jobs
from tallyflow.streaming.run import finish, read_log, to_files

UTC = dt.timezone.utc
FEED = "line_id bigint, channel string, arrived_at timestamp, value string"
MESSAGES = "msg_seq bigint, received_at timestamp, value string"
T0 = dt.datetime(2024, 3, 1, 10, 0, tzinfo=UTC)


def _folder(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"tallyflow-{prefix}-")


def add_batch(spark, folder: str, rows, schema: str, index: int) -> None:
    """Write one file holding ``rows`` whose modification time orders it as batch ``index``."""
    before = set(os.listdir(folder)) if os.path.exists(folder) else set()
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    stamp = time.time() - 10_000 + index
    for name in set(os.listdir(folder)) - before:
        if name.startswith("part-"):
            os.utime(os.path.join(folder, name), (stamp, stamp))


def feed_of(spark, folder: str, schema: str):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def search_batches(spark, batches):
    src = _folder("src")
    n = 0
    for i, batch in enumerate(batches):
        rows = []
        for seconds, text in batch:
            n += 1
            rows.append((n, "search", T0 + dt.timedelta(seconds=seconds), text))
        add_batch(spark, src, rows, FEED, i)
    return src


def test_word_count_batches_and_running_totals(spark):
    src = search_batches(spark, [[(0, "a b")], [(6, "a")]])
    out = _folder("out")
    finish(jobs.start_batch_word_count(feed_of(spark, src, FEED), out, available_now=True))
    per_batch = sorted((r.batch_start.second, r.word, r["count"]) for r in jobs.read_batch_word_count(spark, out).collect())
    assert per_batch == [(0, "a", 1), (0, "b", 1), (5, "a", 1)]

    out = _folder("out")
    finish(jobs.start_running_word_totals(feed_of(spark, src, FEED), out, available_now=True))
    assert sorted(tuple(r) for r in jobs.read_running_word_totals(spark, out).collect()) == [("a", 2), ("b", 1)]

    out = _folder("out")
    finish(jobs.start_running_word_updates(feed_of(spark, src, FEED), out, available_now=True))
    log = read_log(spark, f"{out}/counts")
    emitted = sorted((r.batch_id, r.word, r["count"]) for r in log.collect())
    assert emitted == [(0, "a", 1), (0, "b", 1), (1, "a", 2)]


def test_window_sums_with_and_without_zero_windows(spark):
    src = _folder("src")
    add_batch(spark, src, [(1, "numbers", T0 + dt.timedelta(seconds=1), "5")], FEED, 0)
    add_batch(spark, src, [(2, "numbers", T0 + dt.timedelta(seconds=21), "7"),
                           (3, "numbers", T0 + dt.timedelta(seconds=21), "x7")], FEED, 1)
    out = _folder("out")
    finish(jobs.start_sliding_sum(feed_of(spark, src, FEED), out, available_now=True))

    def ends(df):
        return sorted((int((r.window_end - T0.replace(tzinfo=None)).total_seconds()), r.total) for r in df.collect())

    assert ends(jobs.read_sliding_sum(spark, out)) == [(4, 5), (8, 5), (12, 5), (24, 7), (28, 7), (32, 7)]
    assert ends(jobs.read_sliding_sum_filled(spark, out)) == [
        (4, 5), (8, 5), (12, 5), (16, 0), (20, 0), (24, 7), (28, 7), (32, 7)]
    quarantined = spark.read.parquet(f"{out}/quarantine").collect()
    assert [r.value for r in quarantined] == ["x7"]


def _txn(seq, at, amount):
    value = f'{{"card_id": 1, "amount": {amount}, "transaction_dt": "{at}"}}'
    return (seq, T0 + dt.timedelta(hours=5), value)


def test_tumbling_total_without_watermark_takes_late_rows(spark):
    src = _folder("src")
    for i, (at, amount) in enumerate([("2024-03-01 10:01:00", 1), ("2024-03-01 11:00:00", 10),
                                      ("2024-03-01 10:02:00", 100), ("2024-03-01 10:03:00", 1000)]):
        add_batch(spark, src, [_txn(i, at, amount)], MESSAGES, i)
    out = _folder("out")
    finish(jobs.start_tumbling_invoice_total(feed_of(spark, src, MESSAGES), out, available_now=True))
    got = {r.window_start.hour * 60 + r.window_start.minute: r.Total_invoice
           for r in jobs.read_tumbling_invoice_total(spark, out).collect()}
    assert got == {600: 1101, 660: 10}


def test_sliding_total_with_watermark_drops_late_rows_per_window(spark):
    src = _folder("src")
    rows = [("2024-03-01 10:12:00", 1), ("2024-03-01 10:48:00", 10), ("2024-03-01 10:48:00", 10),
            ("2024-03-01 10:14:00", 100)]
    for i, (at, amount) in enumerate(rows):
        add_batch(spark, src, [_txn(i, at, amount)], MESSAGES, i)
    out = _folder("out")
    finish(jobs.start_sliding_invoice_total(feed_of(spark, src, MESSAGES), out, available_now=True))
    got = {r.window_start.minute: r.Total_invoice for r in jobs.read_sliding_invoice_total(spark, out).collect()
           if r.window_start.hour == 10 and r.window_start.minute <= 10}
    assert got == {0: 1, 5: 101, 10: 101}


def test_click_attribution_bounds_and_unmatched_rows(spark):
    imps, clks = _folder("imps"), _folder("clks")
    ad = "msg_seq bigint, topic string, received_at timestamp, value string"

    def imp(seq, ident, at):
        return (seq, "impressions", T0, f'{{"impressionID":"{ident}","ImpressionTime":"{at}","CampaignName":"C"}}')

    def clk(seq, ident, at):
        return (seq, "clicks", T0, f'{{"clickID":"{ident}","ClickTime":"{at}"}}')

    add_batch(spark, imps, [imp(i, x, "2024-03-01 10:00:00") for i, x in enumerate("abcde")], ad, 0)
    add_batch(spark, clks, [clk(10, "a", "2024-03-01 10:00:00"), clk(11, "b", "2024-03-01 10:05:00"),
                            clk(12, "b", "2024-03-01 10:15:00"), clk(13, "c", "2024-03-01 10:16:00"),
                            clk(14, "d", "2024-03-01 09:59:00")], ad, 0)
    # A later impression and click move both watermarks past the first window.
    add_batch(spark, imps, [imp(20, "z", "2024-03-01 12:00:00")], ad, 1)
    add_batch(spark, clks, [clk(21, "y", "2024-03-01 12:00:00")], ad, 1)
    add_batch(spark, imps, [imp(22, "w", "2024-03-01 12:01:00")], ad, 2)
    add_batch(spark, clks, [clk(23, "v", "2024-03-01 12:01:00")], ad, 2)
    out = _folder("out")
    finish(jobs.start_attribute_clicks(feed_of(spark, imps, ad), feed_of(spark, clks, ad), out, available_now=True))
    got = sorted((r.impressionID, r.ClickTime.minute if r.ClickTime else None)
                 for r in jobs.read_attribute_clicks(spark, out).collect() if r.impressionID in "abcde")
    assert got == [("a", 0), ("b", 5), ("b", 15), ("c", None), ("d", None), ("e", None)]


def test_restart_resumes_without_loss_or_double_counting(spark):
    src = _folder("src")
    lines = [(i, f"w{i % 3} common") for i in range(0, 60, 3)]
    add_batch(spark, src, [(i, "search", T0 + dt.timedelta(seconds=s), v) for i, (s, v) in enumerate(lines[:10])], FEED, 0)
    out = _folder("out")
    finish(jobs.start_sliding_word_count(feed_of(spark, src, FEED), out, available_now=True))
    add_batch(spark, src, [(100 + i, "search", T0 + dt.timedelta(seconds=s), v)
                           for i, (s, v) in enumerate(lines[10:])], FEED, 1)
    finish(jobs.start_sliding_word_count(feed_of(spark, src, FEED), out, available_now=True))
    assert read_log(spark, f"{out}/counts").select("batch_id").distinct().count() == 2
    streamed = sorted(tuple(r) for r in jobs.read_sliding_word_count(spark, out).collect())
    batch = sorted(tuple(r) for r in search.sliding_word_counts(spark.read.parquet(src)).collect())
    assert streamed == batch


def test_dropped_files_one_per_batch_with_archive(spark):
    root = _folder("drops")
    watched, archive = os.path.join(root, "orders"), os.path.join(root, "archive")
    os.makedirs(watched)
    # Made-up order records for the test.
    contents = [
        '{"order_id":1,"order_status":"COMPLETE","amount":10,"order_customer_id":7,"order_date":"2024-03-01 10:00:00"}\n\n',
        '{"order_id":1,"order_status":"complete","amount":11}\n{"order_id":2,"order_sta\n',
        '{"order_id":3,"order_status":"COMPLETE","amount":2.5}\n',
    ]
    for i, text in enumerate(contents):
        path = os.path.join(watched, f"orders-{i}.json")
        with open(path, "w") as fh:
            fh.write(text)
        os.utime(path, (time.time() - 1000 + i, time.time() - 1000 + i))
    lines = stream_dropped_files(spark, watched, max_files=1, archive_dir=archive)
    out = _folder("out")
    finish(jobs.start_completed_orders(lines, out, available_now=True))
    got = sorted((r.order_id, r.amount) for r in jobs.read_completed_orders(spark, out).collect())
    assert got == [(1, 10.0), (3, 2.5)]
    bad = spark.read.json(f"{out}/orders").where(F.col("quarantined").cast("boolean")).collect()
    assert [(r.file_path, r.value) for r in bad] == [("orders/orders-1.json", '{"order_id":2,"order_sta')]
    archived = [f for _, _, files in os.walk(archive) for f in files if f.endswith(".json")]
    left = [f for f in os.listdir(watched) if f.endswith(".json")]
    # Files move once the batch after theirs has committed, so the last one stays.
    assert sorted(archived + left) == ["orders-0.json", "orders-1.json", "orders-2.json"]
    assert len(archived) >= 1 and "orders-2.json" in left


def test_counts_per_micro_batch_carry_nothing_over(spark):
    src = search_batches(spark, [[(0, "a b")], [(60, "a")]])
    out = _folder("out")
    finish(jobs.start_counts_per_micro_batch(feed_of(spark, src, FEED), out, available_now=True))
    got = sorted(tuple(r) for r in jobs.read_counts_per_micro_batch(spark, out).collect())
    assert got == [(0, "a", 1), (0, "b", 1), (1, "a", 1)]


def test_json_and_csv_folder_streams(spark):
    root = _folder("files")
    jdir, cdir = os.path.join(root, "json"), os.path.join(root, "csv")
    os.makedirs(jdir)
    os.makedirs(cdir)
    # Made-up order and weather lines for the test.
    with open(os.path.join(jdir, "a.json"), "w") as fh:
        fh.write('{"order_id": 1, "order_status": "COMPLETE"}\n\n{"order_id": 2, "order_status": "PENDING"}\n')
    with open(os.path.join(cdir, "a.csv"), "w") as fh:
        fh.write("2024-03-01 10:00:00.000 +0100,5.5,0.5,10.0,1000.0,Partly Cloudy\n")
    out = _folder("out")
    orders = sql_over(stream_json(spark, jdir, "order_id BIGINT, order_status STRING"), "dropped_orders",
                      "SELECT * FROM dropped_orders WHERE order_status = 'COMPLETE'")
    weather = stream_csv(spark, cdir, WEATHER_FIELDS)
    finish([to_files(orders, f"{out}/o", f"{out}/co", "parquet", available_now=True),
            to_files(weather, f"{out}/w", f"{out}/cw", "json", available_now=True)])
    assert [tuple(r) for r in spark.read.parquet(f"{out}/o").collect()] == [(1, "COMPLETE")]
    w = spark.read.schema(WEATHER_FIELDS).json(f"{out}/w").first()
    assert (w.Temperature, w.Summary) == (5.5, "Partly Cloudy")


def test_latest_order_upserts_and_reprocessing_leaves_table_unchanged(spark):
    root = _folder("drops")
    watched = os.path.join(root, "orders")
    os.makedirs(watched)
    # Made-up order records for the test.
    files = {
        "orders-0.json": '{"order_id":1,"order_status":"PENDING","order_date":"2024-03-01 10:00:00","amount":5}\n'
                         '{"order_id":2,"order_status":"PENDING","order_date":"2024-03-01 11:00:00","amount":7}\n',
        "orders-1.json": '{"order_id":1,"order_status":"COMPLETE","order_date":"2024-03-02 09:00:00","amount":5}\n'
                         '{"order_id":2,"order_status":"CLOSED"}\n',
    }
    for i, (name, text) in enumerate(files.items()):
        path = os.path.join(watched, name)
        with open(path, "w") as fh:
            fh.write(text)
        os.utime(path, (time.time() - 1000 + i, time.time() - 1000 + i))
    out = _folder("out")
    finish(jobs.start_latest_order_status(stream_dropped_files(spark, watched), out, available_now=True))
    first = sorted((r.order_id, r.order_status, r.line_no) for r in jobs.read_latest_order_status(spark, out).collect())
    assert first == [(1, "COMPLETE", 1), (2, "PENDING", 2)]
    # The same file dropped again, later: a re-read of identical records.
    again = os.path.join(watched, "orders-0.json")
    os.utime(again, (time.time(), time.time()))
    finish(jobs.start_latest_order_status(stream_dropped_files(spark, watched), out, available_now=True))
    second = sorted((r.order_id, r.order_status, r.line_no) for r in jobs.read_latest_order_status(spark, out).collect())
    assert second == first


def test_crash_after_writing_a_batch_is_replayed_without_duplicates(spark):
    from tallyflow.streaming.run import batch_writer, to_batch_log

    src = search_batches(spark, [[(0, "a b")], [(30, "a c")], [(60, "c")]])
    out = _folder("out")
    counts = search.running_word_counts(search.search_lines(feed_of(spark, src, FEED)), out="count")
    crashed = []

    def crash_once(batch, batch_id):
        if batch_id == 1 and not crashed:
            crashed.append(batch_id)
            raise RuntimeError("simulated loss after the write, before the commit")

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(batch_writer(f"{out}/counts", extra=crash_once))
        .option("checkpointLocation", f"{out}/_checkpoints/counts")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except Exception:
        pass
    assert crashed == [1]
    restarted = to_batch_log(counts, f"{out}/counts", f"{out}/_checkpoints/counts", "update", available_now=True)
    finish([restarted])
    log = sorted((r.batch_id, r.word, r["count"]) for r in read_log(spark, f"{out}/counts").collect())
    assert log == [(0, "a", 1), (0, "b", 1), (1, "a", 2), (1, "c", 1), (2, "c", 2)]


def test_state_partitions_apply_to_new_queries_and_are_restored(spark):
    from tallyflow.streaming.run import state_partitions

    before = spark.conf.get("spark.sql.shuffle.partitions")
    src = search_batches(spark, [[(0, "a b")]])
    out = _folder("out")
    with state_partitions(spark, 3):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        queries = jobs.start_running_word_totals(feed_of(spark, src, FEED), out, available_now=True)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    finish(queries)
    state = os.path.join(out, "_checkpoints", "totals", "state", "0")
    assert sorted(p for p in os.listdir(state) if p.isdigit()) == ["0", "1", "2"]


def test_new_terms_are_reported_once_however_the_feed_is_cut(spark, capfd):
    lines = [(9, "Big  big dog"), (1, "cat BIG "), (12, "dog\tx cat"), (20, ""), (21, "cat bird")]
    want = {"big": 1, "dog": 9, "cat": 1, "dog\tx": 12, "bird": 21}

    def seen(out):
        rows = jobs.read_new_search_terms(spark, out).collect()
        assert len({r.word for r in rows}) == len(rows)
        return {r.word: int((r.first_seen - rows[0].first_seen).total_seconds()) for r in rows}

    def shifted(got):
        return {word: at - min(got.values()) + 1 for word, at in got.items()}

    for cut in ([lines], [lines[:2], lines[2:]], [lines[:2], lines[2:3], lines[3:]]):
        out = _folder("out")
        src = search_batches(spark, cut)
        finish(jobs.start_new_search_terms(feed_of(spark, src, FEED), out, available_now=True))
        assert shifted(seen(out)) == want
    # A restart goes on after the last batch and repeats no word.
    add_batch(spark, src, [(99, "search", T0 + dt.timedelta(seconds=60), "bird fish")], FEED, 9)
    finish(jobs.start_new_search_terms(feed_of(spark, src, FEED), out, available_now=True))
    assert shifted(seen(out)) == want | {"fish": 60}
    printed = capfd.readouterr().out
    assert "batch 0" in printed and "fish" in printed


def test_window_sum_may_leave_64_bits_within_one_batch(spark):
    src = _folder("src")
    big = str(2**63 - 1)
    add_batch(spark, src, [(i, "numbers", T0, big) for i in range(2)], FEED, 0)
    add_batch(spark, src, [(9, "numbers", T0, f"-{big}")], FEED, 1)
    out = _folder("out")
    finish(jobs.start_sliding_sum(feed_of(spark, src, FEED), out, available_now=True))
    assert {r.total for r in jobs.read_sliding_sum(spark, out).collect()} == {2**63 - 1}


def test_checkpoints_on_a_local_disk_need_no_links_and_the_setting_is_restored(spark):
    from tallyflow.streaming.run import plain_checkpoints

    name = "spark.sql.streaming.checkpointFileManagerClass"
    src = search_batches(spark, [[(0, "a b")], [(6, "a")]])
    out = _folder("out")
    for _ in range(2):  # the second run goes on from the checkpoint of the first
        with plain_checkpoints(spark, out):
            assert spark.conf.get(name).endswith("FileSystemBasedCheckpointFileManager")
            finish(jobs.start_running_word_updates(feed_of(spark, src, FEED), out, available_now=True))
        assert spark.conf.get(name, None) is None
        add_batch(spark, src, [(9, "search", T0, "b")], FEED, 9)
    assert sorted(tuple(r) for r in jobs.read_running_word_updates(spark, out).collect()) == [("a", 2), ("b", 2)]


def test_logs_of_consumed_and_written_files_stay_short_on_a_local_disk(spark):
    from tallyflow.streaming.run import plain_checkpoints

    drops, out = f"{_folder('drops')}/weather", _folder("out")
    os.makedirs(drops)

    def drop(numbers):
        for i in numbers:
            with open(f"{drops}/{i:02}.csv", "w") as fh:
                fh.write(f"2024-03-01 10:00:00.000 +0100,{i}.5,0.5,10.0,1000.0,Clear\n")  # made up for the test
            os.utime(fh.name, (T0.timestamp() + i,) * 2)
        with plain_checkpoints(spark, out):
            finish(jobs.start_weather_to_json(stream_dropped_files(spark, drops), out, available_now=True))

    short = {"spark.sql.streaming.minBatchesToRetain": "2", "spark.sql.streaming.fileSource.log.compactInterval": "2",
             "spark.sql.streaming.fileSink.log.compactInterval": "2"}
    before = dict(spark.conf.getAll)
    for name, value in short.items():
        spark.conf.set(name, value)
    try:
        drop(range(8))
        time.sleep(1.1)
        drop(range(8, 10))
    finally:
        for name in short:
            spark.conf.unset(name)
    assert dict(spark.conf.getAll) == before
    for log in (f"{out}/_checkpoints/weather/sources/0", f"{out}/weather/_spark_metadata"):
        kept = {name.split(".")[0] for name in os.listdir(log) if not name.startswith(".")}
        assert "9" in kept and not kept & {"0", "1", "2", "3", "4"}, log
    assert sorted(r.Temperature for r in jobs.read_weather_json(spark, out).collect()) == [i + 0.5 for i in range(10)]


def test_long_log_of_partial_results_is_added_up_in_more_partitions(spark, monkeypatch):
    from tallyflow.streaming import run

    out = _folder("out")
    for batch in range(2):
        spark.range(1000).selectExpr("id AS word", "2L AS count").write.parquet(f"{out}/batch_id={batch}")
    monkeypatch.setattr(run, "PARTITION_BYTES", 500)
    totals = run.summed_partials(spark, out, ["word"], ["count"])
    assert "REPARTITION_BY_NUM" in totals._jdf.queryExecution().executedPlan().toString()
    assert totals.count() == 1000 and {r["count"] for r in totals.collect()} == {4}
