"""Streaming jobs: each ``start_*`` launches restartable queries under one run
folder and each ``read_*`` turns what they wrote into the job's final table.

The run folder holds the sinks and a checkpoint per query. Starting a job
again on the same folder resumes from its checkpoints: committed input is not
read again and no emission is written twice. ``every`` sets a processing-time
trigger for live feeds; ``available_now`` processes what has arrived and stops.

The transforms are the batch transforms of ``tallyflow.plans``, applied to a
streaming DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyflow.operators.joins import enrich
from tallyflow.operators.layout import with_prefix
from tallyflow.plans import ads, orders, search, transactions, weather
from tallyflow.streaming.keyed import KeyedTable
from tallyflow.streaming.run import (
    last_emission,
    latest_per_key,
    read_log,
    summed_partials,
    to_batch_log,
    to_files,
    to_partial_log,
    to_split_log,
)

# Watermark of the transaction, weather and ad jobs.
EVENT_LATENESS = "30 minutes"


def _ckpt(out: str, name: str) -> str:
    return f"{out}/_checkpoints/{name}"


# ------------------------------------------------------------------ text feed


def _window_log(feed: DataFrame, counts: Callable[[DataFrame], DataFrame], out: str, every: str | None,
                available_now: bool) -> list[StreamingQuery]:
    """Log what each micro-batch of search lines adds to its windows.

    Window counts add up, so they need neither state nor a watermark, and a
    line that arrives however late still counts.
    """
    return [to_partial_log(search.search_lines(feed), counts, f"{out}/counts", _ckpt(out, "counts"), every, available_now)]


def start_batch_word_count(feed: DataFrame, out: str, every: str | None = "5 seconds",
                           available_now: bool = False) -> list[StreamingQuery]:
    """Word counts per 5-second arrival batch; each batch's counts stand alone."""
    return _window_log(feed, search.batch_word_counts, out, every, available_now)


def read_batch_word_count(spark: SparkSession, out: str) -> DataFrame:
    return summed_partials(spark, f"{out}/counts", ["batch_start", "word"], ["count"]).select("batch_start", "word", "count")


def start_counts_per_micro_batch(feed: DataFrame, out: str, every: str | None = "5 seconds",
                                 available_now: bool = False) -> list[StreamingQuery]:
    """Case-sensitive word counts of each micro-batch alone, logged under its ``batch_id``."""
    lines = search.search_lines(feed)
    return [to_partial_log(
        lines, lambda batch: search.running_word_counts(batch, out="count"),
        f"{out}/counts", _ckpt(out, "counts"), every, available_now,
    )]


def read_counts_per_micro_batch(spark: SparkSession, out: str) -> DataFrame:
    return read_log(spark, f"{out}/counts").select("batch_id", "word", "count")


def start_running_word_totals(feed: DataFrame, out: str, every: str | None = "6 seconds",
                              available_now: bool = False) -> list[StreamingQuery]:
    """Totals since the start; every trigger re-emits every word seen so far."""
    totals = search.running_word_counts(search.search_lines(feed), out="total")
    return [to_batch_log(totals, f"{out}/totals", _ckpt(out, "totals"), "complete", every, available_now)]


def read_running_word_totals(spark: SparkSession, out: str) -> DataFrame:
    return last_emission(spark, f"{out}/totals").select("word", "total")


def start_running_word_updates(feed: DataFrame, out: str, every: str | None = None,
                               available_now: bool = False) -> list[StreamingQuery]:
    """Running counts emitting only changed words; trailing empty tokens count."""
    counts = search.running_word_counts(search.search_lines(feed), keep_trailing=True, out="count")
    return [to_batch_log(counts, f"{out}/counts", _ckpt(out, "counts"), "update", every, available_now)]


def read_running_word_updates(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, f"{out}/counts", ["word"]).select("word", "count")


def start_new_search_terms(feed: DataFrame, out: str, every: str | None = "5 seconds", available_now: bool = False,
                           printed: int = 20) -> list[StreamingQuery]:
    """Log and print each search term in the micro-batch that first holds it, and never again."""
    fresh = search.new_words(search.search_lines(feed))
    return [to_batch_log(fresh, f"{out}/terms", _ckpt(out, "terms"), "append", every, available_now, printed=printed)]


def read_new_search_terms(spark: SparkSession, out: str) -> DataFrame:
    return read_log(spark, f"{out}/terms").select("word", "first_seen")


def start_sliding_word_count(feed: DataFrame, out: str, every: str | None = "4 seconds",
                             available_now: bool = False) -> list[StreamingQuery]:
    return _window_log(feed, search.sliding_word_counts, out, every, available_now)


def read_sliding_word_count(spark: SparkSession, out: str) -> DataFrame:
    return summed_partials(spark, f"{out}/counts", ["window_start", "window_end", "word"], ["count"])


def start_sliding_prefix_count(feed: DataFrame, out: str, prefix: str = "big",
                               every: str | None = "4 seconds", available_now: bool = False) -> list[StreamingQuery]:
    """Window counts of prefixed words, plus per-window line counts under a null word.

    The line counts tell the finished table where the feed ends, so zero rows
    can be filled up to the last arrival.
    """
    def counts(lines: DataFrame) -> DataFrame:
        words = with_prefix(
            search.tokens(lines, lowercase=True, keep=("arrived_at",)), "word", prefix, lowercase=False
        )
        marks = lines.select("arrived_at", F.lit(None).cast("string").alias("word"))
        return search.window_agg(
            words.unionByName(marks), "arrived_at", search.SHORT_WINDOW, search.SHORT_SLIDE, ["word"],
            [F.count(F.lit(1)).alias("count")],
        )

    return _window_log(feed, counts, out, every, available_now)


def read_sliding_prefix_count(spark: SparkSession, out: str) -> DataFrame:
    counts = summed_partials(spark, f"{out}/counts", ["window_start", "window_end", "word"], ["count"])
    words = counts.where(F.col("word").isNotNull())
    last = counts.where(F.col("word").isNull()).agg(F.max(F.unix_micros("window_start"))).first()[0]
    if last is None:
        return words.select("window_start", "window_end", "word", "count")
    spans = words.groupBy("word").agg(F.min("window_start").alias("first")).select(
        "word", "first", F.timestamp_micros(F.lit(last)).alias("last")
    )
    return search.fill_empty_windows(
        words, spans, ["word"], "count", search.SHORT_WINDOW, search.SHORT_SLIDE
    )


def _number_queries(feed: DataFrame, out: str, every: str | None, available_now: bool) -> list[StreamingQuery]:
    def rejected(tagged: DataFrame) -> DataFrame:
        return tagged.where(F.col("reason").isNotNull()).select("line_id", "arrived_at", "value", "reason")

    return [to_partial_log(
        search.tag_numbers(search.number_lines(feed)), search.partial_number_sums, f"{out}/sums", _ckpt(out, "sums"),
        every, available_now, rejected, f"{out}/quarantine",
    )]


def start_sliding_sum(feed: DataFrame, out: str, every: str | None = "4 seconds",
                      available_now: bool = False) -> list[StreamingQuery]:
    """Sliding sums of valid number lines; invalid lines go to a quarantine sink."""
    return _number_queries(feed, out, every, available_now)


def read_sliding_sum(spark: SparkSession, out: str) -> DataFrame:
    sums = summed_partials(spark, f"{out}/sums", ["window_start", "window_end"], ["total"])
    return sums.withColumn("total", F.col("total").cast("bigint"))


start_sliding_sum_filled = start_sliding_sum


def read_sliding_sum_filled(spark: SparkSession, out: str) -> DataFrame:
    """Window sums with 0 for every empty window between the first and last valid number."""
    sums = read_sliding_sum(spark, out)
    spans = sums.agg(F.min("window_start").alias("first"), F.max("window_start").alias("last"))
    return search.fill_empty_windows(sums, spans, [], "total", search.SHORT_WINDOW, search.SHORT_SLIDE)


def start_sliding_value_count(feed: DataFrame, out: str, every: str | None = "4 seconds",
                              available_now: bool = False) -> list[StreamingQuery]:
    """Counts per window and whole line; the line totals are derived from the same output."""
    return _window_log(feed, search.sliding_value_counts, out, every, available_now)


def read_sliding_value_count(spark: SparkSession, out: str) -> DataFrame:
    return summed_partials(spark, f"{out}/counts", ["window_start", "window_end", "value"], ["count"])


start_sliding_line_count = start_sliding_value_count


def read_sliding_line_count(spark: SparkSession, out: str) -> DataFrame:
    """Lines per window from the value counts, with 0 for emptied windows."""
    values = read_sliding_value_count(spark, out)
    totals = values.groupBy("window_start").agg(F.sum("count").alias("lines"))
    spans = totals.agg(F.min("window_start").alias("first"), F.max("window_start").alias("last"))
    return search.fill_empty_windows(totals, spans, [], "lines", search.SHORT_WINDOW, search.SHORT_SLIDE)


def start_sliding_top_words(feed: DataFrame, out: str, every: str | None = "1 minute",
                            available_now: bool = False) -> list[StreamingQuery]:
    def counts(lines: DataFrame) -> DataFrame:
        return search.sliding_word_counts(lines, search.TREND_WINDOW, search.TREND_SLIDE, lowercase=True, drop_empty=True)

    return _window_log(feed, counts, out, every, available_now)


def read_sliding_top_words(spark: SparkSession, out: str, k: int = 10) -> DataFrame:
    counts = summed_partials(spark, f"{out}/counts", ["window_start", "window_end", "word"], ["count"])
    return search.top_words_per_window(counts, k)


# --------------------------------------------------------------- transactions

_TXN_GOOD = ("msg_seq", "received_at", *transactions.TXN_COLUMNS)
_TXN_BAD = ("msg_seq", "received_at", "value", "reason")


def start_decode_transactions(messages: DataFrame, out: str, every: str | None = None,
                              available_now: bool = False) -> list[StreamingQuery]:
    """Typed transactions and a quarantine of messages that are not JSON objects."""
    tagged = transactions.tag_messages(messages)
    return [to_split_log(tagged, f"{out}/decoded", f"{out}/quarantine", _ckpt(out, "decode"),
                         good_columns=_TXN_GOOD, bad_columns=_TXN_BAD, every=every,
                         available_now=available_now)]


def read_decode_transactions(spark: SparkSession, out: str) -> DataFrame:
    return read_log(spark, f"{out}/decoded").select(*_TXN_GOOD)


def start_enrich_transactions(messages: DataFrame, cards: DataFrame, out: str, how: str = "left",
                              every: str | None = "20 seconds", available_now: bool = False) -> list[StreamingQuery]:
    """Each decoded transaction with its card holder; ``cards`` is a static table.

    Cache ``cards`` before starting to read it once for the whole run.
    """
    tagged = transactions.tag_messages(messages)
    lookup = cards.select("card_id", *transactions.CARD_COLUMNS, F.lit(True).alias("known"))
    joined = enrich(tagged, lookup, "card_id", "left")
    if how == "inner":
        # Invalid messages stay in the batch so the quarantine still receives them.
        joined = joined.where(F.col("known") | F.col("reason").isNotNull())
    cols = ("msg_seq", *transactions.TXN_COLUMNS, *transactions.CARD_COLUMNS)
    return [to_split_log(joined, f"{out}/enriched", f"{out}/quarantine", _ckpt(out, "enrich"),
                         good_columns=cols, bad_columns=_TXN_BAD, every=every, available_now=available_now)]


def read_enrich_transactions(spark: SparkSession, out: str) -> DataFrame:
    return read_log(spark, f"{out}/enriched").drop("batch_id")


def _quarantine(tagged: DataFrame, columns: tuple[str, ...], out: str, every: str | None,
                available_now: bool) -> StreamingQuery:
    """Keep the invalid messages of a job, with their reason, beside its totals."""
    bad = tagged.where(F.col("reason").isNotNull()).select(*columns)
    return to_files(bad, f"{out}/quarantine", _ckpt(out, "quarantine"), "parquet", (), every, available_now)


def _decoded_stream(messages: DataFrame) -> DataFrame:
    return transactions.tag_messages(messages).where(F.col("reason").isNull())


def start_tumbling_invoice_total(messages: DataFrame, out: str, every: str | None = "10 seconds",
                                 available_now: bool = False) -> list[StreamingQuery]:
    """15-minute invoice totals with no watermark: a late message still updates its window."""
    totals = transactions.invoice_totals(_decoded_stream(messages), transactions.INVOICE_WINDOW)
    return [to_batch_log(totals, f"{out}/totals", _ckpt(out, "totals"), "update", every, available_now),
            _quarantine(transactions.tag_messages(messages), _TXN_BAD, out, every, available_now)]


def read_tumbling_invoice_total(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, f"{out}/totals", ["window_start"]).select(
        "window_start", "window_end", "Total_invoice"
    )


def start_sliding_invoice_total(messages: DataFrame, out: str, every: str | None = "10 seconds",
                                available_now: bool = False) -> list[StreamingQuery]:
    """15-minute totals every 5 minutes; rows behind the 30-minute watermark are dropped."""
    txns = _decoded_stream(messages).withWatermark("transaction_dt", EVENT_LATENESS)
    totals = transactions.invoice_totals(txns, transactions.INVOICE_WINDOW, transactions.INVOICE_SLIDE)
    return [to_batch_log(totals, f"{out}/totals", _ckpt(out, "totals"), "update", every, available_now),
            _quarantine(transactions.tag_messages(messages), _TXN_BAD, out, every, available_now)]


read_sliding_invoice_total = read_tumbling_invoice_total


def start_running_card_spend(messages: DataFrame, out: str, every: str | None = None,
                             available_now: bool = False) -> list[StreamingQuery]:
    totals = transactions.card_totals(_decoded_stream(messages))
    return [to_batch_log(totals, f"{out}/totals", _ckpt(out, "totals"), "update", every, available_now),
            _quarantine(transactions.tag_messages(messages), _TXN_BAD, out, every, available_now)]


def read_running_card_spend(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, f"{out}/totals", ["card_id"]).select("card_id", "txns", "total_amount")


def start_spend_by_country_window(messages: DataFrame, cards: DataFrame, out: str,
                                  every: str | None = "20 seconds", available_now: bool = False) -> list[StreamingQuery]:
    """Per-batch partial totals by window and country; no state is kept between batches.

    Counts and sums combine by addition, so each micro-batch writes its own
    partial aggregate and the reader adds them up. Late messages simply land in
    a later partial of the same window.
    """
    return [to_partial_log(
        transactions.tag_messages(messages),
        lambda batch: transactions.spend_by_country_window(batch.where("reason IS NULL"), cards),
        f"{out}/partials", _ckpt(out, "partials"), every, available_now,
        lambda batch: batch.where("reason IS NOT NULL").select(*_TXN_BAD), f"{out}/quarantine",
    )]


def read_spend_by_country_window(spark: SparkSession, out: str) -> DataFrame:
    totals = summed_partials(spark, f"{out}/partials", ["window_start", "window_end", "country"],
                             ["txns", "total_amount"])
    return totals.select("window_start", "window_end", "country",
                         F.col("txns").cast("bigint"), F.col("total_amount").cast("bigint"))


# ------------------------------------------------------------------ ad events

_AD_GOOD = ("msg_seq", "topic", "received_at", "ad_id", "event_time", "campaign")
_AD_BAD = ("msg_seq", "topic", "received_at", "value", "reason")


def start_decode_ad_feed(imps: DataFrame, clks: DataFrame, out: str, every: str | None = None,
                         available_now: bool = False) -> list[StreamingQuery]:
    """Impression and click streams decoded into one table, with a shared quarantine."""
    tagged = ads.tag_ad_messages(imps).unionByName(ads.tag_ad_messages(clks))
    return [to_split_log(tagged, f"{out}/decoded", f"{out}/quarantine", _ckpt(out, "decode"),
                         good_columns=_AD_GOOD, bad_columns=_AD_BAD, every=every, available_now=available_now)]


def read_decode_ad_feed(spark: SparkSession, out: str) -> DataFrame:
    return read_log(spark, f"{out}/decoded").select(*_AD_GOOD)


def _decoded_ads(messages: DataFrame) -> DataFrame:
    return ads.tag_ad_messages(messages).where(F.col("reason").isNull())


def start_attribute_clicks(imps: DataFrame, clks: DataFrame, out: str, how: str = "left",
                           every: str | None = "20 seconds", available_now: bool = False) -> list[StreamingQuery]:
    """Stream-to-stream interval join with 30-minute watermarks on both sides, append output.

    Matches are written as soon as both sides are in; an impression without a
    match is written with a null click once the watermark passes its window.
    """
    shown, clicked = ads.impressions(_decoded_ads(imps)), ads.clicks(_decoded_ads(clks))
    # Without an id or a time a message can match nothing; it passes by the join, which would hold it for good.
    paired = F.col("ImpressionTime").isNotNull() & F.col("impressionID").isNotNull()
    matched = F.col("ClickTime").isNotNull() & F.col("clickID").isNotNull()
    i = shown.where(paired).withWatermark("ImpressionTime", EVENT_LATENESS)
    c = clicked.where(matched).withWatermark("ClickTime", EVENT_LATENESS)
    pairs = ads.attribute_clicks(i, c, how)
    if how == "left":
        pairs = pairs.unionByName(shown.where(~paired), allowMissingColumns=True)
    elif how == "right":
        pairs = pairs.unionByName(clicked.where(~matched), allowMissingColumns=True)
    return [to_files(pairs, f"{out}/pairs", _ckpt(out, "pairs"), "parquet", (), every, available_now)]


def read_attribute_clicks(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/pairs")


def start_impressions_per_campaign_window(imps: DataFrame, clks: DataFrame, out: str, every: str | None = "10 seconds",
                                          available_now: bool = False) -> list[StreamingQuery]:
    """Impressions per campaign and 15-minute window with no watermark, update output.

    Clicks are read for their invalid messages, which are quarantined with
    those of the impressions.
    """
    counts = ads.impressions_per_campaign_window(ads.impressions(_decoded_ads(imps)))
    tagged = ads.tag_ad_messages(imps).unionByName(ads.tag_ad_messages(clks))
    return [to_batch_log(counts, f"{out}/counts", _ckpt(out, "counts"), "update", every, available_now),
            _quarantine(tagged, _AD_BAD, out, every, available_now)]


def read_impressions_per_campaign_window(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, f"{out}/counts", ["window_start", "CampaignName"]).select(
        "window_start", "window_end", "CampaignName", "impressions"
    )


# -------------------------------------------------------------- dropped files


def _tagged_orders(lines: DataFrame, parse_date: bool) -> DataFrame:
    return orders.tag_order_lines(lines, parse_date).withColumn("quarantined", F.col("reason").isNotNull())


def start_completed_orders(lines: DataFrame, out: str, status: str = "COMPLETE",
                           every: str | None = "30 seconds", available_now: bool = False) -> list[StreamingQuery]:
    """Records with the given status as JSON files; invalid lines land in ``quarantined=true``.

    ``lines`` are dropped-file lines as ``stream_dropped_files`` reads them.
    """
    tagged = _tagged_orders(lines, parse_date=False)
    keep = (F.col("order_status") == status) | F.col("quarantined")
    rows = tagged.where(keep).select(*orders.JSON_ORDER_FIELDS, "file_path", "value", "reason", "quarantined")
    return [to_files(rows, f"{out}/orders", _ckpt(out, "orders"), "json", ("quarantined",), every, available_now)]


def read_completed_orders(spark: SparkSession, out: str) -> DataFrame:
    schema = (
        "amount DOUBLE, order_customer_id BIGINT, order_date STRING, order_id BIGINT, "
        "order_status STRING, file_path STRING, value STRING, reason STRING"
    )
    rows = spark.read.schema(schema).json(f"{out}/orders")
    return rows.where(~F.col("quarantined").cast("boolean")).select(*orders.JSON_ORDER_FIELDS)


def start_order_ingest(lines: DataFrame, out: str, every: str | None = "30 seconds",
                       available_now: bool = False) -> list[StreamingQuery]:
    """Append every record, with its file and line, to a Parquet orders table.

    Lines are numbered within each micro-batch; invalid lines go to a
    quarantine table with their file and line.
    """
    return [to_split_log(
        orders.tag_order_lines(lines, keep_blank=True), f"{out}/orders", f"{out}/quarantine", _ckpt(out, "orders"),
        good_columns=("file_path", "line_no", *orders.ORDER_FIELDS),
        bad_columns=("file_path", "line_no", "value", "reason"),
        every=every, available_now=available_now,
        transform=orders.numbered_orders,
    )]


def read_order_ingest(spark: SparkSession, out: str) -> DataFrame:
    return read_log(spark, f"{out}/orders").select("file_path", "line_no", *orders.ORDER_FIELDS)


def start_latest_order_status(lines: DataFrame, out: str, every: str | None = "30 seconds",
                              available_now: bool = False) -> list[StreamingQuery]:
    """Merge each batch's newest record per order id into the stored table of orders.

    The table holds one row per order id. Since the newest record stays,
    reading the same files again leaves it unchanged.
    """
    table = _orders_by_id(lines.sparkSession, out)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # Numbering reads the batch twice (counts, then rows); read the files once.
        batch.persist()
        try:
            good = orders.numbered_orders(batch).where(F.col("reason").isNull())
            table.merge(orders.latest_orders(good, keep_modified=True))
        finally:
            batch.unpersist()

    tagged = orders.tag_order_lines(lines, keep_blank=True)
    writer = tagged.writeStream.foreachBatch(upsert).option("checkpointLocation", _ckpt(out, "orders"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif every:
        writer = writer.trigger(processingTime=every)
    return [writer.start()]


def _orders_by_id(spark: SparkSession, out: str) -> KeyedTable:
    # A dropped file holds few orders, spread over most buckets.
    return KeyedTable(spark, f"{out}/orders", orders.LATEST_ORDER_SCHEMA, ["order_id"], orders.NEWEST, rewrite_every=50)


def read_latest_order_status(spark: SparkSession, out: str) -> DataFrame:
    return _orders_by_id(spark, out).read().drop("modified_at")


def start_order_status_totals(lines: DataFrame, out: str, every: str | None = "30 seconds",
                              available_now: bool = False) -> list[StreamingQuery]:
    """Records and amount per status, the complete table emitted every batch."""
    good = orders.tag_order_lines(lines, parse_date=False).where(F.col("reason").isNull())
    totals = orders.status_totals(good)
    return [to_batch_log(totals, f"{out}/totals", _ckpt(out, "totals"), "complete", every, available_now)]


def read_order_status_totals(spark: SparkSession, out: str) -> DataFrame:
    return last_emission(spark, f"{out}/totals").select("order_status", "orders", "total_amount")


def start_weather_to_json(lines: DataFrame, out: str, calm: bool = False,
                          every: str | None = "30 seconds", available_now: bool = False) -> list[StreamingQuery]:
    """Weather CSV lines as JSON records; with ``calm`` only calm, partly cloudy readings."""
    records = weather.weather_records(lines)
    if calm:
        records = weather.calm_weather(records)
    return [to_files(records, f"{out}/weather", _ckpt(out, "weather"), "json", (), every, available_now)]


def read_weather_json(spark: SparkSession, out: str) -> DataFrame:
    schema = (
        "DateTime STRING, Temperature DOUBLE, Humidity FLOAT, WindSpeed DOUBLE, Pressure DOUBLE, Summary STRING"
    )
    return spark.read.schema(schema).json(f"{out}/weather")


def start_sliding_mean_temperature(lines: DataFrame, out: str, every: str | None = "10 seconds",
                                   available_now: bool = False) -> list[StreamingQuery]:
    """Mean temperature per 15-minute window every 5 minutes behind a 30-minute watermark."""
    timed = weather.timed_temperatures(weather.weather_records(lines)).withWatermark("observed_at", EVENT_LATENESS)
    means = weather.sliding_mean_temperature(timed)
    return [to_batch_log(means, f"{out}/means", _ckpt(out, "means"), "update", every, available_now)]


def read_sliding_mean_temperature(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, f"{out}/means", ["window_start"]).select(
        "window_start", "window_end", "AVGTemperature"
    )
