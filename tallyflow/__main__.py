"""Command line: run a batch job over a tables folder, or a stream job over a watched folder.

    python -m tallyflow list
    python -m tallyflow check-files --source /data/raw
    python -m tallyflow load-files --source /data/raw --tables /data/tables
    python -m tallyflow run word_frequency --tables /data/tables --out /data/out/word_frequency
    python -m tallyflow stream sliding_word_count --source /data/feeds/text_feed --run /data/runs/words

``check-files`` counts good and bad lines of raw files in their folders
(``orders``, ``weather``, ``logs``, ``campaigns``), and ``load-files`` stores
them as the table that the jobs on such files read.

Batch results are written as Parquet (or shown with ``--show``). Stream jobs
read Parquet files of the feed's own columns as they arrive in ``--source``;
``--available-now`` processes what is there and stops, and starting again
with the same ``--run`` folder resumes from the checkpoints.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tallyflow.plans import (
    ads,
    campaigns,
    logs,
    orders,
    people,
    purchases,
    ratings,
    raw_files,
    recommendations,
    search,
    stations,
    transactions,
    weather,
)
from tallyflow.sources.files import stream_dropped_files
from tallyflow.streaming import jobs
from tallyflow.streaming.run import finish, state_partitions
from tallyflow.tables import load_table

BATCH_JOBS = {
    "age_flag": people.age_flag_job,
    "mean_connections": people.mean_connections_job,
    "customer_spend": purchases.customer_spend_job,
    "high_value_customers": purchases.high_value_customers_job,
    "top_customers": purchases.top_customers_job,
    "station_minimum": stations.station_minimum_job,
    "station_maximum": stations.station_maximum_job,
    "rating_histogram": ratings.rating_histogram_job,
    "top_rated": ratings.top_rated_job,
    "top_rated_scaled": ratings.top_rated_scaled_job,
    "item_rating_summary": ratings.item_rating_summary_job,
    "genre_rating_summary": ratings.genre_rating_summary_job,
    "recommended_titles": recommendations.recommended_titles_job,
    "approx_distinct_raters_per_item": ratings.approx_distinct_raters_job,
    "relayout": search.relayout_job,
    "word_frequency": search.word_frequency_job,
    "search_term_frequency": search.search_term_frequency_job,
    "empty_line_count": search.empty_line_count_job,
    "search_tokens": search.search_tokens_job,
    "approx_top_search_terms": search.approx_top_search_terms_job,
    "batch_word_count": search.batch_word_count_job,
    "running_word_totals": search.running_word_totals_job,
    "running_word_updates": search.running_word_updates_job,
    "new_search_terms": search.new_search_terms_job,
    "sliding_word_count": search.sliding_word_count_job,
    "sliding_prefix_count": search.sliding_prefix_count_job,
    "sliding_sum": search.sliding_sum_job,
    "sliding_sum_filled": search.sliding_sum_filled_job,
    "sliding_value_count": search.sliding_value_count_job,
    "sliding_line_count": search.sliding_line_count_job,
    "sliding_top_words": search.sliding_top_words_job,
    "campaign_rows": campaigns.campaign_rows_job,
    "keyword_cost": campaigns.keyword_cost_job,
    "keyword_cost_cased": campaigns.keyword_cost_cased_job,
    "log_group_sizes": logs.log_group_sizes_job,
    "log_level_counts": logs.log_level_counts_job,
    "log_level_hourly": logs.log_level_hourly_job,
    "decode_transactions": transactions.decode_transactions_job,
    "delayed_transactions": transactions.delayed_transactions_job,
    "late_transactions": transactions.late_transactions_job,
    "sliding_invoice_backfill": transactions.sliding_invoice_backfill_job,
    "tumbling_invoice_total": transactions.tumbling_invoice_total_job,
    "member_spend": transactions.member_spend_job,
    "weekly_country_running_spend": transactions.weekly_country_running_spend_job,
    "enrich_transactions": transactions.enrich_transactions_job,
    "enrich_transactions_inner": transactions.enrich_transactions_inner_job,
    "running_card_spend": transactions.running_card_spend_job,
    "spend_by_country_window": transactions.spend_by_country_window_job,
    "unusual_card_amounts": transactions.unusual_card_amounts_job,
    "approx_txn_amount_quantiles": transactions.approx_txn_amount_quantiles_job,
    "approx_distinct_cards_per_window": transactions.approx_distinct_cards_per_window_job,
    "decode_ad_feed": ads.decode_ad_feed_job,
    "attribution_backfill": ads.attribution_backfill_job,
    "campaign_click_through": ads.campaign_click_through_job,
    "impressions_per_campaign_window": ads.impressions_per_campaign_window_job,
    "completed_orders": orders.completed_orders_job,
    "order_ingest": orders.order_ingest_job,
    "latest_order_status": orders.latest_order_status_job,
    "order_status_history": orders.order_status_history_job,
    "order_status_totals": orders.order_status_totals_job,
    "weather_to_json": weather.weather_to_json_job,
    "calm_weather": weather.calm_weather_job,
    "weather_daily_summary": weather.weather_daily_summary_job,
    "sliding_temperature_backfill": weather.sliding_temperature_backfill_job,
}

# Stream jobs over one feed of Parquet files: (start, read, feed table whose columns the files carry).
FEED_STREAMS = {
    "batch_word_count": (jobs.start_batch_word_count, jobs.read_batch_word_count, "text_feed"),
    "counts_per_micro_batch": (jobs.start_counts_per_micro_batch, jobs.read_counts_per_micro_batch, "text_feed"),
    "running_word_totals": (jobs.start_running_word_totals, jobs.read_running_word_totals, "text_feed"),
    "running_word_updates": (jobs.start_running_word_updates, jobs.read_running_word_updates, "text_feed"),
    "new_search_terms": (jobs.start_new_search_terms, jobs.read_new_search_terms, "text_feed"),
    "sliding_word_count": (jobs.start_sliding_word_count, jobs.read_sliding_word_count, "text_feed"),
    "sliding_prefix_count": (jobs.start_sliding_prefix_count, jobs.read_sliding_prefix_count, "text_feed"),
    "sliding_sum": (jobs.start_sliding_sum, jobs.read_sliding_sum, "text_feed"),
    "sliding_sum_filled": (jobs.start_sliding_sum_filled, jobs.read_sliding_sum_filled, "text_feed"),
    "sliding_value_count": (jobs.start_sliding_value_count, jobs.read_sliding_value_count, "text_feed"),
    "sliding_line_count": (jobs.start_sliding_line_count, jobs.read_sliding_line_count, "text_feed"),
    "sliding_top_words": (jobs.start_sliding_top_words, jobs.read_sliding_top_words, "text_feed"),
    "decode_transactions": (jobs.start_decode_transactions, jobs.read_decode_transactions, "txn_messages"),
    "tumbling_invoice_total": (jobs.start_tumbling_invoice_total, jobs.read_tumbling_invoice_total, "txn_messages"),
    "sliding_invoice_total": (jobs.start_sliding_invoice_total, jobs.read_sliding_invoice_total, "txn_messages"),
    "running_card_spend": (jobs.start_running_card_spend, jobs.read_running_card_spend, "txn_messages"),
}

# Stream jobs over a watched folder of dropped files.
FILE_STREAMS = {
    "completed_orders": (jobs.start_completed_orders, jobs.read_completed_orders),
    "order_ingest": (jobs.start_order_ingest, jobs.read_order_ingest),
    "latest_order_status": (jobs.start_latest_order_status, jobs.read_latest_order_status),
    "order_status_totals": (jobs.start_order_status_totals, jobs.read_order_status_totals),
    "weather_to_json": (jobs.start_weather_to_json, jobs.read_weather_json),
    "sliding_mean_temperature": (jobs.start_sliding_mean_temperature, jobs.read_sliding_mean_temperature),
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tallyflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    for command in ("check-files", "load-files"):
        files = sub.add_parser(command)
        files.add_argument("--source", required=True, help="folder that holds the folders of raw files")
        if command == "load-files":
            files.add_argument("--tables", required=True)
    run = sub.add_parser("run")
    run.add_argument("job", choices=sorted(BATCH_JOBS))
    run.add_argument("--tables", required=True)
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=0)
    stream = sub.add_parser("stream")
    stream.add_argument("job", choices=sorted({*FEED_STREAMS, *FILE_STREAMS}))
    stream.add_argument("--source", required=True)
    stream.add_argument("--run", required=True)
    stream.add_argument("--tables", help="folder of the stored tables, for the feed's column types")
    stream.add_argument("--available-now", action="store_true")
    stream.add_argument("--max-files", type=int, default=1)
    stream.add_argument("--state-partitions", type=int, help="shuffle and state partitions of a new query")
    stream.add_argument("--show", type=int, default=0)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("batch:", " ".join(sorted(BATCH_JOBS)))
        print("stream:", " ".join(sorted({*FEED_STREAMS, *FILE_STREAMS})))
        return 0

    spark = SparkSession.builder.appName(f"tallyflow-{getattr(args, 'job', args.command)}").getOrCreate()
    if args.command == "check-files":
        report = raw_files.raw_file_report(spark, args.source).orderBy("file_path")
        report.show(1000, truncate=False)
        return 0
    if args.command == "load-files":
        raw_files.load_raw_files(spark, args.source, args.tables)
        return 0
    if args.command == "run":
        result = BATCH_JOBS[args.job](spark, args.tables)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        if args.show or not args.out:
            result.show(args.show or 20, truncate=False)
        return 0

    if args.job in FEED_STREAMS:
        start, read, table = FEED_STREAMS[args.job]
        if not args.tables:
            parser.error("--tables is needed to know the feed's columns")
        schema = load_table(spark, args.tables, table).schema
        source = spark.readStream.schema(schema).option("maxFilesPerTrigger", args.max_files).parquet(args.source)
    else:
        start, read = FILE_STREAMS[args.job]
        source = stream_dropped_files(spark, args.source, max_files=args.max_files)
    with state_partitions(spark, args.state_partitions):
        queries = start(source, args.run, available_now=args.available_now)
    finish(queries)
    if args.show:
        read(spark, args.run).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
