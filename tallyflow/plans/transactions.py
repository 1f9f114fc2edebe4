"""Card transactions arriving as JSON messages, and the card-holder lookup.

Messages are decoded once into typed rows; text that is not a JSON object is
quarantined. The decoded rows feed invoice totals per event-time window,
late-data audits, lookups of the card holder, and sketches of amounts and
distinct cards. Every transform works on a stream as well as on a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.functions.decode import TRANSACTION_FIELDS, is_json_object, parse_once, transaction_columns
from tallyflow.functions.time import floor_time, utc_day, whole_seconds_between
from tallyflow.operators.joins import enrich
from tallyflow.operators.slices import with_neighbouring_slices
from tallyflow.operators.windows import micros, window_agg
from tallyflow.sources.sinks import quarantine
from tallyflow.tables import load_table, run_dir

INVOICE_WINDOW, INVOICE_SLIDE = "15 minutes", "5 minutes"
LATENESS = "30 minutes"
CARD_COLUMNS = ("member_id", "card_issue_date", "country", "state")
TXN_COLUMNS = ("card_id", "amount", "postal_code", "post_id", "transaction_dt")


def tag_messages(messages: DataFrame) -> DataFrame:
    """Each message with its decoded fields, or a reason when it is not a JSON object."""
    parsed = parse_once(
        messages, ["msg_seq", "received_at", "value"],
        j=F.from_json("value", TRANSACTION_FIELDS), valid=is_json_object(F.col("value")),
    )
    return parsed.select(
        "msg_seq",
        "received_at",
        "value",
        *transaction_columns(F.col("j")),
        F.when(~F.col("valid"), F.lit("not a JSON object")).alias("reason"),
    )


def decode_transactions(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid messages as typed rows, and invalid ones with a reason."""
    tagged = tag_messages(messages)
    good = tagged.where(F.col("reason").isNull()).select("msg_seq", "received_at", *TXN_COLUMNS)
    bad = tagged.where(F.col("reason").isNotNull()).select("msg_seq", "received_at", "value", "reason")
    return good, bad


def delayed_transactions(txns: DataFrame, more_than: str = LATENESS) -> DataFrame:
    """Transactions received more than ``more_than`` after their own time."""
    late = txns.where(
        F.col("transaction_dt").isNotNull()
        & (F.col("received_at") > F.col("transaction_dt") + F.expr(f"INTERVAL {more_than}"))
    )
    return late.select(
        "msg_seq", "card_id", "amount", "transaction_dt", "received_at",
        whole_seconds_between(F.col("transaction_dt"), F.col("received_at")).alias("delay_seconds"),
    )


def late_transactions(txns: DataFrame, delay: str = LATENESS, trigger: str = "10 seconds") -> DataFrame:
    """Messages that a ``delay`` event-time watermark would drop, for audit.

    The stream is cut into micro-batches by arrival time, one per ``trigger``.
    A batch's watermark is the latest transaction time of all earlier batches
    minus ``delay``; a message whose time is below it is late.

    The running maximum over batches is a two-level prefix scan: within each
    UTC day in parallel, and over the one-row-per-day maxima of earlier days,
    so no step orders more than a day of batches in one task.
    """
    t = micros(trigger)
    timed = txns.where(F.col("transaction_dt").isNotNull()).withColumn(
        "batch_at", floor_time(F.col("received_at"), t)
    )
    per_batch = timed.groupBy("batch_at").agg(F.max("transaction_dt").alias("batch_max")).withColumn(
        "day", utc_day(F.col("batch_at"))
    )
    earlier_in_day = Window.partitionBy("day").orderBy("batch_at").rowsBetween(Window.unboundedPreceding, -1)
    per_batch = per_batch.withColumn("before_in_day", F.max("batch_max").over(earlier_in_day))
    # One row per day: ordering them in a single window is small.
    earlier_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_batch.groupBy("day").agg(F.max("batch_max").alias("day_max")).select(
        "day", F.max("day_max").over(earlier_days).alias("before_day")
    )
    marks = per_batch.join(per_day, "day").select(
        "batch_at",
        (F.greatest("before_in_day", "before_day") - F.expr(f"INTERVAL {delay}")).alias("watermark"),
    )
    late = timed.join(marks, "batch_at").where(F.col("transaction_dt") < F.col("watermark"))
    return late.select(
        "msg_seq", "card_id", "amount", "transaction_dt", "received_at", "watermark",
        whole_seconds_between(F.col("transaction_dt"), F.col("watermark")).alias("behind_seconds"),
    )


def invoice_totals(
    txns: DataFrame, size: str = INVOICE_WINDOW, slide: str | None = None
) -> DataFrame:
    """Sum of non-null amounts per event-time window (null when all are null)."""
    timed = txns.where(F.col("transaction_dt").isNotNull())
    return window_agg(
        timed, "transaction_dt", size, slide, [],
        [F.sum(F.col("amount").cast("bigint")).alias("Total_invoice")],
    )


def with_cards(txns: DataFrame, cards: DataFrame, how: str = "left") -> DataFrame:
    """Each transaction with its card holder's member, issue date, country and state."""
    lookup = cards.select("card_id", *CARD_COLUMNS)
    joined = enrich(txns, lookup, on="card_id", how=how)
    return joined.select("msg_seq", *TXN_COLUMNS, *CARD_COLUMNS)


def _spend() -> list[Column]:
    """Messages and non-null amount of a group."""
    return [F.count(F.lit(1)).alias("txns"), F.sum(F.col("amount").cast("bigint")).alias("total_amount")]


def _summed_spend() -> list[Column]:
    """The same from groups that were summed before."""
    return [F.sum(c).alias(c) for c in ("txns", "total_amount")]


def member_spend(txns: DataFrame, cards: DataFrame) -> DataFrame:
    """Messages and amount per card member; unknown cards form the null member.

    Messages are summed per card first, so the join sees each card once.
    """
    per_card = txns.groupBy("card_id").agg(*_spend())
    return enrich(per_card, cards.select("card_id", "member_id"), "card_id").groupBy("member_id").agg(*_summed_spend())


def spend_by_country_window(txns: DataFrame, cards: DataFrame, size: str = INVOICE_WINDOW) -> DataFrame:
    """Messages and amount per card-issuing country per event-time window, summed per card first."""
    timed = txns.where(F.col("transaction_dt").isNotNull()).select("card_id", "amount", "transaction_dt")
    per_card = window_agg(timed, "transaction_dt", size, None, ["card_id"], _spend())
    joined = enrich(per_card, cards.select("card_id", "country"), "card_id")
    return joined.groupBy("window_start", "window_end", "country").agg(*_summed_spend())


def weekly_country_running_spend(txns: DataFrame, cards: DataFrame) -> DataFrame:
    """Messages and amount per card-issuing country and week, with the country's running total.

    Weeks start on Monday 00:00 UTC. Unknown cards form the null country, and
    messages without a time are left out. The running total is taken over one
    row per country and week.
    """
    week = F.trunc(utc_day(F.col("transaction_dt")), "week").alias("week_start")
    per_card = txns.where(F.col("transaction_dt").isNotNull()).groupBy("card_id", week).agg(*_spend())
    joined = enrich(per_card, cards.select("card_id", "country"), "card_id")
    weekly = joined.groupBy("country", "week_start").agg(*_summed_spend()).fillna(0, ["total_amount"])
    so_far = Window.partitionBy("country").orderBy("week_start")
    return weekly.withColumn("running_amount", F.sum("total_amount").over(so_far))


def unusual_card_amounts(
    txns: DataFrame, earlier_at_least: int = 10, deviations: float = 3.0, slice_width: str = "10 minutes"
) -> DataFrame:
    """Transactions above the mean of the card's earlier amounts by more than ``deviations`` standard deviations.

    Transactions without card, amount or time are left out. A card's
    transactions follow each other by time, then ``msg_seq``, and only those
    with ``earlier_at_least`` before them are judged. Count, sum and sum of
    squares are carried from slice to slice, so a busy card is spread over
    tasks; they are exact, so equal amounts deviate by exactly nothing.
    """
    wide = F.col("amount").cast("bigint")
    parts = {"n": F.lit(1), "total": wide, "squares": wide.cast("decimal(10,0)") * wide.cast("decimal(10,0)")}
    used = txns.select("msg_seq", "card_id", "amount", "transaction_dt").dropna()
    sliced = with_neighbouring_slices(
        used, "card_id", "transaction_dt", slice_width,
        [F.sum(part).alias(name) for name, part in parts.items()],
        lambda slices: [F.sum(name).over(slices.rowsBetween(Window.unboundedPreceding, -1)).alias(f"{name}_before")
                        for name in parts],
    )
    earlier = Window.partitionBy("card_id", "slice").orderBy("transaction_dt", "msg_seq").rowsBetween(
        Window.unboundedPreceding, -1)
    so_far = sliced.select("msg_seq", "card_id", "amount", "transaction_dt", *[
        (F.coalesce(F.sum(part).over(earlier), F.lit(0)) + F.coalesce(f"{name}_before", F.lit(0))).alias(name)
        for name, part in parts.items()
    ])
    exact = F.col("total").cast("decimal(19,0)")
    spread = F.sqrt((F.col("n").cast("decimal(19,0)") * F.col("squares") - exact * exact).cast("double"))
    judged = so_far.where(F.col("n") >= earlier_at_least).withColumn(
        "upper_limit", (F.col("total") + deviations * spread) / F.col("n"))
    return judged.where(F.col("amount") > F.col("upper_limit")).select(
        "msg_seq", "card_id", "amount", "transaction_dt", F.col("n").alias("earlier"), "upper_limit")


def card_totals(txns: DataFrame) -> DataFrame:
    """Messages and amount per card since the start; null cards are left out."""
    return txns.where(F.col("card_id").isNotNull()).groupBy("card_id").agg(
        F.count(F.lit(1)).alias("txns"), F.sum(F.col("amount").cast("bigint")).alias("total_amount")
    )


def approx_amount_quantiles(txns: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median, 90th and 99th percentile of amounts per UTC day.

    Percentiles come from mergeable quantile summaries whose rank error is
    about ``1 / accuracy`` of the day's count; each result is an actual amount.
    """
    rows = txns.where(F.col("amount").isNotNull() & F.col("transaction_dt").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    per_day = rows.groupBy(utc_day(F.col("transaction_dt")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    )
    return per_day.select(
        "day", "n",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_distinct_cards_per_window(txns: DataFrame, size: str = INVOICE_WINDOW, lg_k: int = 14) -> DataFrame:
    """Approximate distinct cards per event-time window from mergeable HLL sketches."""
    rows = txns.where(F.col("card_id").isNotNull() & F.col("transaction_dt").isNotNull())
    return window_agg(
        rows, "transaction_dt", size, None, [],
        [F.hll_sketch_estimate(F.hll_sketch_agg("card_id", lg_k)).alias("cards")],
    )


# ------------------------------------------------------------ table bindings


def decoded_messages(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    """Decode the transaction table, quarantining and counting invalid messages for ``job``."""
    tagged = tag_messages(load_table(spark, tables_dir, "txn_messages"))
    quarantine(tagged, f"{run_dir(spark, job)}/quarantine", ["msg_seq", "received_at", "value", "reason"])
    return tagged.where(F.col("reason").isNull()).select("msg_seq", "received_at", *TXN_COLUMNS)


def _txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_transactions(load_table(spark, tables_dir, "txn_messages"))[0]


def decode_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decoded_messages(spark, tables_dir, "decode_transactions")


def delayed_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delayed_transactions(decoded_messages(spark, tables_dir, "delayed_transactions"))


def late_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_transactions(_txns(spark, tables_dir))


def sliding_invoice_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoice_totals(_txns(spark, tables_dir), INVOICE_WINDOW, INVOICE_SLIDE)


def member_spend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return member_spend(_txns(spark, tables_dir), load_table(spark, tables_dir, "cards"))


def weekly_country_running_spend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_country_running_spend(_txns(spark, tables_dir), load_table(spark, tables_dir, "cards"))


def unusual_card_amounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unusual_card_amounts(_txns(spark, tables_dir))


def approx_txn_amount_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_amount_quantiles(_txns(spark, tables_dir))


def approx_distinct_cards_per_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_cards_per_window(_txns(spark, tables_dir))


def enrich_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_cards(_txns(spark, tables_dir), load_table(spark, tables_dir, "cards"), "left")


def enrich_transactions_inner_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_cards(_txns(spark, tables_dir), load_table(spark, tables_dir, "cards"), "inner")


def tumbling_invoice_total_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoice_totals(_txns(spark, tables_dir), INVOICE_WINDOW)


def running_card_spend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return card_totals(_txns(spark, tables_dir))


def spend_by_country_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend_by_country_window(_txns(spark, tables_dir), load_table(spark, tables_dir, "cards"))


# ------------------------------------- expected results as SQL (DuckDB dialect)


def _json_int_sql(field: str, sql_type: str) -> str:
    return (
        f"CASE WHEN json_type(value, '$.{field}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract_string(value, '$.{field}') AS {sql_type}) END"
    )


DECODED_TRANSACTIONS_CTE = rf"""
WITH m AS (
  SELECT msg_seq, received_at, value, json_extract_string(value, '$.transaction_dt') AS dt FROM txn_messages
  WHERE (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT'),
d AS (
  SELECT msg_seq, received_at,
    {_json_int_sql('card_id', 'BIGINT')} AS card_id,
    {_json_int_sql('amount', 'INTEGER')} AS amount,
    {_json_int_sql('postal_code', 'BIGINT')} AS postal_code,
    {_json_int_sql('post_id', 'BIGINT')} AS post_id,
    CASE WHEN regexp_full_match(dt, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}') THEN TRY_CAST(dt || 'Z' AS TIMESTAMPTZ)
         WHEN regexp_full_match(dt, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?Z') THEN TRY_CAST(dt AS TIMESTAMPTZ)
    END AS transaction_dt
  FROM m)
"""

DECODED_TRANSACTIONS_SQL = DECODED_TRANSACTIONS_CTE + """
SELECT msg_seq, received_at, card_id, amount, postal_code, post_id, transaction_dt FROM d
"""

DELAYED_OVER_30_MINUTES_SQL = DECODED_TRANSACTIONS_CTE + """
SELECT msg_seq, card_id, amount, transaction_dt, received_at,
       CAST((epoch_us(received_at) - epoch_us(transaction_dt)) // 1000000 AS BIGINT) AS delay_seconds
FROM d WHERE transaction_dt IS NOT NULL AND received_at > transaction_dt + INTERVAL 30 MINUTE
"""

SLIDING_INVOICE_SUMS_SQL = DECODED_TRANSACTIONS_CTE + """
, w AS (SELECT CAST(floor(epoch(transaction_dt) / 300) * 300 AS BIGINT) - k * 300 AS ws, amount
        FROM d, range(0, 3) r(k) WHERE transaction_dt IS NOT NULL)
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 900) AS window_end,
       CAST(sum(amount) AS BIGINT) AS Total_invoice
FROM w GROUP BY ws
"""

TUMBLING_INVOICE_SUMS_SQL = DECODED_TRANSACTIONS_CTE + """
, w AS (SELECT CAST(floor(epoch(transaction_dt) / 900) * 900 AS BIGINT) AS ws, amount
        FROM d WHERE transaction_dt IS NOT NULL)
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 900) AS window_end,
       CAST(sum(amount) AS BIGINT) AS Total_invoice
FROM w GROUP BY ws
"""

MEMBER_TOTALS_SQL = DECODED_TRANSACTIONS_CTE + """
SELECT c.member_id, count(*) AS txns, CAST(sum(d.amount) AS BIGINT) AS total_amount
FROM d LEFT JOIN cards c ON d.card_id = c.card_id GROUP BY c.member_id
"""


def _with_cards_sql(join: str) -> str:
    return DECODED_TRANSACTIONS_CTE + f"""
SELECT d.msg_seq, d.card_id, d.amount, d.postal_code, d.post_id, d.transaction_dt,
       c.member_id, c.card_issue_date, c.country, c.state
FROM d {join} JOIN cards c ON d.card_id = c.card_id
"""


TRANSACTIONS_WITH_CARDS_SQL = _with_cards_sql("LEFT")
TRANSACTIONS_OF_KNOWN_CARDS_SQL = _with_cards_sql("INNER")

CARD_TOTALS_SQL = DECODED_TRANSACTIONS_CTE + """
SELECT card_id, count(*) AS txns, CAST(sum(amount) AS BIGINT) AS total_amount
FROM d WHERE card_id IS NOT NULL GROUP BY card_id
"""

WEEKLY_COUNTRY_TOTALS_SQL = DECODED_TRANSACTIONS_CTE + """
, w AS (SELECT c.country, CAST(floor((floor(epoch(d.transaction_dt) / 86400) + 3) / 7) * 7 - 3 AS INTEGER) AS day, d.amount
        FROM d LEFT JOIN cards c ON d.card_id = c.card_id WHERE d.transaction_dt IS NOT NULL),
t AS (SELECT country, DATE '1970-01-01' + day AS week_start, count(*) AS txns,
             CAST(coalesce(sum(amount), 0) AS BIGINT) AS total_amount FROM w GROUP BY country, day)
SELECT *, CAST(sum(total_amount) OVER (PARTITION BY country ORDER BY week_start) AS BIGINT) AS running_amount FROM t
"""

COUNTRY_WINDOW_TOTALS_SQL = DECODED_TRANSACTIONS_CTE + """
, w AS (SELECT CAST(floor(epoch(d.transaction_dt) / 900) * 900 AS BIGINT) AS ws, c.country, d.amount
        FROM d LEFT JOIN cards c ON d.card_id = c.card_id WHERE d.transaction_dt IS NOT NULL)
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 900) AS window_end, country,
       count(*) AS txns, CAST(sum(amount) AS BIGINT) AS total_amount
FROM w GROUP BY ws, country
"""

AMOUNTS_ABOVE_EARLIER_ONES_SQL = DECODED_TRANSACTIONS_CTE + """
, h AS (SELECT msg_seq, card_id, amount, transaction_dt, count(*) OVER e AS n,
               sum(amount::HUGEINT) OVER e AS s, sum(amount::HUGEINT * amount) OVER e AS q
        FROM d WHERE card_id IS NOT NULL AND amount IS NOT NULL AND transaction_dt IS NOT NULL
        WINDOW e AS (PARTITION BY card_id ORDER BY transaction_dt, msg_seq
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
l AS (SELECT *, (s + 3 * sqrt((n * q - s * s)::DOUBLE)) / n AS upper_limit FROM h WHERE n >= 10)
SELECT msg_seq, card_id, amount, transaction_dt, n AS earlier, upper_limit FROM l WHERE amount > upper_limit
"""
