"""Jobs over the typed-in text feed: search phrases and number lines.

The feed has two channels. Search lines are cut into tokens at single spaces
(tabs stay inside tokens, trailing empty tokens are dropped) and counted in
several ways: over the whole feed, per arrival batch, per sliding window, or
as a sketch of the most frequent terms. Number lines carry one integer each
and are summed per sliding window.

Every transform here takes and returns DataFrames and works on a batch or a
streaming DataFrame alike; window filling and ranking run on finished results.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyflow.functions.text import split_drop_trailing, split_keep_all, strict_bigint
from tallyflow.operators.aggregates import count_by, order_by_measure
from tallyflow.operators.layout import compact, rebalance, with_prefix
from tallyflow.operators.windows import (
    fill_empty_windows,
    first_window_start,
    last_window_start,
    top_k_per_group,
    window_agg,
)
from tallyflow.tables import load_table

# Arrival batches and sliding windows of the feed jobs, as durations.
BATCH = "5 seconds"
WORD_WINDOW, WORD_SLIDE = "20 seconds", "4 seconds"
SHORT_WINDOW, SHORT_SLIDE = "12 seconds", "4 seconds"
TREND_WINDOW, TREND_SLIDE = "1 hour", "15 minutes"


def search_lines(text_feed: DataFrame) -> DataFrame:
    return text_feed.where(F.col("channel") == "search")


def number_lines(text_feed: DataFrame) -> DataFrame:
    return text_feed.where(F.col("channel") == "numbers")


def tokens(
    lines: DataFrame,
    lowercase: bool = False,
    keep_trailing: bool = False,
    keep: tuple[str, ...] = (),
    out: str = "word",
) -> DataFrame:
    """One row per token of ``value``, carrying the ``keep`` columns along.

    Tokens keep their punctuation. ``lowercase`` applies Unicode lower-casing
    after the split. ``keep_trailing`` keeps trailing empty tokens (``"a "``
    gives ``"a"`` and ``""``).
    """
    pieces = split_keep_all("value") if keep_trailing else split_drop_trailing("value")
    exploded = lines.select(*keep, F.explode(pieces).alias(out))
    return exploded.withColumn(out, F.lower(out)) if lowercase else exploded


# ---------------------------------------------------------------- whole feed


def word_frequency(lines: DataFrame) -> DataFrame:
    """Occurrences of each lower-cased token, most frequent first, ties by word."""
    counts = tokens(lines, lowercase=True).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return order_by_measure(counts, "count", ["word"])


def first_seen_words(lines: DataFrame) -> DataFrame:
    """Each lower-cased token with the arrival of the earliest line that holds it."""
    found = tokens(lines, lowercase=True, keep=("arrived_at",)).where(F.col("word") != "")
    return found.groupBy("word").agg(F.min("arrived_at").alias("first_seen"))


def new_words(lines: DataFrame) -> DataFrame:
    """Tokens of a live feed that no earlier micro-batch held, each with its earliest arrival.

    State is one flag per word, so a micro-batch touches only the words it
    holds. Each task first reduces its own lines to one row per word and Arrow
    batch, so a word that is in every line does not send every line to one task.
    """
    found = tokens(lines, lowercase=True, keep=("arrived_at",)).where(F.col("word") != "").select(
        "word", F.unix_micros("arrived_at").alias("at"))

    def earliest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.groupby("word", as_index=False)["at"].min()

    def report_once(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if not state.exists:
            state.update((True,))
            yield pd.DataFrame({"word": [key[0]], "at": [min(int(batch["at"].min()) for batch in batches)]})

    schema = "word string, at bigint"
    fresh = found.mapInPandas(earliest, schema).groupBy("word").applyInPandasWithState(
        report_once, schema, "seen boolean", "append", GroupStateTimeout.NoTimeout)
    return fresh.select("word", F.timestamp_micros("at").alias("first_seen"))


def search_term_frequency(lines: DataFrame) -> DataFrame:
    """The search-term count under its second name; identical rows to ``word_frequency``."""
    return word_frequency(lines)


def search_tokens(lines: DataFrame) -> DataFrame:
    """One row per token with its line id and zero-based position, case kept."""
    return lines.select(
        "line_id", F.posexplode(split_drop_trailing("value")).alias("position", "token")
    ).withColumn("position", F.col("position").cast("int"))


def empty_line_count(lines: DataFrame) -> DataFrame:
    """Lines that are exactly empty, counted as a side metric of one full pass.

    The pass writes nowhere; a production job attaches the same observation to
    whatever pass it already makes over the lines.
    """
    seen = Observation("lines")
    observed = lines.observe(
        seen,
        F.count_if(F.col("value") == "").alias("empty_lines"),
        F.count(F.lit(1)).alias("lines"),
    )
    observed.write.format("noop").mode("overwrite").save()
    empty = int(seen.get["empty_lines"])
    return lines.sparkSession.range(1).select(F.lit(empty).cast("bigint").alias("empty_lines"))


def relayout(df: DataFrame, spread: int = 20, merge: int = 10) -> DataFrame:
    """The same rows spread over ``spread`` partitions, then merged into ``merge``."""
    return compact(rebalance(df, spread), merge)


def approx_top_search_terms(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent lower-cased terms with their counts.

    Counts are combined per task before the shuffle and each task passes on
    its own ``k`` best, so the answer is exact on any feed, however many rare
    words it has; the stated error of the report is an upper bound.
    """
    top = count_by(tokens(lines, lowercase=True), ["word"], out="approx_count").orderBy(
        F.col("approx_count").desc(), "word").limit(k)
    # At most k rows remain, so one ordered window over them is cheap.
    rank = F.row_number().over(Window.orderBy(F.col("approx_count").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "approx_count")


# ----------------------------------------------------------- arrival windows


def batch_word_counts(lines: DataFrame, batch: str = BATCH) -> DataFrame:
    """Case-sensitive token counts per arrival batch; nothing carries over."""
    counts = window_agg(
        tokens(lines, keep=("arrived_at",)), "arrived_at", batch, None, ["word"],
        [F.count(F.lit(1)).alias("count")],
    )
    return counts.select(F.col("window_start").alias("batch_start"), "word", "count")


def running_word_counts(lines: DataFrame, keep_trailing: bool = False, out: str = "total") -> DataFrame:
    """Case-sensitive token totals since the start of the feed."""
    return tokens(lines, keep_trailing=keep_trailing).groupBy("word").agg(
        F.count(F.lit(1)).alias(out)
    )


def sliding_word_counts(
    lines: DataFrame,
    size: str = WORD_WINDOW,
    slide: str = WORD_SLIDE,
    lowercase: bool = False,
    prefix: str | None = None,
    drop_empty: bool = False,
) -> DataFrame:
    """Token counts per sliding window; only tokens that occur get a row."""
    t = tokens(lines, lowercase=lowercase, keep=("arrived_at",))
    if prefix is not None:
        t = with_prefix(t, "word", prefix, lowercase=False)
    if drop_empty:
        t = t.where(F.col("word") != "")
    return window_agg(t, "arrived_at", size, slide, ["word"], [F.count(F.lit(1)).alias("count")])


def sliding_value_counts(lines: DataFrame, size: str = SHORT_WINDOW, slide: str = SHORT_SLIDE) -> DataFrame:
    """Counts of each whole line per sliding window."""
    return window_agg(lines, "arrived_at", size, slide, ["value"], [F.count(F.lit(1)).alias("count")])


def sliding_line_totals(lines: DataFrame, size: str = SHORT_WINDOW, slide: str = SHORT_SLIDE) -> DataFrame:
    """Number of lines per sliding window that holds any."""
    return window_agg(lines, "arrived_at", size, slide, [], [F.count(F.lit(1)).alias("lines")])


def tag_numbers(lines: DataFrame) -> DataFrame:
    """Number lines with their parsed value, or a reason when the line is not an integer."""
    n = strict_bigint(F.col("value"))
    return lines.select(
        "line_id", "arrived_at", "value", n.alias("number"),
        F.when(n.isNull(), F.lit("not a 64-bit integer")).alias("reason"),
    )


def partial_number_sums(numbers: DataFrame, size: str = SHORT_WINDOW, slide: str = SHORT_SLIDE) -> DataFrame:
    """Sum of valid numbers per sliding window that holds any, in 38-digit decimals.

    ``numbers`` are tagged number lines; quarantined ones are ignored. Part of
    a sum may leave the 64-bit range although the whole stays within it, so
    parts are added as decimals.
    """
    valid = numbers.where(F.col("reason").isNull())
    return window_agg(
        valid, "arrived_at", size, slide, [], [F.sum(F.col("number").cast("decimal(38,0)")).alias("total")]
    )


def sliding_number_sums(
    numbers: DataFrame, size: str = SHORT_WINDOW, slide: str = SHORT_SLIDE
) -> DataFrame:
    """The finished sums of ``partial_number_sums`` as 64-bit integers."""
    sums = partial_number_sums(numbers, size, slide)
    return sums.withColumn("total", F.col("total").cast("bigint"))


def last_arrival_micros(lines: DataFrame, ts: str = "arrived_at") -> int | None:
    """The latest time in ``lines`` as microseconds since the epoch (one scalar)."""
    return lines.agg(F.max(F.unix_micros(ts))).first()[0]


def spans_from_first(
    timed: DataFrame, keys: list[str], ts: str, last_micros: int, size: str, slide: str
) -> DataFrame:
    """Per key: the first window holding its earliest row, through the window
    starting at ``last_micros`` rounded down to the slide."""
    firsts = timed.groupBy(*keys).agg(F.min(ts).alias("first_ts"))
    return firsts.where(F.col("first_ts").isNotNull()).select(
        *keys,
        first_window_start(F.col("first_ts"), size, slide).alias("first"),
        last_window_start(F.timestamp_micros(F.lit(last_micros)), slide).alias("last"),
    )


def sliding_prefix_counts(
    lines: DataFrame, prefix: str = "big", size: str = SHORT_WINDOW, slide: str = SHORT_SLIDE
) -> DataFrame:
    """Counts of lower-cased words with ``prefix`` per window, zeros kept once a word is seen.

    Each word gets a row for every window from the first one holding its first
    occurrence through the window starting at the feed's last arrival.
    """
    counts = sliding_word_counts(lines, size, slide, lowercase=True, prefix=prefix)
    words = with_prefix(tokens(lines, lowercase=True, keep=("arrived_at",)), "word", prefix, lowercase=False)
    spans = spans_from_first(words, ["word"], "arrived_at", last_arrival_micros(lines), size, slide)
    return fill_empty_windows(counts, spans, ["word"], "count", size, slide)


def sliding_sums_filled(
    numbers: DataFrame, size: str = SHORT_WINDOW, slide: str = SHORT_SLIDE
) -> DataFrame:
    """Window sums with 0 for every empty window between the first and last valid number."""
    valid = numbers.where(F.col("reason").isNull())
    sums = sliding_number_sums(numbers, size, slide)
    spans = spans_from_first(valid, [], "arrived_at", last_arrival_micros(valid), size, slide)
    return fill_empty_windows(sums, spans, [], "total", size, slide)


def sliding_line_counts_filled(
    lines: DataFrame, size: str = SHORT_WINDOW, slide: str = SHORT_SLIDE
) -> DataFrame:
    """Lines per window with 0 for every empty window between the first and last line."""
    totals = sliding_line_totals(lines, size, slide)
    spans = spans_from_first(lines, [], "arrived_at", last_arrival_micros(lines), size, slide)
    return fill_empty_windows(totals, spans, [], "lines", size, slide)


def top_words_per_window(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each window, ties by word, ranked from 1."""
    top = top_k_per_group(
        counts, ["window_start"], k, [F.col("count").desc(), F.col("word").asc()]
    )
    return top.select("window_start", "window_end", F.col("rank").cast("int"), "word", "count")


def sliding_top_words(lines: DataFrame, k: int = 10, size: str = TREND_WINDOW, slide: str = TREND_SLIDE) -> DataFrame:
    """Trending terms: the ``k`` most frequent lower-cased words per sliding window."""
    counts = sliding_word_counts(lines, size, slide, lowercase=True, drop_empty=True)
    return top_words_per_window(counts, k)


# ------------------------------------------------------------ table bindings


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "text_feed")


def word_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_frequency(search_lines(_feed(spark, tables_dir)).select("value"))


def new_search_terms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_seen_words(search_lines(load_table(spark, tables_dir, "text_feed")))


def search_term_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_term_frequency(search_lines(_feed(spark, tables_dir)).select("value"))


def search_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_tokens(search_lines(_feed(spark, tables_dir)))


def empty_line_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return empty_line_count(_feed(spark, tables_dir).select("value"))


def relayout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return relayout(_feed(spark, tables_dir))


def approx_top_search_terms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_search_terms(search_lines(_feed(spark, tables_dir)).select("value"))


def _search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_lines(_feed(spark, tables_dir)).select("line_id", "arrived_at", "value")


def _numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_numbers(number_lines(_feed(spark, tables_dir)))


def batch_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill of the per-batch word counts from the stored feed."""
    return batch_word_counts(_search(spark, tables_dir))


def running_word_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_word_counts(_search(spark, tables_dir), out="total")


def running_word_updates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_word_counts(_search(spark, tables_dir), keep_trailing=True, out="count")


def sliding_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sliding_word_counts(_search(spark, tables_dir))


def sliding_prefix_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sliding_prefix_counts(_search(spark, tables_dir))


def sliding_sum_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sliding_number_sums(_numbers(spark, tables_dir))


def sliding_sum_filled_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sliding_sums_filled(_numbers(spark, tables_dir))


def sliding_value_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sliding_value_counts(_search(spark, tables_dir))


def sliding_line_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sliding_line_counts_filled(_search(spark, tables_dir))


def sliding_top_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sliding_top_words(_search(spark, tables_dir))


# ------------------------------------- expected results as SQL (DuckDB dialect)
# Each statement states a job's result over tables registered under their own
# names; the tests run it in DuckDB and compare with the Spark job.

# Tokens of ``value`` split at single spaces with trailing empty tokens dropped.
SPACE_SPLIT_SQL = (
    "CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(value, ' '), ' ') END"
)


def unicode_lower_sql(expr: str) -> str:
    """DuckDB lower-casing adjusted to the Unicode root mapping (dotted capital I, final sigma)."""
    return (
        f"regexp_replace(lower(replace({expr}, 'İ', 'i̇')), "
        r"'(\p{L})σ([^\p{L}]|$)', '\1ς\2', 'g')"
    )


SEARCH_TOKENS_CTE = f"""
WITH lines AS (SELECT line_id, arrived_at, value FROM text_feed WHERE channel = 'search'),
toks AS (SELECT line_id, arrived_at, unnest({SPACE_SPLIT_SQL}) AS word FROM lines)
"""

LOWERCASED_TOKEN_COUNTS_SQL = SEARCH_TOKENS_CTE + f"""
SELECT {unicode_lower_sql('word')} AS word, count(*) AS count
FROM toks GROUP BY 1 ORDER BY count DESC, word
"""

FIRST_ARRIVAL_PER_WORD_SQL = SEARCH_TOKENS_CTE + f"""
SELECT {unicode_lower_sql('word')} AS word, min(arrived_at) AS first_seen FROM toks WHERE word <> '' GROUP BY 1
"""

EMPTY_LINES_SQL = "SELECT count(*) FILTER (WHERE value = '') AS empty_lines FROM text_feed"

TOKEN_POSITIONS_SQL = f"""
WITH lines AS (SELECT line_id, {SPACE_SPLIT_SQL} AS toks FROM text_feed WHERE channel = 'search')
SELECT line_id, CAST(unnest(generate_series(0, len(toks) - 1)) AS INTEGER) AS position,
       unnest(toks) AS token
FROM lines
"""

FEED_ROWS_SQL = "SELECT line_id, channel, arrived_at, value FROM text_feed"

CASED_TOKEN_TOTALS_SQL = SEARCH_TOKENS_CTE + "SELECT word, count(*) AS total FROM toks GROUP BY word"

ALL_PIECE_COUNTS_SQL = """
WITH toks AS (SELECT unnest(string_split(value, ' ')) AS word FROM text_feed WHERE channel = 'search')
SELECT word, count(*) AS count FROM toks GROUP BY word
"""

FIVE_SECOND_BATCH_COUNTS_SQL = SEARCH_TOKENS_CTE + """
SELECT to_timestamp(CAST(floor(epoch(arrived_at) / 5) * 5 AS BIGINT)) AS batch_start, word, count(*) AS count
FROM toks GROUP BY ALL
"""

WORD_WINDOW_COUNTS_SQL = SEARCH_TOKENS_CTE + """
, w AS (SELECT CAST(floor(epoch(arrived_at) / 4) * 4 AS BIGINT) - k * 4 AS ws, word
        FROM toks, range(0, 5) r(k))
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 20) AS window_end, word, count(*) AS count
FROM w GROUP BY ALL
"""

PREFIX_WINDOW_COUNTS_FILLED_SQL = SEARCH_TOKENS_CTE + f"""
, big AS (SELECT arrived_at, {unicode_lower_sql('word')} AS word FROM toks),
big2 AS (SELECT * FROM big WHERE starts_with(word, 'big')),
c AS (SELECT CAST(floor(epoch(arrived_at) / 4) * 4 AS BIGINT) - k * 4 AS ws, word, count(*) AS n
      FROM big2, range(0, 3) r(k) GROUP BY ALL),
last AS (SELECT CAST(floor(epoch(max(arrived_at)) / 4) * 4 AS BIGINT) AS le FROM lines),
spans AS (SELECT word, CAST(floor(epoch(min(arrived_at)) / 4) * 4 AS BIGINT) - 8 AS fs FROM big2 GROUP BY word),
g AS (SELECT word, unnest(generate_series(fs, le, 4)) AS ws FROM spans, last)
SELECT to_timestamp(g.ws) AS window_start, to_timestamp(g.ws + 12) AS window_end, g.word,
       coalesce(c.n, 0) AS count
FROM g LEFT JOIN c ON g.word = c.word AND g.ws = c.ws
"""

_NUMBERS_CTE = """
WITH nums AS (
  SELECT arrived_at, TRY_CAST(value AS BIGINT) AS n FROM text_feed
  WHERE channel = 'numbers' AND regexp_full_match(value, '[+-]?[0-9]+')
    AND TRY_CAST(value AS BIGINT) IS NOT NULL),
c AS (SELECT CAST(floor(epoch(arrived_at) / 4) * 4 AS BIGINT) - k * 4 AS ws,
             CAST(sum(CAST(n AS HUGEINT)) AS BIGINT) AS total
      FROM nums, range(0, 3) r(k) GROUP BY 1)
"""

NUMBER_WINDOW_SUMS_SQL = _NUMBERS_CTE + """
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 12) AS window_end, total FROM c
"""

NUMBER_WINDOW_SUMS_FILLED_SQL = _NUMBERS_CTE + """
, g AS (SELECT unnest(generate_series(
          CAST(floor(epoch(min(arrived_at)) / 4) * 4 AS BIGINT) - 8,
          CAST(floor(epoch(max(arrived_at)) / 4) * 4 AS BIGINT), 4)) AS ws FROM nums)
SELECT to_timestamp(g.ws) AS window_start, to_timestamp(g.ws + 12) AS window_end,
       coalesce(c.total, 0) AS total
FROM g LEFT JOIN c USING (ws)
"""

LINE_VALUE_WINDOW_COUNTS_SQL = """
WITH lines AS (SELECT arrived_at, value FROM text_feed WHERE channel = 'search'),
w AS (SELECT CAST(floor(epoch(arrived_at) / 4) * 4 AS BIGINT) - k * 4 AS ws, value FROM lines, range(0, 3) r(k))
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 12) AS window_end, value, count(*) AS count
FROM w GROUP BY ALL
"""

LINE_WINDOW_COUNTS_FILLED_SQL = """
WITH lines AS (SELECT arrived_at FROM text_feed WHERE channel = 'search'),
c AS (SELECT CAST(floor(epoch(arrived_at) / 4) * 4 AS BIGINT) - k * 4 AS ws, count(*) AS n
      FROM lines, range(0, 3) r(k) GROUP BY 1),
g AS (SELECT unnest(generate_series(
        CAST(floor(epoch(min(arrived_at)) / 4) * 4 AS BIGINT) - 8,
        CAST(floor(epoch(max(arrived_at)) / 4) * 4 AS BIGINT), 4)) AS ws FROM lines)
SELECT to_timestamp(g.ws) AS window_start, to_timestamp(g.ws + 12) AS window_end, coalesce(c.n, 0) AS lines
FROM g LEFT JOIN c USING (ws)
"""

HOURLY_TOP_WORDS_SQL = SEARCH_TOKENS_CTE + f"""
, lw AS (SELECT arrived_at, {unicode_lower_sql('word')} AS word FROM toks WHERE word <> ''),
c AS (SELECT CAST(floor(epoch(arrived_at) / 900) * 900 AS BIGINT) - k * 900 AS ws, word, count(*) AS count
      FROM lw, range(0, 4) r(k) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY count DESC, word) AS rank FROM c)
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 3600) AS window_end,
       CAST(rank AS INTEGER) AS rank, word, count
FROM r WHERE rank <= 10
"""
