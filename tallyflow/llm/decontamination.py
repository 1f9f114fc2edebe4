"""Benchmark passages in documents, by Wu-Manber search over words.

Benchmark items are cut into windows of consecutive words, the patterns. For
all patterns of one length, a shift table tells from the last two words at a
position how far the search may jump: nearly always past the whole window,
since those two words stand in no pattern. Where the shift is zero, the bucket
of patterns that end in the two words is narrowed by their first word and
compared directly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.llm.stages import add_text_columns, with_own_columns, without
from tallyflow.tables import load_table

#: Consecutive words of a benchmark item that count as contamination.
WINDOW_WORDS = 13
#: A document is contaminated if at least one word in this many lies in such windows.
HIT_SHARE = 20
#: Characters of benchmark text that are broadcast and searched at once.
BLOCK_CHARS = 20_000_000

PASSAGES = T.ArrayType(T.StructType([
    T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("item", T.StringType()),
]))

#: A-Z to lower case; ASCII characters other than letters and digits to spaces.
_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def split_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORDS).split()


class Search:
    """Patterns of one length with their shift table and suffix buckets."""

    def __init__(self, patterns: dict[tuple[bytes, ...], set[str | None]], length: int) -> None:
        self.patterns, self.length = patterns, length
        self.block = min(2, length)
        self.longest = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[bytes, list[tuple[bytes, ...]]]] = defaultdict(lambda: defaultdict(list))
        for pattern in patterns:
            for end in range(self.block, length + 1):
                key = pattern[end - self.block : end]
                self.shift[key] = min(length - end, self.shift.get(key, self.longest))
            self.buckets[pattern[length - self.block :]][pattern[0]].append(pattern)
        self.buckets = {k: dict(v) for k, v in self.buckets.items()}

    def find(self, words: list[bytes]) -> list[tuple[int, set[str | None]]]:
        """Start of each occurrence and the items it belongs to."""
        found, length, block = [], self.length, self.block
        shift, longest, end = self.shift.get, self.longest, self.length
        while end <= len(words):
            last = tuple(words[end - block : end])
            if jump := shift(last, longest):
                end += jump
                continue
            for pattern in self.buckets[last].get(words[end - length], ()):
                if tuple(words[end - length : end]) == pattern:
                    found.append((end - length, self.patterns[pattern]))
            end += 1
        return found


def build_searches(items: list[tuple[str | None, str | None]], window: int = WINDOW_WORDS) -> list[Search]:
    """One search per pattern length, for ``(item_id, text)`` rows.

    An item shorter than a window is one pattern; one without words is none.
    """
    by_length: dict[int, dict[tuple[bytes, ...], set[str | None]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = split_words(text)
        length = min(window, len(words))
        for at in range(len(words) - length + 1 if words else 0):
            by_length[length][tuple(words[at : at + length])].add(item)
    return [Search(dict(patterns), length) for length, patterns in sorted(by_length.items())]


def passages(words: list[bytes], searches: list[Search]) -> list[dict]:
    """``start, end, item`` of every stretch of words covered by one item's windows, end exclusive."""
    runs: list[dict] = []
    for search in searches:
        last: dict[str | None, dict] = {}
        for start, items in search.find(words):
            for item in items:
                if item in last and start <= last[item]["end"]:
                    last[item]["end"] = start + search.length
                else:
                    last[item] = {"start": start, "end": start + search.length, "item": item}
                    runs.append(last[item])
    return runs


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``passages``, ``n_hit``, ``items`` and ``contaminated``.

    ``passages`` are the stretches of words (``start``, ``end`` exclusive) inside
    occurrences of an item's windows; ``n_hit`` counts the words in any of them.
    ``items`` lists the ids that occur, once each, sorted as strings.
    ``contaminated`` holds if at least one word in ``HIT_SHARE`` is hit. Missing
    and empty texts have no words and are clean. An item without an id is
    searched for but not listed. Columns of ``docs`` with the names of the new
    ones are replaced.

    ``items`` (``item_id, text``) is broadcast in blocks of bounded size, with
    one pass over the texts for each.
    """
    spark = docs.sparkSession
    found = without(docs, "n_words", "passages", "n_hit", "items", "contaminated")
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS) or 1
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k)
        rows = part.select(F.col("item_id").cast("string"), "text").collect()
        found = add_text_columns(found, _start(spark.sparkContext.broadcast([tuple(r) for r in rows]), window), [
            T.StructField("n_words", T.LongType()), T.StructField(f"_passages_{k}", PASSAGES),
        ], text)
    runs = F.array_sort(F.flatten(F.array(*(f"_passages_{k}" for k in range(blocks)))))
    hit = F.aggregate(
        "passages", F.struct(F.lit(0).alias("hit"), F.lit(0).alias("reach")),
        lambda sofar, run: F.struct(
            (sofar["hit"] + F.greatest(F.lit(0), run["end"] - F.greatest(run["start"], sofar["reach"]))).alias("hit"),
            F.greatest(sofar["reach"], run["end"]).alias("reach"),
        ),
        lambda sofar: sofar["hit"].cast("long"),
    )
    return (
        found.withColumn("passages", runs).drop(*(f"_passages_{k}" for k in range(blocks)))
        .withColumn("n_hit", hit)
        .withColumn("items", F.array_sort(F.array_distinct(F.array_compact(F.col("passages")["item"]))))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * HIT_SHARE >= F.col("n_words")))
    )


def _start(items: Broadcast, window: int) -> Callable[[], Callable[[list[str | None]], list[list]]]:
    def start() -> Callable[[list[str | None]], list[list]]:
        searches = build_searches(items.value, window)

        def compute(texts: list[str | None]) -> list[list]:
            split = map(split_words, texts)
            found = [(len(words), passages(words, searches)) for words in split]
            return [[n for n, _ in found], [runs for _, runs in found]]

        return compute

    return start


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated with ``items``.

    All columns of ``docs`` keep their values. Null and empty texts are clean
    and stay, as do all copies of a clean row.
    """
    def choose(rows: DataFrame) -> DataFrame:
        return find_passages(rows, items).where(~F.col("contaminated"))

    return with_own_columns(docs, choose, "n_words", "passages", "n_hit", "items", "contaminated")


def benchmark_contamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and items of the benchmark found in every document, and whether it is contaminated."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, load_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )
