"""Periodic runs: stretches of words that repeat the words one period before them.

Periods are searched by octave, each in tiles a few periods long. In the middle
of a tile lies a boundary; Z-functions of the words after it and of those before
it, read backwards, give all periods of the octave that hold around the boundary
at once. Tiles overlap, so every run is the union of the fragments that its tiles
find. Very long documents are cut into spans of tiles that other tasks solve;
fragments are shuffled by document and period and stitched together there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.llm.stages import add_text_columns, stored

#: A run has at least this many words and this many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Words of a document that one task searches at once; longer documents are cut up.
SPAN = 1 << 17
#: Bytes of text that are searched together.
BLOCK_BYTES = 1 << 20
RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def z_function(values: list[int]) -> list[int]:
    """For each position, how many values from there on equal those from the beginning on."""
    size = len(values)
    z, left, right = [size] + [0] * (size - 1), 0, 0
    for i in range(1, size):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < size and values[k] == values[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


@lru_cache(maxsize=1 << 16)
def _parts(period: int) -> list[int]:
    """The largest proper divisors of ``period``, one of which is a period of any word that repeats itself."""
    left, factor, found = period, 2, []
    while left > 1:
        if factor * factor > left:
            factor = left
        if left % factor == 0:
            found.append(period // factor)
            while left % factor == 0:
                left //= factor
        factor += 1
    return found


def _smallest_period(root: list[int]) -> int:
    """Length of the shortest list that repeated makes up ``root``."""
    period = len(root)
    while shorter := next((part for part in _parts(period) if root[part:period] == root[: period - part]), None):
        period = shorter
    return period


def _phrases(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each position on."""
    mixed = words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    hashed = mixed.copy()
    for k in range(1, min(length, len(words))):
        hashed *= np.uint64(0xD6E8FEB86659FD93)
        hashed[: len(words) - k] += mixed[k:]
    return hashed


def _repeats(phrases: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Boundaries, multiples of ``least``, and periods from ``least`` to below twice as much after which their phrase comes again.

    Every run with such a period has a boundary near its start and one near its
    end. Phrases are compared by hash; chance hits only cost time.
    """
    table = np.append(phrases, np.zeros(-len(phrases) % least, phrases.dtype)).reshape(-1, least)
    block, offset = np.nonzero(table[1:] == table[:-1, :1])
    return block * least, offset + least


def _reach(words: np.ndarray, stop: int, period: int) -> int:
    """Where ``period``, which holds up to ``stop``, ends."""
    size = 4 * period + 64
    while stop < len(words):
        differ = words[stop : stop + size] != words[stop - period : min(stop + size, len(words)) - period]
        if differ.any():
            return stop + int(differ.argmax())
        stop, size = stop + len(differ), 2 * size
    return stop


def fragments(words: np.ndarray, low: int, high: int) -> list[tuple[int, int, int]]:
    """Stretches ``(period, start, stop)`` of ``words`` that no word extends, among them all runs with periods from 2^low to 2^high - 1.

    Each holds its smallest period twice at least.
    """
    found: list[tuple[int, int, int]] = []
    short, long = _phrases(words, 5), _phrases(words, 8)
    # Period and end of a stretch found at each word. What repeats by a multiple of that period is no news there.
    known, until = np.ones(len(words), np.int64), np.zeros(len(words), np.int64)
    for octave in range(low, high):
        least = 1 << octave
        places, periods = _repeats(short if octave < 2 else long, least)
        fresh = (periods % known[places] != 0) | (places + periods > until[places])
        solved, after, before, middle = -1, [], [], 0
        for at, period in zip(places[fresh].tolist(), periods[fresh].tolist(), strict=True):
            if period % known[at] == 0 and at + period <= until[at]:
                continue
            if at != solved:
                begin = max(0, at - 2 * least)
                tile = words[begin : at + 4 * least + 8].tolist()
                solved, middle = at, at - begin
                after = z_function(tile[middle:])
                before = z_function([*tile[:middle][::-1], -1, *tile[: middle + 2 * least][::-1]])
            back = before[len(before) - middle - period] if middle else 0
            if period >= len(after) or after[period] + back < period:
                continue
            root = _smallest_period(tile[middle - back : middle - back + period])
            stop = _reach(words, at + period + after[period], root)
            start = len(words) - _reach(words[::-1], len(words) - at + back, root)
            if root == period:
                found.append((period, start, stop))
            known[start:stop], until[start:stop] = root, stop
    return found


def _octaves(size: int) -> int:
    """Octaves of the periods that runs of ``size`` words can have."""
    return (size // LEAST_PERIODS).bit_length()


def spans(size: int, span: int = SPAN) -> Iterator[tuple[int, int, int, int]]:
    """Pieces ``(low, high, start, stop)`` of a document: in them, runs with periods from 2^low to 2^high - 1 are whole or overlap."""
    high = _octaves(size)
    if size <= span:
        yield 0, high, 0, size
        return
    small = min(high, max(1, (span // 8).bit_length() - 1))
    for low, top in [(0, small), *((k, k + 1) for k in range(small, high))]:
        reach = LEAST_PERIODS << top
        step = max(span, reach)
        for start in range(0, max(1, size - reach), step):
            yield low, top, start, min(size, start + step + reach)


PIECE = "period LONG, start LONG, stop LONG, low INT, high INT, words BINARY"


def _search(span: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Fragments of the documents in a task; of long documents, spans of words for other tasks."""

    def solve(texts: list[list[bytes]]) -> Iterator[tuple]:
        numbers: dict[bytes, int] = {}
        fresh, parts, starts, at = count(1), [], [], 0
        for k, words in enumerate(texts):
            ids = np.fromiter(map(numbers.setdefault, words, fresh), np.int64, len(words))
            if len(words) > span:
                for low, high, start, stop in spans(len(words), span):
                    yield k, None, start, stop, low, high, ids[start:stop].tobytes()
                ids = ids[:0]
            # A number that no other word has ends each document.
            parts += [ids, np.array([next(fresh)])]
            starts.append(at)
            at += len(ids) + 1
        joined = np.concatenate(parts)
        longest = max((len(p) for p in parts), default=0)
        for period, start, stop in fragments(joined, 0, _octaves(longest)):
            k = int(np.searchsorted(starts, start, "right")) - 1
            yield k, period, start - starts[k], stop - starts[k], None, None, None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, first, size = [], 0, 0
            for at, text in enumerate(batch.column(2)):
                words = (text.as_py() or "").encode("utf-8", "surrogatepass")
                held.append(words.split())
                size += len(words)
                if size >= BLOCK_BYTES or at + 1 == len(batch):
                    rows = list(zip(*solve(held), strict=True))
                    if rows:
                        places = pa.array(rows[0], pa.int64())
                        keys = [batch.column(c).slice(first).take(places) for c in (0, 1)]
                        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
                        yield pa.RecordBatch.from_arrays(
                            [*keys, *(pa.array(v, t) for v, t in zip(rows[1:], kinds, strict=True))],
                            names=["doc", "digest", "period", "start", "stop", "low", "high", "words"])
                    held, first, size = [], at + 1, 0

    return run


def _search_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, item in enumerate(batch.to_pylist()):
            found = fragments(np.frombuffer(item["words"], np.int64), item["low"], item["high"])
            period, start, stop = (np.array([f[k] for f in found], np.int64) for k in range(3))
            keys = [batch.column(c).take(pa.array([row] * len(found), pa.int64())) for c in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [*keys, pa.array(period), pa.array(start + item["start"]), pa.array(stop + item["start"])],
                names=["doc", "digest", "period", "start", "stop"])


def find_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", span: int = SPAN) -> DataFrame:
    """Documents with periodic runs: ``doc`` (the id), ``digest`` of the text and its ``runs`` by start, then period.

    Words are runs without ASCII white space. A run is as long as its smallest
    period holds, and at least LEAST_WORDS words and LEAST_PERIODS periods.
    Equal rows are one document here; an id with several texts has one row for each.
    """
    named = docs.select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("digest"), text)
    keys = f"doc {named.schema['doc'].dataType.simpleString()}, digest LONG"
    pieces = stored(named.mapInArrow(_search(span), f"{keys}, {PIECE}"), "run-fragments")
    cut = pieces.where("words IS NOT NULL").repartition("digest", "low", "start").select("doc", "digest", "start", "low", "high", "words")
    solved = cut.mapInArrow(_search_spans, f"{keys}, period LONG, start LONG, stop LONG")
    parts = pieces.where("words IS NULL").select("doc", "digest", "period", "start", "stop").unionByName(solved)
    # Stretches of one period that share a whole period are one.
    order = Window.partitionBy("doc", "digest", "period").orderBy("start", "stop")
    reached = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce((F.col("start") + F.col("period") > reached).cast("int"), F.lit(1))
    whole = parts.withColumn("begins", begins).withColumn("run", F.sum("begins").over(order)).groupBy("doc", "digest", "period", "run").agg(
        F.min("start").alias("start"), (F.max("stop") - F.min("start")).alias("length"))
    runs = whole.where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_PERIODS * F.col("period")))
    listed = F.array_sort(F.collect_list(F.struct("start", "period", "length")))
    return runs.groupBy("doc", "digest").agg(listed.alias("runs")).select(
        "doc", "digest", F.transform("runs", lambda r: F.struct(r["start"], r["length"], r["period"])).cast(T.ArrayType(RUN)).alias("runs"))


def collapse(text: str | None, runs: list[dict[str, int]]) -> str:
    """The words of a text, joined by spaces, with only the first period of each run."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    kept = np.ones(len(words), bool)
    for run in runs:
        kept[run["start"] + run["period"] : run["start"] + run["length"]] = False
    return b" ".join(w for w, keep in zip(words, kept.tolist(), strict=True) if keep).decode("utf-8", "surrogatepass")


def collapse_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", span: int = SPAN) -> DataFrame:
    """``docs`` with the ``runs`` of each text (an array, empty without any) and the text ``collapsed`` to their first periods.

    Columns of these names are replaced. Missing and empty texts have no runs
    and collapse to an empty text; rows without an id and repeated rows have
    their results like any other.
    """
    found = stored(find_runs(docs, doc_id, text, span), "runs").withColumnRenamed("doc", "_doc").withColumnRenamed("digest", "_digest")
    same = F.col(doc_id).eqNullSafe(F.col("_doc")) & (F.xxhash64(text) == F.col("_digest"))
    # Runs grow with the texts, so they are never broadcast.
    joined = docs.drop("runs", "collapsed").join(found.hint("merge"), same, "left").drop("_doc", "_digest")
    joined = joined.withColumn("runs", F.coalesce("runs", F.array().cast(T.ArrayType(RUN))))

    def start() -> Callable[..., list[list]]:
        return lambda texts, runs: [[collapse(t, r) for t, r in zip(texts, runs, strict=True)]]

    return add_text_columns(joined, start, [T.StructField("collapsed", T.StringType())], text, "runs")
