"""Token-id files: documents in id order, their ids packed by Simple-8b.

A file holds pages of whole documents. A page's ids are cut into blocks of
``BLOCK`` and packed into 64-bit words: the top four bits select how many ids of
how many bits the word holds, and one selector says that the next word is an id
too wide to pack. The page lists where each block's words begin, so all blocks
are packed, and unpacked, side by side in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.llm.tokens import ChunkedTokenizer, read_tokenizer
from tallyflow.tables import load_table, run_dir

BLOCK = 256
#: Ids after which a page is closed; documents are never cut.
PAGE_IDS = 1 << 18
#: Ids in a word and bits of each, by selector; selector 15 is the escape, two words for one id.
COUNTS = np.array([0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
WIDTHS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 64])
ESCAPE = 15

PAGE = (
    "part INT, page INT, ids_before LONG, n_ids LONG, doc_ids ARRAY<LONG>, lengths ARRAY<LONG>, "
    "block_starts BINARY, words BINARY"
)


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unsigned 64-bit ``ids`` as words, and the first word of each block."""
    size = len(ids)
    if not size:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint32)
    # Zeros follow each block, so a word may reach past its end.
    pad = int(COUNTS.max())
    blocks, row = -(-size // BLOCK), BLOCK + pad
    table = np.zeros((blocks, row), np.uint64)
    body = np.zeros(blocks * BLOCK, np.uint64)
    body[:size] = ids
    table[:, :BLOCK] = body.reshape(blocks, BLOCK)
    # How many selectors are too narrow for an id, and for the widest of the next ones.
    narrow = sum((table >= np.uint64(1 << int(w))).astype(np.uint8) for w in WIDTHS[1:ESCAPE])
    widest, choice = narrow.copy(), np.full(table.shape, ESCAPE, np.uint8)
    for count in range(1, pad + 1):
        if count > 1:
            np.maximum(widest[:, : row - count + 1], narrow[:, count - 1 :], out=widest[:, : row - count + 1])
        for selector in np.flatnonzero(COUNTS[:ESCAPE] == count):
            np.minimum(choice, ESCAPE - (ESCAPE - np.uint8(selector)) * (widest < selector), out=choice)
    # One word of every block per turn, until all blocks are through.
    choice, table = choice.ravel(), table.ravel()
    at, turns = np.arange(blocks) * row, []
    ends = at + BLOCK
    ends[-1] -= blocks * BLOCK - size
    while len(at):
        turns.append(at)
        at = at + COUNTS[choice[at]]
        at, ends = at[at < ends], ends[at < ends]
    first = np.sort(np.concatenate(turns))
    selectors = choice[first]
    target = np.cumsum(1 + (selectors == ESCAPE)) - 1
    words = np.zeros(target[-1] + 1, np.uint64)
    for selector in np.unique(selectors):
        mine = np.flatnonzero(selectors == selector)
        if selector == ESCAPE:
            words[target[mine] - 1] = np.uint64(ESCAPE << 60)
            words[target[mine]] = table[first[mine]]
            continue
        word = np.full(len(mine), int(selector) << 60, np.uint64)
        for k in range(COUNTS[selector]):
            word |= table[first[mine] + k] << np.uint64(k * WIDTHS[selector])
        words[target[mine]] = word
    begins = target - (selectors == ESCAPE)
    return words, begins[np.searchsorted(first, np.arange(blocks) * row)].astype(np.uint32)


def unpack(words: np.ndarray, block_starts: np.ndarray, size: int) -> np.ndarray:
    """The ids that ``pack`` was given."""
    out = np.zeros(size, np.uint64)
    if not size:
        return out
    selectors = (words >> np.uint64(60)).astype(np.int8)
    for at in np.flatnonzero(selectors == ESCAPE):
        if selectors[at]:  # else it is an id itself, and only looks like an escape
            selectors[at + 1] = 0
    counts = COUNTS[selectors]
    done = np.cumsum(counts) - counts
    block = np.searchsorted(block_starts, np.arange(len(words)), "right") - 1
    place = block * BLOCK + done - done[block_starts[block]]
    end = np.minimum((block + 1) * BLOCK, size)
    for selector in np.unique(selectors[selectors > 0]):
        mine = np.flatnonzero(selectors == selector)
        if selector == ESCAPE:
            out[place[mine]] = words[mine + 1]
            continue
        mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
        for k in range(COUNTS[selector]):
            inside = mine[place[mine] + k < end[mine]]
            out[place[inside] + k] = words[inside] >> np.uint64(k * WIDTHS[selector]) & mask
    return out


class Encoder(ChunkedTokenizer):
    """Encodes texts with the tokenizers library, each new chunk once per worker."""

    known: dict[bytes, bytes]

    def tokenize(self, chunks: list[bytes]) -> list[bytes]:
        """Ids of each chunk, from one call for all of them."""
        texts = [c.decode("utf-8", "surrogatepass") for c in chunks]
        found = self.tokenizer.encode(texts, is_pretokenized=True, add_special_tokens=False)
        data = np.array(found.ids, "<u4").tobytes()
        cuts = (np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(chunks) + 1)) * 4).tolist()
        return [data[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]

    def ids(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; a missing text has none."""
        split = self.prepare(texts)
        return [
            b"".join(map(self.known.__getitem__, chunks)) if chunks is not None
            else np.array(self.encode(text or ""), "<u4").tobytes()
            for text, chunks in zip(texts, split, strict=True)
        ]


@lru_cache(maxsize=2)
def _encoder(source: str) -> Encoder:
    return Encoder(source)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, add ``end_id`` and write the ids in order of ``doc_id`` to ``path``.

    Parts follow one another in order of ``part``, their pages in order of
    ``page``. Missing and empty texts are just ``end_id``. Repeated rows are
    written each. Documents without an id come first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, page, before = _encoder(shared.value), TaskContext.get().partitionId(), 0, 0
        names: list[int | None] = []
        held: list[bytes] = []
        size = 0

        def close() -> pa.RecordBatch:
            nonlocal page, before
            ids = np.frombuffer(b"".join(held), "<u4")
            words, starts = pack(ids.astype(np.uint64))
            row = {
                "part": part, "page": page, "ids_before": before, "n_ids": len(ids), "doc_ids": names,
                "lengths": [len(h) // 4 for h in held], "block_starts": starts.tobytes(), "words": words.tobytes(),
            }
            page, before = page + 1, before + len(ids)
            return pa.RecordBatch.from_pylist([row], schema=PAGE_SCHEMA)

        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                for name, ids in zip(rows.column(0).to_pylist(), encoder.ids(rows.column(1).to_pylist()), strict=True):
                    names.append(name)
                    held.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= PAGE_IDS:
                        yield close()
                        names, held, size = [], [], 0
        if held:
            yield close()

    ordered = docs.select(F.col(doc_id).cast("long"), text).repartitionByRange(doc_id).sortWithinPartitions(doc_id)
    ordered.mapInArrow(pages, PAGE).write.parquet(path)


PAGE_SCHEMA = pa.schema([
    ("part", pa.int32()), ("page", pa.int32()), ("ids_before", pa.int64()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("block_starts", pa.binary()), ("words", pa.binary()),
])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document in the files: ``doc_id``, ``start``, ``n_tokens``, ``ids`` (little-endian, 32 bits).

    ``start`` is the number of ids of all documents before it.
    """
    pages = spark.read.schema(PAGE).parquet(path)
    # One row of two numbers per part, which is one per task of the writing job: few enough to broadcast,
    # so that the pages are not shuffled.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = pages.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                ids = unpack(np.frombuffer(row["words"], np.uint64), np.frombuffer(row["block_starts"], np.uint32), row["n_ids"])
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                data = ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - lengths), pa.array(lengths),
                    pa.array([data[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), row["lengths"], strict=True)], pa.binary()),
                ], names=["doc_id", "start", "n_tokens", "ids"])

    placed = pages.join(F.broadcast(parts), "part").select(
        (F.col("part_start") + F.col("ids_before")).alias("start"), "n_ids", "doc_ids", "lengths", "block_starts", "words")
    return placed.mapInArrow(documents, "doc_id LONG, start LONG, n_tokens LONG, ids BINARY")


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to files and return, from these, where they lie and their checksum."""
    path = run_dir(spark, "token-files")
    write_token_files(load_table(spark, tables_dir, "documents"), path, read_tokenizer("word_bpe_49k.json"), end_id=1)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
