"""Shards of nearly equal bytes, with equal texts kept together.

Documents are first summed per distinct text. The groups are then balanced by
Karmarkar-Karp differencing: the two partial partitions with the largest spread
are combined again and again, the heaviest part of one with the lightest of the
other. Tasks difference blocks of groups into bundles; the bundles are treated
as groups in turn until few enough are left to difference at once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.llm.stages import stored, without
from tallyflow.tables import load_table

#: Groups that are differenced at once, in a task or at the end.
BLOCK = 16_384
#: Bundles that a block is cut into: one for each of its lightest groups, small ones from
#: the next LIGHT_SHARE-th of them, and large ones. The smaller ones even out the larger.
LOOSE, SMALL, LARGE, LIGHT_SHARE = 16, 64, 432, 32
#: Rows that one task numbers within a shard.
SLICE_ROWS = 20_000


def difference(sizes: list[int], ways: int) -> list[int]:
    """The part, 0 to ``ways`` - 1, of each size, by multi-way differencing.

    A partial partition lists its non-empty parts from heavy to light; its
    spread is the heaviest part minus the lightest, or minus nothing while a
    part is empty. Part 0 ends heaviest. Ties go by position, so equal input
    gives equal output. No sizes give no parts.
    """
    if ways == 1 or not sizes:
        return [0] * len(sizes)
    heap = [(-size, i, [(size, i)]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    joined: list[tuple[int, int]] = []  # node len(sizes) + k is made of the two nodes joined[k]
    turn = len(sizes)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        alone = min(len(a), ways - len(b))
        parts = a[:alone] + b[: ways - len(a)]
        for k in range(alone, len(a)):
            (x, left), (y, right) = a[k], b[ways - 1 - k]
            parts.append((x + y, len(sizes) + len(joined)))
            joined.append((left, right))
        parts.sort(reverse=True)
        heapq.heappush(heap, ((parts[-1][0] if len(parts) == ways else 0) - parts[0][0], turn, parts))
        turn += 1
    part = [0] * len(sizes)
    for k, (_, node) in enumerate(heap[0][2]):
        todo = [node]
        while todo:
            node = todo.pop()
            if node < len(sizes):
                part[node] = k
            else:
                todo.extend(joined[node - len(sizes)])
    return part


def _bundle(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Give each item the id of its bundle, block by block."""
    base, blocks = TaskContext.get().partitionId() << 40, 0

    def cut(items: pd.DataFrame) -> pd.DataFrame:
        items = items.sort_values(["size", "item"], ignore_index=True)
        sizes = items["size"].tolist()
        light = LOOSE + len(sizes) // LIGHT_SHARE
        parts = list(range(min(LOOSE, len(sizes))))
        parts += [LOOSE + p for p in difference(sizes[LOOSE:light], SMALL)]
        parts += [LOOSE + SMALL + p for p in difference(sizes[light:], LARGE)]
        return pd.DataFrame({"item": items["item"], "bundle": [base + (blocks << 10) + p for p in parts]})

    held: list[pd.DataFrame] = []
    for frame in frames:
        held.append(frame)
        while sum(map(len, held)) >= BLOCK:
            items = pd.concat(held, ignore_index=True)
            yield cut(items[:BLOCK])
            held, blocks = [items[BLOCK:]], blocks + 1
    if sum(map(len, held)):
        yield cut(pd.concat(held, ignore_index=True))


def _balanced(items: DataFrame, shards: int) -> DataFrame:
    """``item, shard`` for a stored table of ``item, size``."""
    spark = items.sparkSession
    count = items.count()
    if count <= BLOCK:
        rows = sorted((r.size, r.item) for r in items.collect())
        parts = difference([size for size, _ in rows], shards)
        found = [(item, part) for (_, item), part in zip(rows, parts, strict=True)]
        return F.broadcast(spark.createDataFrame(found, "item LONG, shard INT"))
    # Tasks of a whole block each, so that every level leaves far fewer bundles than it was given.
    bundled = stored(items.coalesce(count // BLOCK).mapInPandas(_bundle, "item LONG, bundle LONG"), "bundles")
    sums = bundled.join(items, "item").groupBy(F.col("bundle").alias("item")).agg(F.sum("size").alias("size"))
    placed = _balanced(stored(sums, "bundle-sizes"), shards).withColumnRenamed("item", "bundle")
    return bundled.join(placed, "bundle").select("item", "shard")


def shard_documents(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the UTF-8 length of the text plus 1, so empty documents weigh
    something. Shards hold nearly equal sizes; documents with equal texts share
    a shard, also when one text outweighs a shard's fair share. ``slot`` counts
    each shard's documents from 0 without gaps, repeated rows included. A
    missing text counts as an empty one. Columns of ``docs`` with the names of
    the new ones are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = without(docs, "size", "text_crc32", "shard", "slot").withColumns({
        "size": F.octet_length(body).cast("long") + 1,
        "text_crc32": F.crc32(body.cast("binary")),
        "_text_key": F.unhex(F.md5(body.cast("binary"))),
    })
    # Numbered by the table itself, so that a group is one long from here on.
    groups = stored(
        rows.groupBy("_text_key").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("copies"))
        .withColumn("item", F.monotonically_increasing_id()),
        "text-groups",
    )
    total = groups.agg(F.sum("copies")).first()[0] or 0
    slices = max(8, -(-total // (shards * SLICE_ROWS)))
    places = groups.join(_balanced(groups.select("item", "size"), shards), "item").select("_text_key", "shard")
    placed = rows.join(places, "_text_key").withColumn(
        "_slice", F.pmod(F.xxhash64(F.col(doc_id), F.lit(7)), F.lit(slices))
    )
    before = Window.partitionBy("shard").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "_slice").agg(F.count(F.lit(1)).alias("_n")).select(
        "shard", "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")
    )
    within = Window.partitionBy("shard", "_slice").orderBy(doc_id, "_text_key")
    return (
        placed.join(starts, ["shard", "_slice"])
        .withColumn("slot", F.col("_start") + F.row_number().over(within) - 1)
        .select(*(c for c in rows.columns if c != "_text_key"), "shard", "slot")
    )


def balanced_shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, equal texts together."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    placed = shard_documents(docs, shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
