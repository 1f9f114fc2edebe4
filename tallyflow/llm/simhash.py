"""Near-duplicate texts by SimHash fingerprints a few bits apart.

Fingerprints are cut into two-bit segments and mapped to the number of set bits
in each. The Manhattan distance of two such vectors never exceeds the bit
distance of the fingerprints, so close fingerprints are close in this space.
The vector is cut into parts so short that close fingerprints agree in one part
up to a single count; each part is a grid, where a fingerprint meets the others
of its own cell and of the cells one step up. Pairs that meet are held against
the Manhattan bound and then verified on the fingerprints themselves.

Counts are kept in unary (00, 01, 11), which makes the Manhattan distance a bit
count of an exclusive or.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.llm.components import connected_components
from tallyflow.llm.stages import add_text_columns, free_name, stored
from tallyflow.tables import load_table

#: Words of a shingle and differing bits of a link, as the corpus jobs use them.
SHINGLE_WORDS, MAX_BITS = 3, 3
SEED = 42
#: Shingle hashes whose bits are counted at once.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a text.

    Words are runs without ASCII white space, A-Z lower-cased. A bit is set if
    more than half of the shingles' hashes set it. A text shorter than a
    shingle is one shingle; one without words, or a missing text, gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, count, BLOCK):
        block = words[at : min(at + BLOCK, count) + shingle - 1]
        shingles = zip(*(block[k:] for k in range(shingle)), strict=False) if len(words) >= shingle else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<i8")[0])


def add_fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS, text: str = "text") -> DataFrame:
    """``docs`` with the fingerprint of each whole text as the long ``fingerprint``."""

    def start() -> Callable[[list[str | None]], list[list]]:
        return lambda texts: [[fingerprint(t, shingle) for t in texts]]

    return add_text_columns(docs, start, [T.StructField("fingerprint", T.LongType())], text)


def _unary_counts(bits: Column) -> Column:
    """Set bits of each two-bit segment, in unary."""
    low, high = F.lit(0x5555555555555555), F.lit(-0x5555555555555556)
    above, below = F.shiftrightunsigned(bits.bitwiseAND(high), 1), F.shiftleft(bits.bitwiseAND(low), 1)
    either = bits.bitwiseOR(above).bitwiseAND(low)
    return either.bitwiseOR(bits.bitwiseAND(below).bitwiseAND(high))


def _parts(max_bits: int) -> list[range]:
    """Segments of each grid: in one of them, close fingerprints differ by one count at most."""
    parts = max_bits // 2 + 1
    return [range(32 * k // parts, 32 * (k + 1) // parts) for k in range(parts)]


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` between the distinct values of ``fingerprint`` at most ``max_bits`` bits apart."""
    counted = prints.select(F.col("fingerprint").alias("bits"), _unary_counts(F.col("fingerprint")).alias("counts"))
    cells, reached = [], []
    for part, segments in enumerate(_parts(max_bits)):
        mask = sum(3 << 2 * s for s in segments)
        own = F.col("counts").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))
        # One count more in one segment: its lower bit if that is free, else its upper one.
        steps = F.array(*(F.lit(s) for s in segments))
        free = F.filter(steps, lambda s: F.expr("1L").bitwiseAND(_shifted(own, s, 1)) == 0)
        up = F.transform(free, lambda s: own.bitwiseOR(_bit(s, F.expr("1L").bitwiseAND(_shifted(own, s, 0)))))
        cells.append(_cell(part)(own))
        reached.append(F.transform(F.concat(F.array(own), up), _cell(part)))
    homes = counted.select("bits", "counts", F.inline(F.array(*cells)))
    visits = counted.select(F.col("bits").alias("other"), F.col("counts").alias("others"), F.inline(F.concat(*reached)))
    near = F.bit_count(F.col("counts").bitwiseXOR(F.col("others"))) <= max_bits
    exact = F.bit_count(F.col("bits").bitwiseXOR(F.col("other"))) <= max_bits
    met = (homes["part"] == visits["part"]) & (homes["cell"] == visits["cell"])
    return homes.join(visits, met & near & exact & (F.col("bits") != F.col("other"))).select(
        F.col("bits").alias("a"), F.col("other").alias("b")
    )


def _cell(part: int) -> Callable[[Column], Column]:
    return lambda counts: F.struct(F.lit(part).alias("part"), counts.alias("cell"))


def _shifted(value: Column, segment: Column, bit: int) -> Column:
    return F.call_function("shiftrightunsigned", value, (segment * 2 + bit).cast("int"))


def _bit(segment: Column, upper: Column) -> Column:
    return F.call_function("shiftleft", F.expr("1L"), (segment * 2 + upper).cast("int"))


def group_near_duplicates(
    docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (long) and ``component_id``.

    Documents whose fingerprints are linked, directly or over others, share the
    smallest id among them. Exact copies have one fingerprint, so only links
    between different fingerprints are ever formed. Documents without words all
    have fingerprint 0 and are linked like any other. A row without an id takes
    part, and its group is named by the others' ids, or null without any.
    """
    prints = stored(add_fingerprints(docs.select(doc_id, text), shingle, text).select(doc_id, "fingerprint"), "fingerprints")
    firsts = stored(prints.groupBy("fingerprint").agg(F.min(doc_id).alias("first_id")), "distinct-fingerprints")
    linked = connected_components(close_fingerprints(firsts, max_bits))
    roots = firsts.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    names = roots.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(roots.join(names, "component").select("fingerprint", "component_id"), "fingerprint").select(
        doc_id, "fingerprint", "component_id"
    )


def keep_one_per_group(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest id.

    Rows are told apart by a key of their own, so different texts that share an
    id all stay, and of copies without an id one does. A row with an id goes
    before those without.
    """
    key = free_name(docs, "key")
    keyed = stored(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-documents")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(key).alias("key"))
    groups = group_near_duplicates(keyed.select(order.alias("_order"), "text"), shingle, max_bits, "_order")
    first = groups.where("_order.key = component_id.key").select(F.col("_order.key").alias(key))
    return keyed.join(first, key, "left_semi").drop(key)


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = group_near_duplicates(load_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
