"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected in the mix as many times as the source's
target exceeds its size. The expectations are summed in order within the
source, one random offset is added, and a document is emitted once for each
integer that the sum crosses on it. Documents are ordered by length, so short
and long ones are taken evenly and the words taken stay close to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.llm.stages import stored, with_own_columns, without
from tallyflow.tables import load_table

#: Source weights, repeating over the sources in order.
WEIGHTS = (1, 2, 3)
#: A source is taken at most this many times over.
MOST_COPIES = 3
#: Fixed-point unit of expected copies: sums of longs are exact, so reruns agree.
UNIT_BITS = 28
UNIT = 1 << UNIT_BITS
#: Length classes per doubling of the length, and slices of each class.
CLASSES, SLICES = 16, 256

_SOURCE = ["_mix_no_source", "_mix_source"]
_CELL = [*_SOURCE, "_mix_class", "_mix_slice"]


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; a missing text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _targets(cells: DataFrame) -> DataFrame:
    """One row per source: its size, target and expected copies in units.

    Sources share the total size by weight, but none gets more than
    ``MOST_COPIES`` times its own. Taken from the one that fills up first to
    the last, a source's level is what each unit of weight would get if exactly
    the sources before it were full; the highest level is the one that holds.
    """
    sources = cells.groupBy(*_SOURCE).agg(F.sum("_mix_words").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(*_SOURCE)) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (turn % len(WEIGHTS) + 1).cast("int"))
    room = F.col("source_size") * MOST_COPIES
    everything = Window.partitionBy(F.lit(0))
    filling = everything.orderBy(room / F.col("_mix_weight"), *_SOURCE).rowsBetween(Window.unboundedPreceding, -1)
    share = F.sum("source_size").over(everything) - F.coalesce(F.sum(room).over(filling), F.lit(0))
    level = share / (F.sum("_mix_weight").over(everything) - F.coalesce(F.sum("_mix_weight").over(filling), F.lit(0)))
    return (
        sources.withColumn("_mix_weight", weight)
        .withColumn("_mix_level", level)
        .withColumn("target", F.least(room.cast("double"), F.max("_mix_level").over(everything) * F.col("_mix_weight")))
        .withColumn("_mix_expected", F.coalesce(
            F.round(F.try_divide(F.col("target"), F.col("source_size")) * UNIT), F.lit(0)).cast("long"))
        .select(*_SOURCE, "source_size", "target", "_mix_expected")
    )


def plan_mix(
    docs: DataFrame, seed: int = 11, doc_id: str = "doc_id", text: str = "text", source: str = "source"
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``.

    ``copies`` is how often the mix takes the document, 0 to ``MOST_COPIES``.
    Documents without a source form a source of their own, ordered last. Empty
    documents are taken like others but add no words; a source without words
    has target 0 and is left out. Repeated rows count one by one. The same
    rows and seed give the same mix. Columns with the names of the new ones
    are replaced.
    """
    rows = without(docs, "size", "source_size", "target", "copies").withColumns({
        "size": count_words(F.col(text)),
        "_mix_no_source": F.col(source).isNull(),
        "_mix_source": F.coalesce(F.col(source), F.lit("")),
        "_mix_slice": F.pmod(F.xxhash64(F.col(doc_id)), F.lit(SLICES)),
        "_mix_tie": F.xxhash64(F.col(text)),
    }).withColumn("_mix_class", F.floor(F.log2(F.col("size") + 1) * CLASSES))
    cells = stored(
        rows.groupBy(*_CELL).agg(F.count(F.lit(1)).alias("_mix_n"), F.sum("size").alias("_mix_words")), "mix-cells"
    )
    # At most SLICES times the number of length classes rows per source, however many documents it has.
    before = Window.partitionBy(*_SOURCE).orderBy("_mix_class", "_mix_slice").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.pmod(F.xxhash64(*_SOURCE, F.lit(seed)), F.lit(UNIT))
    starts = cells.join(_targets(cells), _SOURCE).select(
        *_CELL, "source_size", "target", "_mix_expected", offset.alias("_mix_offset"),
        F.coalesce(F.sum("_mix_n").over(before), F.lit(0)).alias("_mix_start"),
    )
    rank = F.col("_mix_start") + F.row_number().over(Window.partitionBy(*_CELL).orderBy("size", doc_id, "_mix_tie"))
    reached = F.col("_mix_offset") + F.col("_mix_rank") * F.col("_mix_expected")
    crossed = F.shiftright(reached, UNIT_BITS) - F.shiftright(reached - F.col("_mix_expected"), UNIT_BITS)
    return rows.join(starts, _CELL).withColumn("_mix_rank", rank).select(
        *(c for c in rows.columns if not c.startswith("_mix")), "source_size", "target", crossed.cast("int").alias("copies")
    )


def mix_documents(docs: DataFrame, seed: int = 11) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the plan takes it.

    All columns of ``docs`` keep their values. Null and empty texts add no words
    but are taken like others of their source; no rows give no rows.
    """
    def choose(rows: DataFrame) -> DataFrame:
        plan = plan_mix(rows, seed).where("copies > 0")
        return plan.withColumn("_mix_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))

    return with_own_columns(docs, choose, "size", "source_size", "target", "copies")


def mixed_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into the weighted mix of all sources."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return plan_mix(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
