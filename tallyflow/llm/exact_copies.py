"""Exact duplicates, found without ever gathering all copies of a text in one task.

Copies are combined three times: within each task, then among the tasks of one
salt, then among the salts. Each time only one row per text goes on, so a text
that holds a third of all rows costs its readers one row each and the last task
no more than ``SALTS``. Texts are grouped by a digest and by their full content;
two texts with one digest stay apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.stages import free_name, stored
from tallyflow.tables import load_table

#: Groups of tasks among which copies are combined before they are combined globally.
SALTS = 32
#: Groups with more than one in HOT_GROUPS of all rows are not brought together in one task.
HOT_GROUPS = 1000


def sha256(text: Column) -> Column:
    """SHA-256 of the text in UTF-8, 32 bytes."""
    return F.unhex(F.sha2(text, 256))


def combine_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256, salts: int = SALTS) -> DataFrame:
    """One row per distinct ``text`` of ``docs``: ``digest``, ``text``, ``keep_id`` and ``group_size``.

    ``docs`` has the columns ``doc_id`` and ``text``; ``keep_id`` is the largest
    ``doc_id`` of a text, or null if none of its rows has one.
    """
    # The partial aggregation in each task compares full texts before anything is shuffled.
    salted = docs.select("doc_id", "text", digest(F.col("text")).alias("digest"), F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt"))
    winners = salted.groupBy("digest", "salt", "text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return winners.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))


def mark_copies(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", row: str | None = None,
    digest: Callable[[Column], Column] = sha256, salts: int = SALTS,
) -> DataFrame:
    """One row per row of ``docs``: ``row``, ``doc_id``, ``digest``, ``keep_id``, ``group_size`` and ``kept``.

    Of equal texts the row with the largest id is kept, whose id is ``keep_id``.
    A missing text is an empty one. Where several copies share that id, or none
    has an id, one of them is kept. ``row`` is a number of its own for each row,
    taken from the column of that name if one is given. No rows give no rows.
    """
    number = F.col(row) if row else F.monotonically_increasing_id()
    whole = docs.select(number.alias("row"), F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    groups = combine_copies(whole, digest, salts)
    found = stored(groups.drop("text"), "distinct-texts")
    on = ["digest"]
    if not found.groupBy("digest").count().where("count > 1").isEmpty():
        on, found = ["digest", "text"], groups  # different texts share a digest
    rows = stored(whole.withColumn("digest", digest(F.col("text"))).select("row", "doc_id", *on), "text-digests")
    # Fewer than HOT_GROUPS groups are that large, so they fit into every task; the others are small enough for one.
    large = F.broadcast(found.where(F.col("group_size") * HOT_GROUPS > rows.count()))
    marked = rows.join(large, on).unionByName(rows.join(large, on, "left_anti").join(found, on))
    marked = stored(marked, "marked-copies")
    first = marked.where(F.col("doc_id").eqNullSafe(F.col("keep_id"))).groupBy(*on).agg(F.min("row").alias("row"))
    return marked.join(first.select("row", F.lit(True).alias("first")), "row", "left").select(
        "row", "doc_id", "digest", "keep_id", "group_size", F.col("first").isNotNull().alias("kept"))


def remove_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one that ``mark_copies`` keeps."""
    row = free_name(docs, "row")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    kept = mark_copies(numbered, doc_id, text, row).where("kept").select(F.col("row").alias(row))
    return numbered.join(kept, row, "left_semi").drop(row)


def exact_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one of its exact copies that stays."""
    marked = mark_copies(load_table(spark, tables_dir, "documents"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
