"""From raw documents to training shards, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that
the stage before kept. ``run`` writes every stage's result to the shared
checkpoint folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyflow.llm.decontamination import remove_contaminated
from tallyflow.llm.mixing import mix_documents
from tallyflow.llm.sharding import shard_documents
from tallyflow.llm.simhash import keep_one_per_group
from tallyflow.llm.stages import stored
from tallyflow.llm.toxicity import remove_toxic
from tallyflow.tables import load_table

SHARDS = 8


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones among them, does not reject."""
    return remove_toxic(docs, load_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that do not repeat benchmark passages."""
    return remove_contaminated(docs, load_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of their sources takes them."""
    return mix_documents(docs)


def into_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mixed documents with their shard and their place in it."""
    return shard_documents(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", into_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = load_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, tables_dir)
