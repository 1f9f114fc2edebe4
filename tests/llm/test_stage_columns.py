"""Stages of the corpus pipeline leave the columns of the documents as they are."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

OWN = ["size", "source_size", "target", "copies", "items", "passages", "n_hit", "n_words", "contaminated", "toxicity",
       "key", "_key", "fingerprint", "component_id", "own_size"]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_columns_keep_their_values(spark, tmp_path, texts, name, stage):
    rows = [(i, t, "en", "a", len(t)) for i, t in enumerate(texts[:30])]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG")
    docs = docs.withColumns({c: F.concat(F.lit(f"{c} of "), "doc_id") for c in OWN})
    spark.createDataFrame([(i, 1, i % 2) for i in range(30)], "doc_id LONG, quality INT, toxic INT").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("x", "a passage that no document holds")], "item_id STRING, text STRING").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    left = stage(spark, docs, str(tmp_path))
    assert left.columns == docs.columns
    found = left.collect()
    assert found
    assert all(r[c] == f"{c} of {r.doc_id}" for r in found for c in OWN)
