"""Exact copies against a plain grouping of the texts."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyflow.llm import exact_copies

from .conftest import SCHEMA


def rows_of(texts):
    return [(i, t, "en", "a", len(t or "")) for i, t in enumerate(texts)]


@pytest.mark.parametrize("digest", [exact_copies.sha256, lambda text: F.substring(exact_copies.sha256(text), 1, 0)],
                         ids=["sha256", "one digest for all texts"])
def test_copies_are_grouped_by_their_full_text(spark, texts, digest):
    # One text holds a third of all rows; others differ from it only in white space or case.
    rows = rows_of([*texts, *texts[:40], *["the same"] * 80, "the same ", "The same", None, "", None])
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_copies.mark_copies(docs, digest=digest, salts=3).collect()}
    assert got == {i: (max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}


def test_every_column_of_the_job(spark, texts, tmp_path):
    rows = rows_of([*texts[:5], texts[0], None, "", "é́ 日本語"])
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    last = {text or "": doc_id for doc_id, text, *_ in rows}
    size = Counter(text or "" for _, text, *_ in rows)
    want = {(i, last[t or ""], size[t or ""], last[t or ""] == i, hashlib.sha256((t or "").encode()).hexdigest())
            for i, t, *_ in rows}
    found = exact_copies.exact_copies_job(spark, str(tmp_path))
    assert {tuple(r) for r in found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()} == want


def test_odd_rows_keep_one_of_each_text_and_all_columns(spark, odd_docs, no_docs):
    docs = odd_docs.withColumn("row", F.lit("mine")).withColumn("digest", F.lit("mine"))
    kept = exact_copies.remove_copies(docs)
    assert kept.columns == docs.columns
    found = kept.collect()
    assert Counter(r.doc_id for r in found) == Counter([2, 3, 4, 6, 7, 8, None])
    assert {(r["row"], r["digest"], r["size"]) for r in found} == {("mine", "mine", "x")}
    assert exact_copies.remove_copies(no_docs).count() == 0
