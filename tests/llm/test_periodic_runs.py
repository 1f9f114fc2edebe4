"""Periodic runs against a search of all periods."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tallyflow.llm import periodic_runs


def all_runs(words):
    """Runs of a word list by trying each period, the smallest first."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(period, len(words) + 1):
            same = i < len(words) and words[i] == words[i - period]
            if same and start is None:
                start = i - period
            elif not same and start is not None:
                if i - start >= max(6, 4 * period):
                    found.setdefault((start, i - start), period)
                start = None
    return sorted((start, period, length) for (start, length), period in found.items())


def repetitive(seed):
    """Made-up text of few words in which phrases repeat, some of them with a change."""
    draw = random.Random(seed)
    words = []
    for _ in range(draw.randint(0, 8)):
        phrase = draw.choices("abc" if seed % 2 else "abcdefghijklmnop", k=draw.choice([1, 2, 3, 5, 8, 13, 40]))
        words += phrase * draw.randint(1, 9) + phrase[: draw.randint(0, len(phrase))]
        if words and draw.random() < 0.3:
            words[draw.randrange(len(words))] = "x"
    return words


@pytest.mark.parametrize("span", [periodic_runs.SPAN, 64], ids=["whole texts", "texts in spans"])
def test_runs_and_collapsed_texts_equal_a_plain_search(spark, span):
    texts = {i: repetitive(i) for i in range(400)}
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()], "doc_id LONG, text STRING").repartition(5)
    for r in periodic_runs.collapse_runs(docs, span=span).collect():
        words = texts[r.doc_id]
        want = all_runs(words)
        assert [(run["start"], run["period"], run["length"]) for run in r.runs] == want
        repeated = {i for start, period, length in want for i in range(start + period, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_a_very_long_run_is_one_run(spark):
    phrase = [str(i) for i in range(50_000)]
    docs = spark.createDataFrame([(1, " ".join(phrase * 5)), (2, "la " * 600_000), (3, "x" * 3_000_000)], "doc_id LONG, text STRING")
    found = {r.doc_id: [tuple(run) for run in r.runs] for r in periodic_runs.collapse_runs(docs).select("doc_id", "runs").collect()}
    assert found == {1: [(0, 250_000, 50_000)], 2: [(0, 600_000, 1)], 3: []}


def test_odd_rows_all_have_a_result(spark, odd_docs, no_docs):
    again = spark.createDataFrame([(7, "b b b b b b b"), (None, "c " * 9), (None, "c " * 9)], "doc_id LONG, text STRING")
    docs = odd_docs.withColumn("runs", F.lit("x")).unionByName(again, allowMissingColumns=True)
    found = periodic_runs.collapse_runs(docs).collect()
    assert len(found) == docs.count()
    assert sorted(r.collapsed for r in found if r.runs) == ["b", "c", "c"]
    assert [r.collapsed for r in found if r.doc_id in (1, 2, 3)] == ["", "", ""]
    assert {r["size"] for r in found if r.doc_id == 5} == {"x"}
    assert periodic_runs.collapse_runs(no_docs).count() == 0
