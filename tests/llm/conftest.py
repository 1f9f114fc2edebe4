"""Documents for the corpus operators; all texts are made up for the tests."""

from __future__ import annotations

import os
import random
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, ROOT)
# Spark's Python workers import the package, too.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"


def made_up(count: int, seed: int = 1) -> list[str]:
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(1, 9))) for _ in range(3000)]
    return [" ".join(draw.choices(words, k=draw.randint(1, 200))) for _ in range(count)]


@pytest.fixture(scope="session")
def texts() -> list[str]:
    return made_up(120)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty, repeated and long rows, and columns named like results."""
    long_text = " ".join(made_up(400, 2))
    rows = [
        (1, None, None, None, None), (2, "", "en", "b", 0), (3, " \n\t ", "en", "b", 4), (4, "One", "en", "a", 3),
        (5, long_text, "en", "a", len(long_text)), (6, long_text, "en", None, None), (7, "a b c d e f", "de", "a", 11),
        (7, "a b c d e f", "de", "a", 11), (8, "é́ 日本語 \U0001f600 İ", "fr", "c", 9), (None, "a row without an id", "en", "c", 19),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    return docs.selectExpr("*", "'x' AS size", "'x' AS shard", "'x' AS score", "'x' AS copies", "'x' AS items", "'x' AS spans")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
