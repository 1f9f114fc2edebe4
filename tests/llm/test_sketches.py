"""Document sketches and their likeness against a plain Python version."""

from __future__ import annotations

import hashlib
import struct

import pytest
import xxhash

from tallyflow.llm import sketches

from .conftest import SCHEMA, made_up

N = sketches.SHINGLE_WORDS


def shingles(text, length=N):
    words = [xxhash.xxh64_intdigest(w.encode(), 42) for w in text.lower().split()]
    found = set()
    for i in range(max(len(words) - length + 1, min(len(words), 1))):
        h = 42
        for w in words[i : i + length]:
            h = xxhash.xxh64_intdigest(struct.pack("<Q", w), h)
        found.add(h)
    return found


def plain_sketch(text):
    hashes = shingles(text)
    below = {h for h in hashes if h < 1 << (64 - sketches.KEPT_BITS)}
    return below | {min(hashes)} if hashes else set()


def share(a, b):
    smaller = min(len(a), len(b))
    return len(a & b) / smaller if smaller else float(len(a) == len(b))


def plain_likeness(a, b):
    one, two = plain_sketch(a), plain_sketch(b)
    if min(len(one), len(two)) == 1:
        length = min(N, len(a.split()), len(b.split()))
        return share(shingles(a, length), shingles(b, length))
    return share(one, two)


def test_every_column_equals_a_plain_version(spark, tmp_path):
    texts = [*made_up(60, 6), None, "", "   ", "One", "one two", "é́ \U0001f600 ab", "same text here", "same text here"]
    ids = [3 * i - 5 for i in range(len(texts))]
    spark.createDataFrame([(i, t, "en", "a", 0) for i, t in zip(ids, texts, strict=True)], SCHEMA).repartition(4).write.parquet(
        f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in sketches.edited_documents_job(spark, str(tmp_path)).collect()}
    assert sorted(found) == ids
    texts = [t or "" for t in texts]
    for i, text, after in zip(ids, texts, [*texts[1:], texts[0]], strict=True):
        part = len(text) // 4
        edited = text[: len(text) - part] + after[:part]
        row = found[i]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert {int(h, 16) for h in row.fingerprint.split(".") if h} == plain_sketch(text)
        assert {int(h, 16) for h in row.edited_fingerprint.split(".") if h} == plain_sketch(edited)
        assert row.near_edited == pytest.approx(plain_likeness(text, edited))
        assert row.near_next == pytest.approx(plain_likeness(text, after))


def test_a_short_text_is_like_the_long_one_that_contains_it(spark):
    long_text = " ".join(made_up(30, 7))
    words = long_text.split()
    rows = [(" ".join(words[at : at + n]), long_text) for n in range(1, 21) for at in range(0, 400, 20)]
    pairs = spark.createDataFrame([*rows, ("not in there", long_text)], "a STRING, b STRING")
    near = sketches.likeness(pairs.a, pairs.b, sketches.sketch(pairs.a), sketches.sketch(pairs.b))
    found = [r.near for r in pairs.select(near.alias("near")).collect()]
    assert found == [1.0] * len(rows) + [0.0]
