"""Whitened vectors against numpy's own eigenvectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tallyflow.llm import whitening

SCHEMA = "vec_id LONG, embedding ARRAY<FLOAT>"


def test_refined_eigenvectors_reach_double_precision():
    draw = np.random.default_rng(3)
    axes = np.linalg.qr(draw.normal(size=(24, 24)))[0]
    # Two equal eigenvalues, three that single precision cannot tell apart, and some near nothing.
    values = np.array([9, 9, 5, 5 - 1e-9, 5 - 2e-9, *np.linspace(4, 1, 15), 1e-7, 1e-8, 0, 0])
    matrix = (axes * values) @ axes.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.refine(matrix)
    assert np.abs(found - values).max() < 1e-13
    assert np.abs(vectors.T @ vectors - np.eye(24)).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13
    for k in (2, 3, 4):
        assert abs(vectors[:, k] @ axes[:, k]) > 1 - 1e-6


def test_whitened_vectors_equal_a_plain_computation(spark, tmp_path):
    draw = np.random.default_rng(5)
    vectors = (draw.normal(size=(300, 8)) * np.arange(8, 0, -1) + 3).astype(np.float32).tolist()
    # Copies count once in the fit, yet have rows of their own.
    rows = list(enumerate([*vectors, *vectors[:100], *[vectors[7]] * 100]))
    odd = [(900, None), (901, [math.nan] * 8), (902, [1.0] * 7 + [None]), (903, [math.inf] + [0.0] * 7), (904, [])]
    spark.createDataFrame(rows + odd, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")

    whole = {i: [math.floor(256 * c) for c in v] for i, v in rows}
    fit = np.array(sorted({tuple(x) for x in whole.values()}))
    n, sums = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    order = np.argsort(-values)[:4]
    found = whitening.whitened_embeddings_job(spark, str(tmp_path)).collect()
    assert len(found) == 4 * len(rows)
    signs = {}
    for r in found:
        k = order[r.component - 1]
        want = (np.array(whole[r.vec_id]) - sums / n) @ axes[:, k] / math.sqrt(values[k])
        assert r.n == n and r.deviation == sum((n * x - int(s)) ** 2 for x, s in zip(whole[r.vec_id], sums, strict=True))
        assert abs(want) == pytest.approx(abs(r.whitened), abs=1e-9)
        if abs(want) > 1e-6:
            signs.setdefault(r.component, set()).add(want * r.whitened > 0)
        assert r.explained == pytest.approx(values[k] / values.sum(), rel=1e-9) and r.identity_error < 1e-9
    assert all(len(s) == 1 for s in signs.values())


def test_tables_without_spread_have_no_components(spark):
    def components(rows):
        table = spark.createDataFrame(rows, SCHEMA)
        return whitening.whiten(table, whitening.fit_whitening(table)).count()

    assert components([]) == 0
    assert components([(1, None), (2, [])]) == 0
    assert components([(1, [1.0, 2.0]), (1, [1.0, 2.0])]) == 0
    # One axis varies; vectors of another length than most have no rows.
    assert components([(1, [1.0, 2.0]), (2, [1.0, 3.0]), (None, [1.0, 4.0]), (4, [1.0])]) == 3
