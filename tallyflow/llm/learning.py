"""Parts that the text classifiers share: a bounded training set, sparse rows of
weighted features, and gradient steps in numpy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a classifier is fitted on, at most.
TRAINING_ROWS = 8_000


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document, from its id alone."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def training_rows(
    docs: DataFrame, labels: DataFrame, label: str, allowed: Column, columns: list[str], most: int = TRAINING_ROWS
) -> tuple[list[list], np.ndarray]:
    """``columns`` of at most ``most`` labelled documents, one list each, and their labels.

    Of the label rows that ``allowed`` admits, those with the smallest hashed
    ids are taken: the same ones in every run. Null labels are left out. The
    chosen ids are few by definition and broadcast, so no text is shuffled.
    """
    chosen = (
        labels.where(allowed & F.col(label).isNotNull())
        .select("doc_id", F.col(label).cast("int").alias("_label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "_label").limit(most)
    )
    rows = docs.select("doc_id", *columns).join(F.broadcast(chosen), "doc_id").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["_label"]))
    return [[r[c] for r in rows] for c in columns], np.array([r["_label"] for r in rows], dtype=np.float32)


class SparseRows:
    """Weighted entries, each in a row and a column of a matrix of the given shape."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, weights: np.ndarray, shape: tuple[int, int]) -> None:
        self.rows, self.columns, self.weights, self.shape = rows, columns, weights, shape

    def times(self, values: np.ndarray, power: int = 1) -> np.ndarray:
        """The matrix, its entries raised to ``power``, times ``values`` (columns x dimensions)."""
        return self._sum(values, self.columns, self.rows, power, self.shape[0])

    def back(self, values: np.ndarray, power: int = 1) -> np.ndarray:
        """The same for the transposed matrix and ``values`` (rows x dimensions)."""
        return self._sum(values, self.rows, self.columns, power, self.shape[1])

    def _sum(self, values: np.ndarray, source: np.ndarray, target: np.ndarray, power: int, size: int) -> np.ndarray:
        weights = self.weights if power == 1 else self.weights**power
        # Contiguous columns: picking from strided ones is slower.
        return np.stack([np.bincount(target, weights * v.take(source), size) for v in np.ascontiguousarray(values.T)], axis=1)


class Adam:
    """Gradient steps with running moments, on an array changed in place."""

    def __init__(self, values: np.ndarray, rate: float, decay: float = 0.0) -> None:
        self.values, self.rate, self.decay, self.steps = values, rate, decay, 0
        self.mean, self.square = np.zeros_like(values), np.zeros_like(values)

    def step(self, gradient: np.ndarray) -> None:
        self.steps += 1
        gradient = gradient + self.decay * self.values
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient**2 - self.square)
        mean, square = self.mean / (1 - 0.9**self.steps), self.square / (1 - 0.99**self.steps)
        self.values -= self.rate * mean / (np.sqrt(square) + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
