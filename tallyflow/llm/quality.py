"""Text quality from a factorisation machine.

A text is a set of features: its hashed words, statistics of its structure and
its metadata, each statistic as the interval it falls in. Every feature has a
weight and a short vector, and every pair of features adds the product of their
vectors. The sum over all pairs is half the squared sum minus the summed
squares, so scoring takes time linear in the features.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.llm.learning import Adam, SparseRows, fold, sigmoid, training_rows
from tallyflow.llm.stages import add_text_columns
from tallyflow.tables import load_table

#: Buckets of hashed words, intervals of a statistic, and length of a feature's vector.
WORD_BUCKETS, INTERVALS, RANK = 1 << 15, 12, 4
#: Training steps, each on the next so many labelled texts.
STEPS, BATCH_ROWS = 160, 256
RATE, DECAY = 0.03, 1e-4
#: Labelled documents that the model is fitted on, at most.
TRAINING_ROWS = 4_000
#: Score from which a document counts as good.
KEEP_FROM = 0.3

_UPPER, _LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
_DIGITS, _STOPS, _MARKS = b"0123456789", b".,;:!?'\"()-", b"#$%&*+/<=>@[\\]^_`{|}~"
#: Statistics of structure, before the metadata.
STATISTICS = 12


def structure(text: str | None, metadata: Sequence[float | None] = ()) -> tuple[list[float], set[bytes]]:
    """Statistics of a text's form and its metadata (missing: 0), and its distinct lower-cased words."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words, lines = data.split(), data.split(b"\n")
    distinct = set(words)
    size, count = len(data) or 1, len(words) or 1
    share = [(len(data) - len(data.translate(None, chars))) / size for chars in (_UPPER, _LOWER, _DIGITS, _STOPS, _MARKS)]
    return [
        *share, np.log1p(len(words)), len(data) / count, len(distinct) / count,
        sum(map(bytes.__eq__, words, words[1:])) / count, len(set(lines)) / len(lines), len(words) / len(lines),
        data.count(b"!") / count, *(np.log1p(abs(m or 0)) for m in metadata),
    ], {w.lower() for w in distinct}


class QualityModel:
    """Feature weights and vectors; the intervals are cut at the training rows' quantiles."""

    def __init__(self, cuts: np.ndarray) -> None:
        self.cuts = cuts
        self.weights = np.zeros((WORD_BUCKETS + cuts.shape[0] * INTERVALS, 1 + RANK))
        self.bias = -30.0

    def features(self, text: str | None, metadata: Sequence[float | None]) -> tuple[np.ndarray, np.ndarray]:
        """Columns and values of a text's features. Missing metadata falls in the interval of 0."""
        return self._encode(*structure(text, metadata))

    def _encode(self, statistics: list[float], words: set[bytes]) -> tuple[np.ndarray, np.ndarray]:
        interval = [np.searchsorted(c, s) for c, s in zip(self.cuts, statistics, strict=True)]
        dense = WORD_BUCKETS + np.arange(len(interval)) * INTERVALS + interval
        hashed = np.sort(np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % WORD_BUCKETS)
        values = np.full(len(hashed) + len(dense), 1 / np.sqrt(len(dense)))
        values[: len(hashed)] = 1 / np.sqrt(len(hashed) or 1)
        return np.concatenate([hashed, dense]), values

    @classmethod
    def fit(cls, texts: list[str | None], metadata: list[list], labels: np.ndarray, seed: int = 3) -> QualityModel:
        """Train on texts labelled 0 or 1. Without both labels every text scores 0."""
        rest = list(zip(*metadata, strict=True)) if metadata else [()] * len(texts)
        structures = [structure(t, ms) for t, ms in zip(texts, rest, strict=True)]
        if len(set(labels.tolist())) < 2:
            return cls(np.zeros((STATISTICS + len(metadata), INTERVALS - 1)))
        table = np.array([statistics for statistics, _ in structures])
        model = cls(np.quantile(table, np.arange(1, INTERVALS) / INTERVALS, axis=0).T)
        draw = np.random.default_rng(seed)
        order = draw.permutation(len(texts))
        batches = []
        for part in np.array_split(order, -(-len(order) // BATCH_ROWS)):
            found = [model._encode(*structures[k]) for k in part]
            rows = np.repeat(np.arange(len(found)), [len(c) for c, _ in found])
            columns, values = (np.concatenate(parts) for parts in zip(*found, strict=True))
            batches.append((SparseRows(rows, columns, values, (len(found), len(model.weights))), labels[part]))
        model.weights[:, 1:] = draw.normal(0, 0.05, (len(model.weights), RANK))
        bias = np.zeros(1)
        steps = Adam(model.weights, RATE, DECAY), Adam(bias, RATE)
        for step in range(STEPS):
            matrix, marks = batches[step % len(batches)]
            raw, sums = model._raw(matrix)
            wrong = (sigmoid(raw + bias) - marks)[:, None] / len(marks)
            slopes = matrix.back(np.hstack([wrong, wrong * sums]))
            slopes[:, 1:] -= matrix.back(wrong, 2) * model.weights[:, 1:]
            steps[0].step(slopes)
            steps[1].step(wrong.sum(0))
        model.bias = float(bias[0])
        return model

    def _raw(self, matrix: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Each row's value before bias and sigmoid, and its summed vectors."""
        sums = matrix.times(self.weights)
        squares = matrix.times((self.weights[:, 1:] ** 2).sum(1, keepdims=True), 2)[:, 0]
        return sums[:, 0] + ((sums[:, 1:] ** 2).sum(1) - squares) / 2, sums[:, 1:]

    def score(self, text: str | None, metadata: Sequence[float | None]) -> float:
        columns, values = self.features(text, metadata)
        picked = self.weights[columns] * values[:, None]
        pairs = ((picked[:, 1:].sum(0) ** 2).sum() - (picked[:, 1:] ** 2).sum()) / 2
        return float(sigmoid(picked[:, 0].sum() + pairs + self.bias))


def score_quality(docs: DataFrame, model: QualityModel, metadata: Sequence[str] = ("n_chars",)) -> DataFrame:
    """``docs`` with the ``quality`` of each whole text, 0 to 1.

    ``metadata`` are numeric columns, the same as in training. Empty and
    missing texts are scored by their structure alone. A column named
    ``quality`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start() -> Callable[..., list]:
        score = shared.value.score
        return lambda texts, *rest: [[score(t, m) for t, m in zip(texts, zip(*rest, strict=True), strict=True)]]

    return add_text_columns(docs, start, [T.StructField("quality", T.DoubleType())], "text", *metadata)


def fit_quality(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = ("n_chars",)) -> QualityModel:
    """A model from the labelled documents outside the held-out fold, at most ``TRAINING_ROWS``."""
    (texts, *rest), marks = training_rows(docs, labels, "quality", fold("doc_id", 5) != 0, ["text", *metadata], TRAINING_ROWS)
    return QualityModel.fit(texts, rest, marks)


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of every document, a fifth of them held out from training."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text", "n_chars")
    model = fit_quality(docs, load_table(spark, tables_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= KEEP_FROM).cast("int").alias("predicted"),
    )
