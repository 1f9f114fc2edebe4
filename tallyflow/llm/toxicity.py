"""Toxicity of whole texts from subword-bag embeddings.

A word is the mean of the vectors of its character n-grams and of itself, a
text the mean of its words, and a linear softmax turns that into a probability.
Vectors and softmax are trained jointly in numpy. A misspelling that training
never saw still shares most n-grams, and so most of its vector, with the word
it imitates.

Once trained, all of this is linear up to the softmax, so each n-gram is worth
one number. Scoring hashes every n-gram of a block of texts at once from
running sums over its bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.llm.learning import Adam, SparseRows, fold, sigmoid, training_rows
from tallyflow.llm.stages import add_text_columns, with_own_columns
from tallyflow.tables import load_table

#: Bytes in an n-gram, the spaces around a word included.
NGRAMS = (3, 4, 5)
BUCKET_BITS, DIMENSIONS = 17, 4
STEPS, RATE, DECAY = 80, 0.07, 1e-5
#: Factor on the mean of a text's words: a few telling words in a hundred move it by about one vector.
GAIN = 50
#: Training documents that a word must occur in to shape the vectors; rarer ones would only be memorised.
LEAST_DOCUMENTS = 3
#: Bytes of text whose n-grams are hashed at once.
BLOCK = 1 << 20
#: Score from which a document counts as toxic.
REJECT_FROM = 0.7

#: A-Z to lower case; ASCII characters other than letters and digits to spaces.
_LETTERS = bytes(
    b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, count: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    with np.errstate(over="ignore"):
        return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(count - 1, base, np.uint64)]), dtype=np.uint64)


class Subwords:
    """Hashes the subwords of byte strings that hold words between single spaces."""

    def __init__(self, block: int) -> None:
        self.up = _powers(_BASE, block + 1)
        self.down = _powers(pow(_BASE, -1, 1 << 64), block + 1)

    def buckets(self, data: np.ndarray) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
        """Starts of the words (at the space before), and start and bucket of their subwords.

        ``data`` begins and ends with a space. Subwords come one length at a
        time, whole words last.
        """
        spaces = np.flatnonzero(data == 32)
        with np.errstate(over="ignore"):
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[: len(data)], out=sums[1:])

            def hashed(start: np.ndarray, end: np.ndarray) -> np.ndarray:
                mixed = (sums[end] - sums[start]) * self.down[start] * np.uint64(0xD6E8FEB86659FD93)
                mixed ^= mixed >> np.uint64(32)
                return ((mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)

            def each() -> Iterator[tuple[np.ndarray, np.ndarray]]:
                gap = np.cumsum(data == 32, dtype=np.int32)
                for n in NGRAMS:
                    inner = gap[n - 2 : -1] == gap[: len(gap) - n + 1] if n > 2 else None
                    start = np.flatnonzero(inner)
                    yield start, hashed(start, start + n)
                yield spaces[:-1], hashed(spaces[:-1], spaces[1:])

            return spaces[:-1], each()


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_LETTERS).split()


class ToxicityModel:
    """The trained worth of each bucket, and the softmax's bias."""

    def __init__(self, worth: np.ndarray, bias: float) -> None:
        self.worth, self.bias = worth.astype(np.float32), bias

    @classmethod
    def fit(cls, texts: list[str | None], labels: np.ndarray, seed: int = 5) -> ToxicityModel:
        """Train on texts labelled 0 or 1. Without both labels every text scores 0."""
        ids: dict[bytes, int] = {}
        bags = [np.unique(np.array([ids.setdefault(w, len(ids)) for w in words_of(t)], np.int64), return_counts=True) for t in texts]
        sizes = np.array([counts.sum() for _, counts in bags], np.int64)
        row = np.repeat(np.arange(len(bags)), [len(found) for found, _ in bags])
        word, counts = (np.concatenate([bag[k] for bag in bags] + [np.zeros(0, np.int64)]) for k in (0, 1))
        known = np.bincount(word, minlength=len(ids)) >= LEAST_DOCUMENTS
        if len(set(labels.tolist())) < 2 or not known.any():
            return cls(np.zeros(1 << BUCKET_BITS), -30.0)
        # A rarer word has no vector but counts as a word of its text.
        kept = known[word]
        documents = SparseRows(
            row[kept], (np.cumsum(known) - 1)[word[kept]], (counts * GAIN / sizes[row])[kept], (len(bags), known.sum())
        )
        ids = {w: i for w, i in ids.items() if known[i]}
        data = np.frombuffer(b" ".join([b"", *ids, b""]), np.uint8)
        starts, found = Subwords(len(data)).buckets(data)
        at, bucket = (np.concatenate(x) for x in zip(*found, strict=True))
        word = np.searchsorted(starts, at, "right") - 1
        used, column = np.unique(bucket, return_inverse=True)
        words = SparseRows(word, column, 1 / np.bincount(word)[word], (len(ids), len(used)))

        draw = np.random.default_rng(seed)
        vectors = draw.uniform(-0.1, 0.1, (len(used), DIMENSIONS))
        softmax, bias = draw.uniform(-0.1, 0.1, (DIMENSIONS, 2)), np.zeros(2)
        steps = Adam(vectors, RATE, DECAY), Adam(softmax, RATE), Adam(bias, RATE)
        for _ in range(STEPS):
            hidden = documents.times(words.times(vectors))
            wrong = sigmoid((hidden @ softmax + bias) @ np.array([-1, 1])) - labels
            gradient = np.stack([-wrong, wrong], 1) / len(labels)
            for step, change in zip(
                steps, (words.back(documents.back(gradient @ softmax.T)), hidden.T @ gradient, gradient.sum(0)), strict=True
            ):
                step.step(change)
        worth = np.zeros(1 << BUCKET_BITS)
        worth[used] = vectors @ (softmax[:, 1] - softmax[:, 0]) * GAIN
        return cls(worth, float(bias[1] - bias[0]))

    def scorer(self) -> Callable[[list[str | None]], np.ndarray]:
        """Function from texts to probabilities; it keeps tables for blocks of text."""
        subwords: dict[int, Subwords] = {}

        def totals(data: bytes) -> tuple[np.ndarray, np.ndarray]:
            """Start and mean worth of each word."""
            block = max(BLOCK, 1 << (len(data) - 1).bit_length())
            if block not in subwords:
                subwords.clear()
                subwords[block] = Subwords(block)
            array = np.frombuffer(data, np.uint8)
            starts, found = subwords[block].buckets(array)
            value, count = np.zeros(len(array), np.float32), np.zeros(len(array), np.float32)
            for at, bucket in found:
                value[at] += self.worth[bucket]
                count[at] += 1
            return starts, np.add.reduceat(value, starts) / np.add.reduceat(count, starts)

        def score(texts: list[str | None]) -> np.ndarray:
            sums, words = np.zeros(len(texts)), np.zeros(len(texts))
            held, size = [], 0
            for k, text in enumerate(texts):
                for piece in _pieces(words_of(text)):
                    held.append((k, piece))
                    size += len(piece)
                    if size >= BLOCK:
                        _add(held, totals, sums, words)
                        held, size = [], 0
            if held:
                _add(held, totals, sums, words)
            return sigmoid(sums / np.maximum(words, 1) + self.bias)

        return score


def _pieces(words: list[bytes]) -> Iterator[bytes]:
    """The words joined by spaces, a bounded number at a time."""
    for at in range(0, len(words), BLOCK // 8):
        yield b" ".join(words[at : at + BLOCK // 8])


def _add(held: list[tuple[int, bytes]], totals: Callable, sums: np.ndarray, words: np.ndarray) -> None:
    """Add the worth and the number of the words in ``held`` to their texts."""
    starts, worth = totals(b" " + b" ".join(piece for _, piece in held) + b" ")
    begins = np.cumsum([0, *(len(piece) + 1 for _, piece in held[:-1])])
    first = np.searchsorted(starts, begins)
    np.add.at(sums, [k for k, _ in held], np.add.reduceat(worth.astype(float), first))
    np.add.at(words, [k for k, _ in held], np.diff(np.append(first, len(starts))))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with the ``toxicity`` of each whole text, 0 to 1.

    A text without words, or a missing one, scores what the bias alone gives.
    A column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start() -> Callable[[list[str | None]], list]:
        score = shared.value.scorer()
        return lambda texts: [score(texts)]

    return add_text_columns(docs, start, [T.StructField("toxicity", T.DoubleType())], text)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from the labelled documents outside the held-out fold, at most ``TRAINING_ROWS``."""
    (texts,), marks = training_rows(docs, labels, "toxic", fold("doc_id", 3) != 1, ["text"])
    return ToxicityModel.fit(texts, marks)


def remove_toxic(docs: DataFrame, labels: DataFrame, reject_from: float = REJECT_FROM) -> DataFrame:
    """The rows of ``docs`` that score below ``reject_from``.

    All columns of ``docs`` keep their values. Null and empty texts have the
    score of a text without words; copies of a row are judged alike.
    """
    model = fit_toxicity(docs, labels)
    return with_own_columns(docs, lambda rows: score_toxicity(rows, model).where(F.col("toxicity") < reject_from), "toxicity")


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document, a third of them held out from training."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, load_table(spark, tables_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= REJECT_FROM).cast("int").alias("predicted"),
    )
