"""Embedding whitening: components of unit variance along the main axes of the vectors.

Entries are rounded down to multiples of 1 / ``SCALE``, so all sums over the
vectors are exact whole numbers, whatever the order in which tasks add them.
The covariance of the distinct vectors is summed on the executors; only this
matrix, of one row and column per dimension, reaches the driver. There, its
eigenvectors in single precision are corrected by matrix multiplications in
extended precision (Ogita and Aishima's refinement). Eigenvalues too close to be
told apart that way are solved again within the space that they span.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.stages import stored
from tallyflow.tables import load_table

#: Steps per unit that entries are rounded down to, and components of a whitened vector.
SCALE, COMPONENTS = 256, 4
#: Corrections of the eigenvectors at most; each squares their error.
ROUNDS = 16
#: Whole numbers up to this size are exact as doubles.
EXACT = 1 << 53


def whole_vector(vector: Column) -> Column:
    """Entries in steps of 1 / ``SCALE`` as an array of longs; null for a vector that is null or not all finite."""
    whole = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(whole, F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE)))


def refine(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors (columns) of a symmetric matrix in extended precision."""
    a = np.asarray(matrix, np.longdouble)
    size = len(a)
    scale = np.abs(a).max(initial=0)
    if not scale:
        return np.zeros(size), np.eye(size)
    a = a / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    one = np.eye(size, dtype=np.longdouble)
    norm = np.linalg.norm(a)
    for _ in range(ROUNDS):
        left = one - x.T @ x
        seen = x.T @ a @ x
        values = np.diag(seen) / (1 - np.diag(left))
        error = 2 * (np.linalg.norm(seen - np.diag(values)) + norm * np.linalg.norm(left))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > error
        step = np.where(apart, (seen + values * left) / np.where(apart, gaps, 1), left / 2)
        x = x + x @ step
        for cluster in _clusters(values, error):
            x[:, cluster] = x[:, cluster] @ _solve_within(a, x[:, cluster])
        if np.abs(step).max() <= np.finfo(np.float64).eps / 64:
            break
    for _ in range(2):  # close eigenvalues magnify rounding; the axes are to be at right angles all the same
        x = x + x @ (one - x.T @ x) / 2
    values = np.einsum("ij,ij->j", x, a @ x) / np.einsum("ij,ij->j", x, x)
    order = np.argsort(-values, kind="stable")
    return (values[order] * scale).astype(np.float64), x[:, order].astype(np.float64)


def _clusters(values: np.ndarray, error: np.longdouble) -> list[np.ndarray]:
    """Positions of eigenvalues that follow each other within ``error``, two or more at a time."""
    order = np.argsort(values, kind="stable")
    cuts = np.flatnonzero(np.diff(values[order]) > error) + 1
    return [group for group in np.split(order, cuts) if len(group) > 1]


def _solve_within(a: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Rotation of a cluster's ``basis`` to eigenvectors, from what its eigenvalues differ by."""
    inner, overlap = basis.T @ a @ basis, basis.T @ basis
    rest = inner - np.trace(inner) / np.trace(overlap) * overlap
    most = np.abs(rest).max()
    return np.linalg.eigh((rest / most if most else rest).astype(np.float64))[1].astype(np.longdouble)


@dataclass
class Whitening:
    """What ``whiten`` needs of the fitted vectors; ``axes`` has one column per component."""

    count: int
    base: np.ndarray  # whole part of the mean, per dimension
    rest: np.ndarray  # sum of what the vectors exceed it by
    axes: np.ndarray
    values: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened components of the rows of ``x``."""
        return ((x - self.base) - self.rest / self.count) @ (self.axes / np.sqrt(self.values))

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Exact squared distance of each row from the mean, times the squared number of fitted vectors."""
        apart = x - self.base
        most = (int(np.abs(apart).max(initial=0)) * self.count + int(np.abs(self.rest).max(initial=0))) ** 2 * x.shape[1]
        kind = np.int64 if most < 1 << 63 else object
        found = ((apart.astype(kind) * self.count - self.rest.astype(kind)) ** 2).sum(1)
        return pa.array(found.tolist(), pa.decimal128(38))


def _rows(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)


def _summed(vectors: DataFrame, size: int, products: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all rows of ``x`` of a symmetric matrix that ``products`` makes of a block of them.

    Each task adds up its blocks and returns the upper half of its matrix.
    """
    value = pa.decimal128(38) if kind.startswith("DECIMAL") else pa.float64()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = products(_rows(batch.column(0).slice(at, 4096), size))
                total = part if total is None else total + part
        if total is not None:
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([
                pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j].tolist(), value)], names=["i", "j", "value"])

    cells = vectors.select("x").mapInArrow(add, f"i INT, j INT, value {kind}").groupBy("i", "j").agg(F.sum("value")).collect()
    side = max((i for i, _, _ in cells), default=-1) + 1
    out = np.zeros((side, side), object if kind.startswith("DECIMAL") else float)
    for i, j, found in cells:
        out[i, j] = out[j, i] = int(found) if kind.startswith("DECIMAL") else found
    return out


def _exact_products(base: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    def products(x: np.ndarray) -> np.ndarray:
        apart = x - base
        small = int(np.abs(apart).max(initial=0)) ** 2 * len(apart) < EXACT
        if small:
            near = apart.astype(np.float64)
            return (near.T @ near).astype(np.int64).astype(object)
        return apart.astype(object).T @ apart.astype(object)

    return products


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS, vector: str = "embedding") -> Whitening | None:
    """Main axes of the distinct vectors of a table, each counted once after rounding.

    Vectors that are null, or hold a null or an entry that is not finite, are
    left out; so are those of another length than most. Axes along which the
    vectors don't vary are left out, too. Without any vector the result is None.
    """
    found = vectors.select(whole_vector(F.col(vector)).alias("x")).where("x IS NOT NULL AND size(x) > 0").distinct()
    found = stored(found, "distinct-vectors")
    common = found.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return None
    size, count = common
    fitted = found.where(F.size("x") == size)
    sums = dict(fitted.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col")).collect())
    base = np.array([sums[k] // count for k in range(size)], np.int64)
    rest = np.array([sums[k] % count for k in range(size)], np.int64)
    products = _summed(fitted, size, _exact_products(base), "DECIMAL(38,0)")
    whole = rest.astype(object)
    covariance = (count * products - np.outer(whole, whole)).astype(np.longdouble) / np.longdouble(count) ** 2
    values, axes = refine(covariance)
    trace = float(np.trace(covariance))
    varied = int((values[:components] > size * np.finfo(float).eps * trace).sum())
    model = Whitening(count, base, rest, axes[:, :varied], values[:varied], values[:varied] / (trace or 1))
    if varied:
        def squares(x: np.ndarray) -> np.ndarray:
            white = model.project(x)
            return white.T @ white

        model.identity_error = float(np.abs(_summed(fitted, size, squares, "DOUBLE") / count - np.eye(varied)).max())
    return model


WHITENED = (
    "component INT, n LONG, deviation DECIMAL(38,0), whitened DOUBLE, explained DOUBLE, identity_error DOUBLE"
)


def whiten(vectors: DataFrame, model: Whitening | None, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per vector and component: id, component (from 1) and whitened value.

    Beside them: the number ``n`` of fitted vectors, the vector's exact
    ``deviation`` (squared distance from the mean, times ``n`` squared, in
    rounding steps), the share of variance that the component explains, and how
    far the covariance of the fitted vectors is from the identity after
    whitening. Vectors that fitting would leave out have no rows; repeated ids
    and vectors have their rows each.
    """
    kept = vectors.select(F.col(vec_id), whole_vector(F.col(vector)).alias("x"))
    size = len(model.base) if model else 0
    kept = kept.where(F.col("x").isNotNull() & (F.size("x") == size) & (F.size("x") > 0))
    schema = f"{vec_id} {kept.schema[vec_id].dataType.simpleString()}, {WHITENED}"

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _rows(batch.column(1), size)
            white, deviation = model.project(x), model.deviations(x)
            for k in range(white.shape[1]):
                same = [pa.repeat(pa.scalar(v, t), len(batch)) for v, t in (
                    (k + 1, pa.int32()), (model.count, pa.int64()), (float(model.explained[k]), pa.float64()),
                    (model.identity_error, pa.float64()))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), same[0], same[1], deviation, pa.array(white[:, k]), same[2], same[3]],
                    names=[vec_id, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return kept.mapInArrow(rows, schema)


def whitened_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four whitened components of every sound embedding, fitted on all distinct ones."""
    vectors = load_table(spark, tables_dir, "embeddings")
    found = whiten(vectors, fit_whitening(vectors))
    return found.withColumn("deviation", F.col("deviation").cast("long"))
