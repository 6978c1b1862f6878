"""Whitening of embeddings: uncorrelated components of unit variance, largest variance first.

The scatter matrix is summed by the tasks from vectors that are centred first. Its pivoted
Cholesky factor is triangular, and one-sided Jacobi rotations make the columns of that factor
orthogonal. Their squared lengths are then the eigenvalues and their directions the components,
without the loss of small ones that squaring the factor again would bring. Only sums of the
size of one matrix reach the driver, whatever the number of vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.sources.tables import read_table

#: Tasks that add up the sums of all others, so that the driver adds up few.
FOLDS = 16
#: Columns count as orthogonal once the cosine between them is below this.
ORTHOGONAL = 1e-15


def triangular_factor(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pivoted Cholesky: ``order`` and ``factor`` with ``factor @ factor.T`` equal to the matrix
    in that order. Columns end where what is left is rounding, so a singular matrix has fewer."""
    left, size = scatter.copy(), len(scatter)
    least = size * np.finfo(float).eps * max(np.diag(scatter).max(initial=0), 0)
    order, columns = [], []
    while len(order) < size:
        pivot = int(np.diag(left).argmax())
        if left[pivot, pivot] <= least:
            break
        column = left[:, pivot] / np.sqrt(left[pivot, pivot])
        left -= np.outer(column, column)
        left[pivot] = left[:, pivot] = 0
        order.append(pivot)
        columns.append(column)
    order += sorted(set(range(size)) - set(order))
    return np.array(order, np.int64), np.array(columns).reshape(-1, size).T[order]


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """One-sided Jacobi: the columns, rotated in pairs until all are orthogonal. In each round
    every column meets another one, so all rotations of a round are done at once."""
    rows = np.vstack([factor.T, np.zeros((factor.shape[1] % 2, len(factor)))])
    half, turned = len(rows) // 2, len(rows) > 0
    seats = np.arange(len(rows))
    for _ in range(100):
        if not turned:
            break
        turned = False
        for _ in range(len(rows) - 1):
            p, q = seats[:half], seats[half:][::-1]
            x, y = rows[p], rows[q]
            xx, yy, xy = (np.einsum("ij,ij->i", a, b) for a, b in ((x, x), (y, y), (x, y)))
            skew = np.abs(xy) > ORTHOGONAL * len(factor) * np.sqrt(xx * yy)
            if skew.any():
                turned = True
                ratio = np.divide(yy - xx, 2 * xy, out=np.zeros_like(xy), where=skew)
                tangent = np.where(skew, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio)), 0)
                cosine = (1 / np.hypot(1, tangent))[:, None]
                sine = cosine * tangent[:, None]
                rows[p], rows[q] = cosine * x - sine * y, sine * x + cosine * y
            seats = np.r_[seats[0], seats[-1], seats[1:-1]]
    return rows[: factor.shape[1]].T


def principal_components(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a scatter matrix, falling, and its unit eigenvectors as columns."""
    order, factor = triangular_factor(scatter)
    columns = orthogonal_columns(factor)
    length = np.sqrt((columns**2).sum(axis=0))
    largest = np.argsort(-length, kind="stable")
    vectors = np.zeros_like(columns)
    vectors[order] = columns / length
    return length[largest] ** 2, vectors[:, largest]


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch, one per row."""
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _summed(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: type) -> np.ndarray | None:
    """Sum of ``measure`` over all batches; each task holds one sum at a time."""

    def add(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for part in parts:
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["cells"])

    sums = vectors.mapInArrow(lambda batches: add(measure(_matrix(b)) for b in batches if b.num_rows), "cells binary")
    folded = sums.repartition(FOLDS).mapInArrow(
        lambda batches: add(np.frombuffer(c.as_py(), kind) for b in batches for c in b.column("cells")), "cells binary"
    )
    found = [np.frombuffer(r["cells"], kind) for r in folded.collect()]
    return np.sum(found, axis=0) if found else None


@dataclass
class Whitening:
    """Fitted on ``n`` vectors of whole numbers with sums ``totals`` per dimension."""

    n: int
    totals: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """``n`` times each vector less the totals, exact: the part near the mean goes first."""
        middle = self.totals // self.n
        return self.n * (vectors - middle) - (self.totals - self.n * middle)

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (self.deviations(vectors) / self.n) @ (self.vectors / np.sqrt(self.values))


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """The leading components of all vectors; None for an empty table."""
    sums = _summed(vectors, lambda x: np.r_[len(x), x.sum(axis=0)], np.int64)
    if sums is None:
        return None
    nothing = np.zeros(0)
    model = Whitening(int(sums[0]), sums[1:], nothing, nothing, nothing)

    def scatter(x: np.ndarray) -> np.ndarray:
        centred = model.deviations(x) / model.n
        return (centred.T @ centred).ravel()

    width = len(model.totals)
    covariance = _summed(vectors, scatter, np.float64).reshape(width, width) / model.n
    values, directions = principal_components(covariance)
    model.explained = (values / np.trace(covariance))[:components]
    model.values, model.vectors = values[:components], directions[:, :components]
    return model


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest entry of the covariance of the whitened vectors less the identity."""
    k = len(model.values)

    def moments(x: np.ndarray) -> np.ndarray:
        white = model.apply(x)
        return np.r_[white.sum(axis=0), (white.T @ white).ravel()]

    sums = _summed(vectors, moments, np.float64)
    mean = sums[:k] / model.n  # rounding only, as the vectors were centred first
    return float(np.abs(sums[k:].reshape(k, k) / model.n - np.outer(mean, mean) - np.eye(k)).max())


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """One row per vector and component: ``vec_id``, ``component`` (from 1), ``n``, the number of
    vectors, ``deviation``, the squared distance of ``n`` times the vector from the sum of all,
    ``whitened``, ``explained``, the component's share of the variance, and ``identity_error``.

    ``vector`` holds longs. Rows whose vector is null, empty, has a null entry or is not as long
    as most (the longer, if two lengths are as frequent) take no part; null and repeated ids and
    repeated rows do, each for itself. ``deviation`` is null where it exceeds a long. There are
    fewer components where the vectors span fewer dimensions, and none if all are equal."""
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    width = F.size("vector")
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector")).where(
        F.col("vector").isNotNull() & (width > 0) & F.forall("vector", lambda x: x.isNotNull())
    )
    common = usable.groupBy(width.alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    usable = usable.where(width == (common["width"] if common else 0))
    model = fit_whitening(usable, components)
    if model is None or not len(model.values):
        return vectors.sparkSession.createDataFrame([], schema)
    error, k = identity_error(usable, model), len(model.values)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch)
            far = model.deviations(x)
            fits = (far.astype(float) ** 2).sum(axis=1) < 2.0**62
            distance = pa.array((far**2).sum(axis=1), mask=~fits)
            each = pa.array(np.repeat(np.arange(len(x)), k))
            columns = [
                batch.column("vec_id").take(each), np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)), np.full(k * len(x), model.n),
                distance.take(each), model.apply(x).ravel(), np.tile(model.explained, len(x)), np.full(k * len(x), error),
            ]
            names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

    return usable.mapInArrow(rows, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 leading components of every embedding, each entry rounded down to 1/64. Embeddings
    that are null or hold a null, infinite or undefined entry are left out."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64) + 1_000_000)
    embeddings = read_table(spark, data_dir, "embeddings").where(F.col("embedding").isNotNull() & finite)
    return whiten(embeddings.select("vec_id", whole.alias("vector")))
