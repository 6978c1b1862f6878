"""Rows that are unusual in several measures at once."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fit(df: DataFrame, columns: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Means and covariances of the columns, in one pass; zeros for an empty table."""
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    sums = df.agg(*[F.avg(c) for c in columns], *[F.covar_pop(columns[i], columns[j]) for i, j in pairs]).first()
    values = np.array([0.0 if v is None else v for v in sums])
    covariance = np.zeros((len(columns), len(columns)))
    for (i, j), v in zip(pairs, values[len(columns) :]):
        covariance[i, j] = covariance[j, i] = v
    return values[: len(columns)], covariance


def joint_outliers(df: DataFrame, measures: Sequence[str], cutoff: float, apart: float = 2.0, fits: int = 2) -> DataFrame:
    """Rows far from the mean of all ``measures`` taken together, and more than ``apart``
    standard deviations from it in at least two of them.

    Measures are non-negative and compared as logarithms of one more, since charges and
    counts have long tails. ``distance`` is the squared Mahalanobis distance, so measures that
    rise together count once, and a dear but short stay is further off than a dear long one.
    Rows beyond ``cutoff`` are left out when means and covariances are fitted again, ``fits``
    times in all, lest extreme rows hide others. Adds ``distance``, ``deviations`` (one per
    measure, in standard deviations) and ``n_unusual``. A row with a missing measure is not
    listed; a measure with one value only never deviates."""
    logs = [f"_log_{i}" for i in range(len(measures))]
    known = df.dropna(subset=list(measures)).withColumns({x: F.log1p(m) for x, m in zip(logs, measures)})
    inner = known
    for _ in range(fits):
        mean, covariance = _fit(inner, logs)
        inverse = np.linalg.pinv(covariance, hermitian=True)
        off = [F.col(x) - float(m) for x, m in zip(logs, mean)]
        distance = sum((float(inverse[i, j]) * a * b for i, a in enumerate(off) for j, b in enumerate(off)), F.lit(0.0))
        inner = known.where(distance <= cutoff)
    spread = np.sqrt(np.diag(covariance))
    deviations = F.array(*[a / float(s) if s > 0 else F.lit(0.0) for a, s in zip(off, spread)])
    return (
        known.withColumns({"distance": distance, "deviations": deviations})
        .withColumn("n_unusual", F.size(F.filter("deviations", lambda z: F.abs(z) > apart)))
        .where((F.col("distance") > cutoff) & (F.col("n_unusual") >= 2))
        .drop(*logs)
    )
