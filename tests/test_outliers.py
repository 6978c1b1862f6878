"""Stays unusual in several measures at once, on rows made up for these tests and on records."""

import random

import numpy as np
import pytest

from chargewise.operators.outliers import joint_outliers
from chargewise.plans import relations as R


def _expected(values, cutoff):
    logs = np.log1p(np.array(values, float))
    inner = np.ones(len(logs), bool)
    for _ in range(2):
        mean, covariance = logs[inner].mean(axis=0), np.cov(logs[inner].T, bias=True)
        off = logs - mean
        distance = np.einsum("ij,jk,ik->i", off, np.linalg.pinv(covariance), off)
        inner = distance <= cutoff
    spread = np.sqrt(np.diag(covariance))
    unusual = (np.abs(off / np.where(spread > 0, spread, np.inf)) > 2).sum(axis=1)
    return {i: pytest.approx(distance[i], rel=1e-6) for i in np.flatnonzero((distance > cutoff) & (unusual >= 2))}


def test_joint_outliers_equal_numpy(spark):
    rng = random.Random(4)
    days = [rng.randrange(1, 9) for _ in range(500)]
    rows = [(i, d * 1000.0 * rng.uniform(0.8, 1.2), float(d), 3.0) for i, d in enumerate(days)]
    rows += [(500, 90000.0, 1.0, 3.0), (501, 9e6, 300.0, 3.0), (502, 20.0, 60.0, 3.0)]
    df = spark.createDataFrame([*rows, (503, None, 400.0, 3.0)], "id int, charge double, days double, same double")
    got = {r.id: r.distance for r in joint_outliers(df, ["charge", "days", "same"], 15.0).collect()}
    assert got == _expected([r[1:] for r in rows], 15.0)
    assert {501, 502} <= set(got) and len(got) < 10
    assert joint_outliers(df.where("id < 0"), ["charge", "days"], 15.0).count() == 0


def test_unusual_stays_of_records(spark, sf001):
    columns = R.STAY_MEASURES
    rows = [r for r in R.records(spark, sf001).select("KEY_NIS", *columns).collect() if all(r[c] and r[c].isascii() and r[c].isdigit() for c in columns)]
    want = _expected([[float(r[c]) for c in columns] for r in rows], R.chi_square_limit(0.001, len(columns)))
    got = R.unusual_stays(spark, sf001).collect()
    assert sorted((r.KEY_NIS, r.TOTCHG) for r in got) == sorted((rows[i].KEY_NIS, float(rows[i].TOTCHG)) for i in want)
    assert 0 < len(got) < len(rows) / 20


def test_chi_square_limit_inverts_the_tail():
    assert R.chi_square_limit(0.05, 1) == pytest.approx(3.841458820694124)
    assert R.chi_square_tail(R.chi_square_limit(0.001, 4), 4) == pytest.approx(0.001)
