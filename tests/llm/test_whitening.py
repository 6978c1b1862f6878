"""Whitening against numpy's eigenvectors, on vectors made up for these tests."""

import numpy as np
import pytest

from chargewise.llm import whitening


@pytest.mark.parametrize(("size", "rank"), [(1, 1), (7, 7), (12, 5), (40, 40)])
def test_components_equal_eigenvectors(size, rank):
    rng = np.random.default_rng(size)
    half = rng.normal(size=(size, rank)) * np.logspace(0, -4, rank)
    scatter = half @ half.T
    values, vectors = whitening.principal_components(scatter)
    right, directions = np.linalg.eigh(scatter)
    assert values.shape == (rank,) and np.allclose(values, right[::-1][:rank], rtol=1e-7)
    assert np.allclose(vectors.T @ vectors, np.eye(rank), atol=1e-12)
    assert np.allclose(np.abs((vectors * directions[:, ::-1][:, :rank]).sum(axis=0)), 1, atol=1e-7)


def test_factor_is_triangular():
    half = np.random.default_rng(3).normal(size=(9, 9))
    order, factor = whitening.triangular_factor(half @ half.T)
    assert np.allclose(factor, np.tril(factor)) and np.allclose(factor @ factor.T, (half @ half.T)[np.ix_(order, order)])


def test_whitened_vectors(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(-90, 90, (300, 6)) @ rng.integers(-3, 4, (6, 6)) + 1_000_000
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    rows += [rows[4], (None, x[0].tolist(), "x")]
    odd = [(900, None, "x"), (901, [1, None, 3, 4, 5, 6], "x"), (902, [], "x"), (903, [1, 2], "x")]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>, n string").repartition(4)
    got = whitening.whiten(vectors, 4).toPandas()
    fitted = np.array([v for _, v, _ in rows])
    n, total = len(fitted), fitted.sum(axis=0)
    assert len(got) == 4 * n and set(got["n"]) == {n} and got["identity_error"].nunique() == 1 and got["identity_error"].max() < 1e-10
    values, directions = np.linalg.eigh(np.cov(fitted.T, bias=True))
    white = (fitted - total / n) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    for k in range(4):
        own = got[(got["component"] == k + 1) & got["vec_id"].notna()].drop_duplicates("vec_id").set_index("vec_id").sort_index()
        assert np.allclose(own["explained"], values[::-1][k] / values.sum())
        assert min(np.abs(own["whitened"] - s * white[:300, k]).max() for s in (1, -1)) < 1e-9
        assert own["deviation"].tolist() == ((n * fitted[:300] - total) ** 2).sum(axis=1).tolist()


def test_tables_without_components(spark):
    for rows in ([], [(1, None)], [(1, [5, 6]), (2, [5, 6])]):
        assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>")).count() == 0


def test_distances_beyond_a_long_are_null(spark):
    rows = [(1, [0, 0]), (2, [4_000_000_000, 1]), (3, [1, 0])]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>")).collect()
    assert {r.vec_id for r in got if r.deviation is None} == {2, 1, 3} - {r.vec_id for r in got if r.deviation is not None}
    assert all(r.deviation is None for r in got if r.vec_id == 2)
