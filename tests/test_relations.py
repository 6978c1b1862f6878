"""Dependence between fields and groups of diagnoses, on rows made up for these tests."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from chargewise.plans import relations as R


@pytest.mark.parametrize(
    ("value", "degrees", "chance"),
    [(3.841458820694124, 1, 0.05), (18.307038053275146, 10, 0.05), (4.605170185988092, 2, 0.1), (0.0, 4, 1.0), (1000.0, 1000, 0.4941), (40.0, 2, 2.0611536e-9)],
)
def test_chi_square_tail(value, degrees, chance):
    assert R.chi_square_tail(value, degrees) == pytest.approx(chance, rel=1e-4 if degrees == 1000 else 1e-7)


def test_associations_equal_full_tables(spark):
    rng = random.Random(1)
    rows = [(a, rng.choice([a, "x", None]), "only") for a in rng.choices(["a", "b", None], k=300)]
    got = {(r.first, r.second): r for r in R.associations(spark.createDataFrame(rows, "a string, b string, c string"), ["a", "b", "c"]).collect()}
    counts = Counter((a, b) for a, b, _ in rows)
    left, right = Counter(a for a, _, _ in rows), Counter(b for _, b, _ in rows)
    expected = {(a, b): left[a] * right[b] / 300 for a in left for b in right}
    chi_square = sum((counts[k] - e) ** 2 / e for k, e in expected.items())
    r = got[("a", "b")]
    assert (r.degrees, r.chi_square) == ((len(left) - 1) * (len(right) - 1), pytest.approx(chi_square))
    assert r.cramers_v == pytest.approx((chi_square / (300 * (min(len(left), len(right)) - 1))) ** 0.5)
    assert tuple(got[("a", "c")])[2:] == tuple(got[("b", "c")])[2:] == (None, 0, None, None)
    assert R.associations(spark.createDataFrame([], "a string, b string"), ["a", "b"]).count() == 0


def _groups(baskets, percent):
    counts = Counter(s for b in baskets for k in range(1, len(b) + 1) for s in combinations(sorted(b), k))
    n = len(baskets)
    out = {}
    for s, k in counts.items():
        if len(s) > 1 and 100 * k >= percent * n:
            lift = k / n
            for item in s:
                lift /= counts[(item,)] / n
            out[s] = (k, pytest.approx(lift))
    return out


def test_frequent_groups_equal_counting_all_sets(spark):
    rng = random.Random(2)
    baskets = [sorted({rng.choice("abcdefgh") for _ in range(rng.randrange(1, 7))}) for _ in range(700)]
    found = R.frequent_groups(spark.createDataFrame([(b,) for b in baskets], "items array<string>"), 7).collect()
    assert {tuple(r["items"]): (r["rows"], r["lift"]) for r in found} == _groups(baskets, 7)


def test_diagnosis_groups_of_records(spark, sf001):
    rows = R.records(spark, sf001).select(*R.DIAGNOSES).collect()
    baskets = [b for r in rows if (b := {c[:3] for c in r if c is not None})]
    counts = Counter(s for b in baskets for s in combinations(sorted(b), 2))
    want = {s: k for s, k in counts.items() if 100 * k >= len(baskets)}
    got = {tuple(r.categories): r.stays for r in R.diagnosis_groups(spark, sf001).collect()}
    assert {s: k for s, k in got.items() if len(s) == 2} == want
    assert all(got[part] >= k for s, k in got.items() if len(s) > 2 for part in combinations(s, len(s) - 1))


def test_frequent_groups_read_their_input_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("array<string>")
    def items(i):
        read.add(1)
        return ["a", "b"] if i % 2 else ["c"]

    assert R.frequent_groups(spark.range(100).select(items("id").alias("items")), 7).count() == 1
    assert read.value == 100


def test_frequent_groups_shuffle_counts_not_rows(spark, monkeypatch):
    plans, written = [], R._written

    def write(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return written(df, name)

    monkeypatch.setattr(R, "_written", write)
    baskets = spark.createDataFrame([(["a", "b", "c"],)] * 20, "items array<string>")
    assert R.frequent_groups(baskets, 7).count() == 4
    rows, *searches = plans
    assert "Exchange hashpartitioning" not in rows
    assert len(searches) == 4 and all(p.count("Exchange hashpartitioning") == p.count("partial_count") == 1 for p in searches)


def test_frequent_groups_count_rows_without_items(spark):
    rows = [(None,), ([],), (["b", "a"],), (["a", "b"],), (["c"],)]
    found = R.frequent_groups(spark.createDataFrame(rows, "items array<string>"), 40).collect()
    assert [tuple(r) for r in found] == [(["a", "b"], 2, pytest.approx(2.5))]
    assert R.frequent_groups(spark.createDataFrame(rows, "items array<string>"), 41).count() == 0
    assert R.frequent_groups(spark.createDataFrame([], "items array<string>")).count() == 0
