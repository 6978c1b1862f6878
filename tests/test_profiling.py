"""Summaries, correlations, frequencies and approximate profiles."""

import math

from pyspark.sql import functions as F

from chargewise.operators import profiling as prof


def test_summary_of_one_two_four(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,)], "x double")
    r = prof.numeric_summary(df, ["x"]).first()
    assert (r.column, r.n, r.min, r.max) == ("x", 3, 1.0, 4.0)
    assert math.isclose(r.mean, 2.333333, rel_tol=1e-6) and math.isclose(r.stddev, 1.527525, rel_tol=1e-6)


def test_summary_of_empty_and_single_rows(spark):
    empty = spark.createDataFrame([], "x double")
    r = prof.numeric_summary(empty, ["x"]).first()
    assert (r.n, r.mean, r.stddev, r.min, r.max) == (0, None, None, None, None)
    one = spark.createDataFrame([(5.0,)], "x double")
    assert prof.numeric_summary(one, ["x"]).first().stddev is None


def test_correlation_is_null_for_constant_columns_and_one_for_itself(spark):
    df = spark.createDataFrame([(1.0, 1.0, 2.0), (2.0, 1.0, 4.0), (4.0, 1.0, 8.0)], "y double, c double, z double")
    rows = {r.column: r.correlation for r in prof.correlations_with(df, "y", ["y", "c", "z"]).collect()}
    assert rows == {"y": 1.0, "c": None, "z": 1.0}
    tiny = spark.createDataFrame([(1.0, 2.0)], "y double, x double")
    assert prof.correlations_with(tiny, "y", ["x"]).first().correlation is None


def test_top_values_break_ties_by_value_with_null_last(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("c",), ("c",)], "v string")
    top = prof.top_values(prof.value_counts(df, ["v"]), 3).orderBy("rank").collect()
    assert [(r.rank, r.value, r["count"]) for r in top] == [(1, "c", 2), (2, "a", 1), (3, "b", 1)]


def test_distinct_counts_count_null_as_a_value(spark):
    df = spark.createDataFrame([("a", "x"), ("a", None), ("b", None)], "p string, q string")
    got = {r.column: r.distinct_values for r in prof.distinct_counts(df, ["p", "q"]).collect()}
    assert got == {"p": 2, "q": 2}


def test_approx_charge_quantiles_within_rank_error(spark, data_root):
    from chargewise.plans.approx import approx_charge_quantiles
    from chargewise.plans.records import z38_cohort

    folder = str(data_root / "sf0.1")
    charges = {}
    for r in z38_cohort(spark, folder).select("I10_DX1", "TOTCHG").collect():
        charges.setdefault(r[0], []).append(r[1])
    for r in approx_charge_quantiles(spark, folder).collect():
        values = sorted(charges[r.I10_DX1])
        n = len(values)
        assert r.stays == n
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            tol = max(1, math.ceil(0.01 * n))
            lo = sum(v < est for v in values) + 1
            hi = sum(v <= est for v in values)
            assert est in values
            assert lo - tol <= q * n <= hi + tol


def test_approx_distinct_procedures_within_error(spark, data_root):
    from chargewise.functions.codes import category, single_code
    from chargewise.plans.approx import approx_distinct_procedures
    from chargewise.plans.records import records

    folder = str(data_root / "sf0.1")
    exact = {
        r[0]: (r[1], r[2])
        for r in records(spark, folder)
        .filter(single_code())
        .groupBy(category().alias("c"))
        .agg(F.count("*"), F.count_distinct("I10_PR1"))
        .collect()
    }
    for r in approx_distinct_procedures(spark, folder).collect():
        stays, distinct = exact[r.category]
        assert r.stays == stays
        assert abs(r.procedures - distinct) <= (1 if distinct < 20 else 0.05 * distinct)


def test_approx_top_procedures_within_error(spark, odd):
    from chargewise.plans.approx import approx_top_procedures
    from chargewise.plans.records import records

    counts = {
        r[0]: r[1]
        for r in records(spark, odd).filter(F.col("I10_PR1").isNotNull()).groupBy("I10_PR1").count().collect()
    }
    n = sum(counts.values())
    got = {r.I10_PR1: r["count"] for r in approx_top_procedures(spark, odd).collect()}
    assert len(got) <= 50
    for value, est in got.items():
        assert abs(est - counts[value]) <= 0.001 * n
        assert counts[value] >= 0.018 * n
    for value, c in counts.items():
        if c > 0.02 * n:
            assert value in got


def test_approx_distinct_stays_by_hospital_within_error(spark, odd):
    from chargewise.plans.lines import approx_distinct_stays_by_hospital, lines
    from chargewise.sources.fixed_width import field_text, read_layout

    layout = read_layout(spark, odd)
    df = lines(spark, odd).select(
        field_text(layout.field("HOSP_NIS")).alias("h"), field_text(layout.field("KEY_NIS")).alias("k")
    )
    exact = {r[0]: (r[1], r[2]) for r in df.filter("h IS NOT NULL").groupBy("h").agg(F.count("*"), F.count_distinct("k")).collect()}
    for r in approx_distinct_stays_by_hospital(spark, odd).collect():
        n_lines, stays = exact[r.HOSP_NIS]
        assert r.lines == n_lines
        assert abs(r.stays - stays) <= (1 if stays < 20 else 0.05 * stays)


def test_procedure_mix_shares_add_up(spark, odd):
    from chargewise.plans.records import procedure_mix_by_hospital

    rows = procedure_mix_by_hospital(spark, odd).collect()
    per_hospital, overall = {}, {}
    for r in rows:
        per_hospital[r.HOSP_NIS] = per_hospital.get(r.HOSP_NIS, 0.0) + r.hospital_share
        overall[r.I10_PR1] = r.overall_share
    assert all(math.isclose(v, 1.0, rel_tol=1e-9) for v in per_hospital.values())
    assert math.isclose(sum(overall.values()), 1.0, rel_tol=1e-9)
