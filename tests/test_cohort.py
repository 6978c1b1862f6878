"""Cohort selection, digits-only conversion and data-quality counts."""

import pytest

from chargewise import presets as P
from chargewise.functions.numeric import to_number
from chargewise.operators import cohort as C

CODES = "I10_DX1 string, I10_DX2 string, I10_DX3 string, I10_PR1 string, I10_PR2 string"


def test_cohort_selection_cases(spark):
    # Stays below are made up for the test.
    rows = [
        ("Z3800", None, None, "0VTTXZZ", None, True),
        ("XZ389", None, None, "0VTTXZZ", None, True),
        ("Z3800", None, "P599", "0VTTXZZ", None, True),
        ("Z38.00", None, None, "0VTTXZZ", None, True),
        ("z3800", None, None, "0VTTXZZ", None, False),
        ("Z3800", "P599", None, "0VTTXZZ", None, False),
        ("Z3800", None, None, None, None, False),
        ("Z3800", None, None, "0VTTXZZ", "6A600ZZ", False),
        (None, None, None, "0VTTXZZ", None, False),
        ("Z3800", "\t", None, "0VTTXZZ", None, False),
    ]
    df = spark.createDataFrame(rows, CODES + ", expected boolean")
    kept = C.diagnosis_stays(C.single_code_stays(df), "Z38")
    got = sorted((r[0], r[1] or "") for r in kept.select("I10_DX1", "I10_DX3").collect())
    assert got == sorted((r[0], r[2] or "") for r in rows if r[-1])


def test_empty_diagnosis_text_keeps_every_code(spark):
    df = spark.createDataFrame([("A",), (None,), ("",)], "I10_DX1 string")
    assert C.diagnosis_stays(df, "").count() == 2


@pytest.mark.parametrize(
    "text,limit,expected",
    [
        ("0", 0, 0.0), ("12", 0, 12.0), ("007", 0, 7.0), ("4", 5, -1.0), ("5", 5, 5.0),
        ("-9", 0, -1.0), ("1.5", 0, -1.0), ("+3", 0, -1.0), ("1e3", 0, -1.0), (" 4", 0, -1.0),
        ("12\n", 0, -1.0), ("A", 0, -1.0), ("NaN", 0, -1.0), (None, 0, -1.0), ("", 0, -1.0),
        ("١٢", 0, -1.0),
    ],
)
def test_digits_only_conversion(spark, text, limit, expected):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(to_number("v", limit)).first()[0] == expected


def test_valid_stays_equals_coerce_then_drop(spark, sf001):
    from chargewise.plans.records import records

    recs = records(spark, sf001)
    a = C.drop_invalid(C.coerce_numerics(recs))
    b = C.valid_stays(recs)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stage_counts_are_monotone_and_match_the_filters(spark, odd):
    from chargewise.plans.records import cohort_counts, records, z38_cohort

    row = cohort_counts(spark, odd).first()
    assert row.single_code >= row.diagnosis >= row.valid
    assert row.valid == z38_cohort(spark, odd).count()
    assert row.single_code == C.single_code_stays(records(spark, odd)).count()


def test_rejected_rows_name_the_first_failing_column(spark):
    cols = ["KEY_NIS", "I10_DX1", "I10_DX2", "I10_PR1", "I10_PR2", *P.VALIDATED_NUMERICS]
    # Stays below are made up for the test.
    good = {c: "1" for c in P.VALIDATED_NUMERICS}
    base = {"KEY_NIS": "k", "I10_DX1": "Z3800", "I10_DX2": None, "I10_PR1": "X", "I10_PR2": None}
    rows = [
        {**base, **good, "KEY_NIS": "ok"},
        {**base, **good, "KEY_NIS": "a", "AGE": "-9", "LOS": "x"},
        {**base, **good, "KEY_NIS": "b", "TOTCHG": None},
        {**base, **good, "KEY_NIS": "c", "LOS": "1.5"},
    ]
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], ", ".join(f"{c} string" for c in cols))
    out = sorted(tuple(r) for r in C.rejected_stays(df).collect())
    assert out == [("a", "AGE", "-9"), ("b", "TOTCHG", None), ("c", "LOS", "1.5")]


def test_invalid_value_counts_add_up(spark, odd):
    from chargewise.plans.records import invalid_value_counts

    for r in invalid_value_counts(spark, odd).collect():
        assert r.nulls + r.invalid + r.valid == r.rows


def test_cohort_filters_reach_the_parquet_scan(spark, sf001, capsys):
    from chargewise.plans.records import z38_cohort

    z38_cohort(spark, sf001).select("KEY_NIS").explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "PushedFilters" in plan and "IsNull(I10_DX2)" in plan and "IsNotNull(I10_PR1)" in plan
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "I10_DX30" not in read_schema and "PRDAY1" not in read_schema


def test_prepare_cohort_requires_layout_columns(spark):
    df = spark.createDataFrame([("Z38",)], "I10_DX1 string")
    with pytest.raises(ValueError, match="expected column"):
        C.prepare_cohort(df, required=["I10_DX1", "KEY_NIS"])


def _python_rule(text, limit):
    if text is None or text == "" or not all("0" <= ch <= "9" for ch in text):
        return -1.0
    return float(int(text)) if int(text) >= limit else -1.0


def test_digits_only_conversion_matches_a_plain_rule(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    samples = []

    @settings(max_examples=200, deadline=None)
    @given(st.one_of(st.none(), st.text(alphabet="0123456789 -+.eEaN\t\n١", max_size=6)), st.integers(0, 20))
    def collect(text, limit):
        samples.append((text, limit))

    collect()
    df = spark.createDataFrame(samples, "v string, lim int")
    got = [r[0] for r in df.select(to_number("v", 0).alias("n")).collect()]
    assert got == [_python_rule(t, 0) for t, _ in samples]
    for limit in (5, 20):
        got = [r[0] for r in df.select(to_number("v", limit)).collect()]
        assert got == [_python_rule(t, limit) for t, _ in samples]
