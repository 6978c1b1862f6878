"""Each analysis against its plain SQL statement, run by DuckDB over the same tables."""

import math

import duckdb
import pytest

from chargewise.plans import cohort_sql as S
from chargewise.plans import comparisons as C
from chargewise.plans import lines as L
from chargewise.plans import lines_sql as LS
from chargewise.plans import modeling as M
from chargewise.plans import records as R
from chargewise.plans import relations as RL
from chargewise.plans import requests as Q

CASES = {
    "single_code_filter": (R.single_code_filter, S.SINGLE_CODE_FILTER_SQL),
    "diagnosis_filter": (R.diagnosis_filter, S.DIAGNOSIS_FILTER_SQL),
    "numeric_coerce": (R.numeric_coerce, S.NUMERIC_COERCE_SQL),
    "drop_invalid": (R.drop_invalid, S.DROP_INVALID_SQL),
    "threshold_outliers": (R.threshold_outliers, S.THRESHOLD_OUTLIERS_SQL),
    "cohort_counts": (R.cohort_counts, S.COHORT_COUNTS_SQL),
    "rejected_rows": (R.rejected_rows, S.REJECTED_ROWS_SQL),
    "invalid_value_counts": (R.invalid_value_counts, S.INVALID_VALUE_COUNTS_SQL),
    "cohort_funnel_by_category": (R.cohort_funnel_by_category, S.COHORT_FUNNEL_BY_CATEGORY_SQL),
    "cohort_charges_by_diagnosis": (R.cohort_charges_by_diagnosis, S.COHORT_CHARGES_BY_DIAGNOSIS_SQL),
    "project_columns": (R.project_columns, S.PROJECT_COLUMNS_SQL),
    "prepare_cohort": (R.prepare_cohort, S.PREPARE_COHORT_SQL),
    "value_counts": (R.value_counts, S.VALUE_COUNTS_SQL),
    "top_values": (R.top_values, S.TOP_VALUES_SQL),
    "distinct_count": (R.distinct_count, S.DISTINCT_COUNT_SQL),
    "numeric_summary": (R.numeric_summary, S.NUMERIC_SUMMARY_SQL),
    "numeric_summary_all": (R.numeric_summary_all, S.NUMERIC_SUMMARY_ALL_SQL),
    "label_correlations": (R.label_correlations, S.LABEL_CORRELATIONS_SQL),
    "charge_summary_by_division": (R.charge_summary_by_division, S.CHARGE_SUMMARY_BY_DIVISION_SQL),
    "los_summary_by_procedure": (R.los_summary_by_procedure, S.LOS_SUMMARY_BY_PROCEDURE_SQL),
    "cohort_by_quarter": (R.cohort_by_quarter, S.COHORT_BY_QUARTER_SQL),
    "los_distribution": (R.los_distribution, S.LOS_DISTRIBUTION_SQL),
    "hospital_charge_summary": (R.hospital_charge_summary, S.HOSPITAL_CHARGE_SUMMARY_SQL),
    "single_code_top_diagnoses": (R.single_code_top_diagnoses, S.SINGLE_CODE_TOP_DIAGNOSES_SQL),
    "regression_metrics": (R.regression_metrics, S.REGRESSION_METRICS_SQL),
    "fixed_width_parse": (L.fixed_width_parse, LS.FIXED_WIDTH_PARSE_SQL),
    "parse_quarantine": (L.parse_quarantine, LS.PARSE_QUARANTINE_SQL),
    "layout_check": (L.layout_check, LS.LAYOUT_CHECK_SQL),
    "duplicate_deliveries": (L.duplicate_deliveries, LS.DUPLICATE_DELIVERIES_SQL),
    "duplicate_stay_keys": (L.duplicate_stay_keys, LS.DUPLICATE_STAY_KEYS_SQL),
    "hospital_volume": (L.hospital_volume, LS.HOSPITAL_VOLUME_SQL),
    "cohort_from_lines": (L.cohort_from_lines, LS.COHORT_FROM_LINES_SQL),
    "upsert_latest_stays": (L.upsert_latest_stays, LS.UPSERT_LATEST_STAYS_SQL),
    "ingest_job": (L.ingest_job, LS.INGEST_JOB_SQL),
    "stay_corrections": (L.stay_corrections, LS.STAY_CORRECTIONS_SQL),
    "string_index": (M.string_index, S.STRING_INDEX_SQL),
    "charge_by_stay_length_band": (R.charge_by_stay_length_band, S.CHARGE_BY_STAY_LENGTH_BAND_SQL),
    "procedure_mix_by_hospital": (R.procedure_mix_by_hospital, S.PROCEDURE_MIX_BY_HOSPITAL_SQL),
    "national_estimates": (C.national_estimates, C.NATIONAL_ESTIMATES_SQL),
    "comorbidity_charges": (C.comorbidity_charges, C.COMORBIDITY_CHARGES_SQL),
    "cohort_drift": (C.cohort_drift, C.COHORT_DRIFT_SQL),
    "national_median_charges": (C.national_median_charges, C.NATIONAL_MEDIAN_CHARGES_SQL),
    "charge_drivers": (RL.charge_drivers, RL.CHARGE_DRIVERS_SQL),
    "stay_history": (L.stay_history, LS.STAY_HISTORY_SQL),
    "parse_requests": (Q.parse_requests, Q.PARSE_REQUESTS_SQL),
    "request_error_counts": (Q.request_error_counts, Q.REQUEST_ERROR_COUNTS_SQL),
}

TABLES = ("discharge_records", "discharge_lines", "layout_fields", "charge_requests")


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


# A NULL category in the cohort is an indexing error, as stated for string_index.
RAISES_ON = {("odd", "string_index")}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, folder, duck, name):
    query, sql = CASES[name]
    if (folder.rsplit("/", 1)[-1], name) in RAISES_ON:
        with pytest.raises(Exception, match="NULL"):
            query(spark, folder).collect()
        return
    df = query(spark, folder)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    cur = duck.execute(sql)
    want = sorted((tuple(_norm(x) for x in r) for r in cur.fetchall()), key=_key)
    assert df.columns == [d[0] for d in cur.description]
    assert len(got) == len(want)
    assert got == want
