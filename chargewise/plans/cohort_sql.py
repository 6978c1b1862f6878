"""Plain SQL statements of what the record-table analyses return.

They run on any engine with these functions (DuckDB among them) over the tables
registered as views under their names, and the tests compare each analysis with
its statement. The shared cohort is written once as ``VALID``/``COHORT`` fragments.
"""

from chargewise import presets as P


def _digits(c: str) -> str:
    return f"regexp_full_match(coalesce({c}, ''), '[0-9]+')"


VALID = " AND ".join(_digits(c) for c in P.VALIDATED_NUMERICS)
SINGLE = "I10_DX1 IS NOT NULL AND I10_PR1 IS NOT NULL AND I10_DX2 IS NULL AND I10_PR2 IS NULL"
Z38 = "contains(I10_DX1, 'Z38')"
NUMERICS_AS_DOUBLE = ", ".join(
    f"CAST({c} AS DOUBLE) AS {c}"
    for c in P.NUMERICS_IN_RECORD_ORDER
)
COHORT = (
    f"(SELECT * REPLACE ({', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in P.VALIDATED_NUMERICS)}) "
    f"FROM discharge_records WHERE {SINGLE} AND {Z38} AND {VALID})"
)

SINGLE_CODE_FILTER_SQL = f"SELECT KEY_NIS, TOTCHG, I10_DX1, I10_PR1 FROM discharge_records WHERE {SINGLE}"

DIAGNOSIS_FILTER_SQL = f"SELECT KEY_NIS, TOTCHG, I10_DX1 FROM discharge_records WHERE {Z38}"

NUMERIC_COERCE_SQL = "SELECT KEY_NIS, " + ", ".join(
    f"CASE WHEN {_digits(c)} THEN CAST({c} AS DOUBLE) ELSE -1.0 END AS {c}"
    for c in P.NUMERICS_IN_RECORD_ORDER
) + " FROM discharge_records"

DROP_INVALID_SQL = f"SELECT KEY_NIS, {NUMERICS_AS_DOUBLE} FROM discharge_records WHERE {VALID}"

THRESHOLD_OUTLIERS_SQL = f"SELECT I10_DX1, I10_PR1, HOSP_DIVISION, LOS FROM {COHORT} WHERE LOS > 30"

COHORT_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE {SINGLE}) AS single_code,
       count(*) FILTER (WHERE {SINGLE} AND {Z38}) AS diagnosis,
       count(*) FILTER (WHERE {SINGLE} AND {Z38} AND {VALID}) AS valid
FROM discharge_records
"""

REJECTED_ROWS_SQL = (
    "SELECT KEY_NIS, CASE "
    + " ".join(f"WHEN NOT {_digits(c)} THEN '{c}'" for c in P.VALIDATED_NUMERICS)
    + " END AS column, CASE "
    + " ".join(f"WHEN NOT {_digits(c)} THEN {c}" for c in P.VALIDATED_NUMERICS)
    + f" END AS raw_value FROM discharge_records WHERE {SINGLE} AND {Z38} AND NOT ({VALID})"
)

INVALID_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT {_digits(c)}) AS invalid, "
    f"count(*) FILTER (WHERE {_digits(c)}) AS valid FROM discharge_records"
    for c in P.VALIDATED_NUMERICS
)

COHORT_FUNNEL_BY_CATEGORY_SQL = f"""
SELECT substring(I10_DX1, 1, 3) AS category, count(*) AS single_code,
       count(*) FILTER (WHERE {VALID}) AS valid
FROM discharge_records WHERE {SINGLE} GROUP BY 1
"""

COHORT_CHARGES_BY_DIAGNOSIS_SQL = f"""
SELECT I10_DX1, count(*) AS stays, sum(TOTCHG) AS total_charge
FROM {COHORT} GROUP BY I10_DX1 ORDER BY stays DESC, I10_DX1
"""

PROJECT_COLUMNS_SQL = "SELECT KEY_NIS, TOTCHG, LOS, I10_DX1, I10_PR1, HOSP_DIVISION FROM discharge_records"

PREPARE_COHORT_SQL = f"SELECT KEY_NIS, I10_DX1, I10_PR1, {NUMERICS_AS_DOUBLE} FROM {COHORT}"

VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, {c} AS value, count(*) AS count FROM {COHORT} GROUP BY {c}"
    for c in P.CATEGORICAL_FEATURES
)

TOP_VALUES_SQL = f"""
SELECT "column", CAST(rank AS INTEGER) AS rank, value, count FROM (
  SELECT "column", value, count,
         row_number() OVER (PARTITION BY "column" ORDER BY count DESC, value ASC NULLS LAST) AS rank
  FROM ({VALUE_COUNTS_SQL}) AS counts
) WHERE rank <= CASE WHEN "column" = 'I10_PR1' THEN 81 ELSE 20 END
"""

DISTINCT_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count(*) AS distinct_values FROM (SELECT DISTINCT {c} FROM {COHORT})"
    for c in P.CATEGORICAL_FEATURES
)


def _summary(source: str, columns: list[tuple[str, str]]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS column, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
        f"min({c}) AS min, max({c}) AS max FROM {source}"
        for name, c in columns
    )


NUMERIC_SUMMARY_SQL = _summary(COHORT, [("label", "TOTCHG"), ("LOS", "LOS")])

NUMERIC_SUMMARY_ALL_SQL = _summary(COHORT, [(c, c) for c in P.VALIDATED_NUMERICS])

LABEL_CORRELATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, CASE WHEN covar_pop(TOTCHG, TOTCHG) * covar_pop({c}, {c}) > 0 "
    f"THEN covar_pop(TOTCHG, {c}) / sqrt(covar_pop(TOTCHG, TOTCHG) * covar_pop({c}, {c})) END AS correlation "
    f"FROM {COHORT}"
    for c in P.VALIDATED_NUMERICS
)

CHARGE_SUMMARY_BY_DIVISION_SQL = f"""
SELECT HOSP_DIVISION, count(*) AS stays, avg(TOTCHG) AS mean_charge, stddev_samp(TOTCHG) AS stddev_charge,
       min(TOTCHG) AS min_charge, max(TOTCHG) AS max_charge
FROM {COHORT} GROUP BY HOSP_DIVISION
"""

LOS_SUMMARY_BY_PROCEDURE_SQL = f"""
SELECT I10_PR1, count(*) AS stays, avg(LOS) AS mean_los, max(LOS) AS max_los, avg(TOTCHG) AS mean_charge
FROM {COHORT} GROUP BY I10_PR1
"""

COHORT_BY_QUARTER_SQL = f"""
SELECT DQTR, count(*) AS stays, avg(LOS) AS mean_los, avg(TOTCHG) AS mean_charge FROM {COHORT} GROUP BY DQTR
"""

LOS_DISTRIBUTION_SQL = f"SELECT LOS, count(*) AS stays, avg(TOTCHG) AS mean_charge FROM {COHORT} GROUP BY LOS"

HOSPITAL_CHARGE_SUMMARY_SQL = f"""
SELECT HOSP_NIS, count(*) AS stays, avg(CAST(TOTCHG AS DOUBLE)) AS mean_charge,
       max(CAST(TOTCHG AS DOUBLE)) AS max_charge, avg(CAST(LOS AS DOUBLE)) AS mean_los
FROM discharge_records WHERE {SINGLE} AND {VALID} GROUP BY HOSP_NIS
"""

SINGLE_CODE_TOP_DIAGNOSES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, I10_DX1) AS INTEGER) AS rank, I10_DX1, count(*) AS count
FROM discharge_records WHERE {SINGLE} GROUP BY I10_DX1 ORDER BY rank LIMIT 20
"""

REGRESSION_METRICS_SQL = f"""
WITH c AS (SELECT TOTCHG AS label, avg(TOTCHG) OVER (PARTITION BY I10_PR1) AS prediction FROM {COHORT}),
m AS (SELECT count(*) AS n, avg((label - prediction) * (label - prediction)) AS mse,
             avg(abs(label - prediction)) AS mae, var_pop(label) AS v FROM c)
SELECT n, mse, sqrt(mse) AS rmse, CASE WHEN v > 0 THEN 1 - mse / v END AS r2, mae FROM m
"""


def _index(c: str) -> str:
    return (
        f"(SELECT {c} AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, {c}) - 1 AS DOUBLE) AS i "
        f"FROM {COHORT} GROUP BY {c})"
    )


STRING_INDEX_SQL = f"""
SELECT c.KEY_NIS, d.i AS I10_DX1_IND, p.i AS I10_PR1_IND, h.i AS HOSP_DIVISION_IND
FROM {COHORT} c
JOIN {_index('I10_DX1')} d ON c.I10_DX1 = d.v
JOIN {_index('I10_PR1')} p ON c.I10_PR1 = p.v
JOIN {_index('HOSP_DIVISION')} h ON c.HOSP_DIVISION = h.v
"""

CHARGE_BY_STAY_LENGTH_BAND_SQL = f"""
SELECT CASE WHEN LOS >= 31 THEN '31+' WHEN LOS >= 8 THEN '8-30' WHEN LOS >= 3 THEN '3-7' ELSE '0-2' END AS band,
       CAST(CASE WHEN LOS >= 31 THEN 31 WHEN LOS >= 8 THEN 8 WHEN LOS >= 3 THEN 3 ELSE 0 END AS INTEGER) AS first_day,
       count(*) AS stays, avg(TOTCHG) AS mean_charge, stddev_samp(TOTCHG) AS stddev_charge,
       min(TOTCHG) AS min_charge, max(TOTCHG) AS max_charge
FROM {COHORT} GROUP BY 1, 2
"""

PROCEDURE_MIX_BY_HOSPITAL_SQL = f"""
WITH c AS (SELECT HOSP_NIS, I10_PR1, count(*) AS stays FROM {COHORT} GROUP BY HOSP_NIS, I10_PR1)
SELECT HOSP_NIS, I10_PR1, stays,
       stays / sum(stays) OVER (PARTITION BY HOSP_NIS) AS hospital_share,
       sum(stays) OVER (PARTITION BY I10_PR1) / (SELECT sum(stays) FROM c) AS overall_share
FROM c
"""
