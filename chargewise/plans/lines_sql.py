"""Plain SQL statements of what the raw-line analyses return (tables as views).

Field positions are looked up in ``layout_fields`` so the statements follow the
layout table rather than restating it.
"""

from chargewise import presets as P


def field_sql(name: str, value: str = "value") -> str:
    start = f"(SELECT start_pos FROM layout_fields WHERE field_name = '{name}')"
    width = f"(SELECT width FROM layout_fields WHERE field_name = '{name}')"
    return f"nullif(trim(substring({value}, {start}, {width}), ' '), '')"


PRESENT = """(SELECT DISTINCT l.file_name, l.line_no, l.arrived_at, l.value
  FROM discharge_lines l
  JOIN (SELECT file_name, max(arrived_at) AS arrived_at FROM discharge_lines GROUP BY file_name) m
    USING (file_name, arrived_at))"""

FIXED_WIDTH_PARSE_SQL = """
SELECT file_name, line_no, arrived_at, f.field_no AS field_no, f.field_name AS field_name,
       nullif(trim(substring(value, f.start_pos, f.width), ' '), '') AS value
FROM (SELECT file_name, line_no, arrived_at, value,
             unnest((SELECT list(struct_pack(field_no := field_no, field_name := field_name,
                                             start_pos := start_pos, width := width))
                     FROM layout_fields)) AS f
      FROM discharge_lines)
"""

PARSE_QUARANTINE_SQL = """
SELECT file_name, line_no, arrived_at, CAST(length(value) AS INTEGER) AS length,
       CASE WHEN length(value) = 0 THEN 'empty' WHEN length(value) < 497 THEN 'short' ELSE 'long' END AS reason
FROM discharge_lines WHERE length(value) <> 497
"""

LAYOUT_CHECK_SQL = """
WITH f AS (SELECT * FROM layout_fields),
p AS (SELECT a.start_pos, b.start_pos + b.width - 1 AS prev_end FROM f a JOIN f b ON a.field_no = b.field_no + 1),
d AS (SELECT count(*) AS duplicate_names FROM (SELECT field_name FROM f GROUP BY field_name HAVING count(*) > 1)),
t AS (SELECT count(*) AS n_fields, CAST(max(start_pos + width - 1) AS INTEGER) AS record_length,
             CAST(min(start_pos) AS INTEGER) AS first_start FROM f),
g AS (SELECT count(*) FILTER (WHERE start_pos > prev_end + 1) AS gaps,
             count(*) FILTER (WHERE start_pos <= prev_end) AS "overlaps" FROM p)
SELECT n_fields, record_length, (SELECT gaps FROM g) AS gaps, (SELECT "overlaps" FROM g) AS "overlaps",
       (SELECT duplicate_names FROM d) AS duplicate_names, first_start,
       (SELECT gaps FROM g) = 0 AND (SELECT "overlaps" FROM g) = 0 AND (SELECT duplicate_names FROM d) = 0
       AND first_start = 1 AND record_length = 497 AS ok
FROM t
"""

DUPLICATE_DELIVERIES_SQL = """
WITH d AS (SELECT file_name, arrived_at, count(DISTINCT line_no) AS lines FROM discharge_lines GROUP BY ALL)
SELECT file_name, count(*) AS deliveries, min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
       arg_max(lines, arrived_at) AS lines
FROM d GROUP BY file_name HAVING count(*) >= 2
"""

DUPLICATE_STAY_KEYS_SQL = f"""
SELECT KEY_NIS, count(*) AS copies, count(DISTINCT value) AS versions
FROM (SELECT {field_sql('KEY_NIS')} AS KEY_NIS, value FROM {PRESENT})
WHERE KEY_NIS IS NOT NULL GROUP BY KEY_NIS HAVING count(*) >= 2
"""

HOSPITAL_VOLUME_SQL = f"""
SELECT HOSP_NIS, count(*) AS lines, count(DISTINCT KEY_NIS) AS stays
FROM (SELECT {field_sql('HOSP_NIS')} AS HOSP_NIS, {field_sql('KEY_NIS')} AS KEY_NIS FROM {PRESENT})
GROUP BY HOSP_NIS
"""

UPSERT_LATEST_STAYS_SQL = f"""
SELECT KEY_NIS, arg_max(TOTCHG, w) AS TOTCHG, arg_max(file_name, w) AS file_name, arg_max(arrived_at, w) AS arrived_at
FROM (SELECT {field_sql('KEY_NIS')} AS KEY_NIS, {field_sql('TOTCHG')} AS TOTCHG, file_name, arrived_at,
             (arrived_at, line_no, value, file_name) AS w FROM discharge_lines)
WHERE KEY_NIS IS NOT NULL GROUP BY KEY_NIS
"""

_PARSED = ", ".join(
    f"{field_sql(c)} AS {c}" for c in ("KEY_NIS", "I10_DX1", "I10_DX2", "I10_PR1", "I10_PR2", *P.NUMERICS_IN_RECORD_ORDER)
)

COHORT_FROM_LINES_SQL = (
    "SELECT KEY_NIS, I10_DX1, I10_PR1, "
    + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in P.NUMERICS_IN_RECORD_ORDER)
    + f" FROM (SELECT {_PARSED} FROM {PRESENT}) WHERE I10_DX1 IS NOT NULL AND I10_PR1 IS NOT NULL"
    " AND I10_DX2 IS NULL AND I10_PR2 IS NULL AND contains(I10_DX1, 'Z38') AND "
    + " AND ".join(f"regexp_full_match(coalesce({c}, ''), '[0-9]+')" for c in P.NUMERICS_IN_RECORD_ORDER)
)

INGEST_JOB_SQL = f"""
SELECT {field_sql('KEY_NIS')} AS KEY_NIS, {field_sql('HOSP_NIS')} AS HOSP_NIS, {field_sql('TOTCHG')} AS TOTCHG,
       {field_sql('I10_DX1')} AS I10_DX1
FROM {PRESENT}
"""

STAY_CORRECTIONS_SQL = f"""
SELECT KEY_NIS, count(DISTINCT TOTCHG) AS charges, arg_min(TOTCHG, w) AS first_charge,
       arg_max(TOTCHG, w) AS latest_charge, min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM (SELECT {field_sql('KEY_NIS')} AS KEY_NIS, {field_sql('TOTCHG')} AS TOTCHG, arrived_at,
             (arrived_at, line_no, value, file_name) AS w FROM (SELECT DISTINCT * FROM discharge_lines))
WHERE KEY_NIS IS NOT NULL GROUP BY KEY_NIS HAVING count(DISTINCT TOTCHG) >= 2
"""

STAY_HISTORY_SQL = f"""
WITH versions AS (
    SELECT KEY_NIS, arrived_at, arg_max(value, (line_no, value)) AS value
    FROM (SELECT {field_sql('KEY_NIS')} AS KEY_NIS, arrived_at, line_no, value FROM discharge_lines)
    WHERE KEY_NIS IS NOT NULL GROUP BY KEY_NIS, arrived_at
), cut AS (
    SELECT *, list_transform((SELECT list(struct_pack(a := start_pos, n := width) ORDER BY field_no) FROM layout_fields),
                             lambda f: coalesce(nullif(trim(substring(value, f.a, f.n), ' '), ''), '')) AS fields
    FROM versions
), changed AS (
    SELECT KEY_NIS, arrived_at AS valid_from, {field_sql('TOTCHG')} AS TOTCHG
    FROM (SELECT *, lag(fields) OVER (PARTITION BY KEY_NIS ORDER BY arrived_at) AS before FROM cut)
    WHERE before IS DISTINCT FROM fields
)
SELECT KEY_NIS, valid_from, lead(valid_from) OVER (PARTITION BY KEY_NIS ORDER BY valid_from) AS valid_to, TOTCHG FROM changed
"""
