"""Prediction requests: checking request bodies and scoring them with the saved model.

Requests are rows of a table, scored in bulk: each body is checked in the JVM,
good rows are scored by the model's trees, and every other row keeps its reason
with a NULL prediction, so a bad request never stops the others.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise import presets as P
from chargewise.functions.requests import check_bodies
from chargewise.operators.model import trees_of
from chargewise.plans import jobs
from chargewise.plans.records import z38_cohort
from chargewise.sources.tables import CHARGE_REQUESTS, read_table

# Plain SQL statements of what request checking returns, for any engine with JSON
# and regular-expression functions (DuckDB among them), over the tables as views.
_COHORT_WIDTH_SQL = """(SELECT 1 + count(DISTINCT I10_DX1) + count(DISTINCT I10_PR1) + count(DISTINCT HOSP_DIVISION)
  FROM discharge_records WHERE I10_DX1 IS NOT NULL AND I10_PR1 IS NOT NULL AND I10_DX2 IS NULL AND I10_PR2 IS NULL
  AND contains(I10_DX1, 'Z38') AND """ + " AND ".join(
    f"regexp_full_match(coalesce({c}, ''), '[0-9]+')" for c in P.VALIDATED_NUMERICS
) + ")"

_CHECKED_REQUESTS_SQL = rf"""
WITH j AS (
  SELECT request_id, received_at, body,
         body IS NOT NULL AND json_valid(body) AS ok_json,
         CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
              AND json_type(json_extract(body, '$.data')) = 'VARCHAR' THEN json_extract_string(body, '$.data') END AS data
  FROM charge_requests),
p AS (
  SELECT *, list_transform(string_split(data, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS parts FROM j),
v AS (
  SELECT *, list_transform(parts, lambda x: TRY_CAST(x AS DOUBLE)) AS nums,
         list_bool_and(list_transform(parts, lambda x: regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))) AS well
  FROM p),
e AS (
  SELECT request_id, received_at, nums,
         CASE WHEN NOT ok_json THEN 'invalid_json'
              WHEN data IS NULL THEN 'no_data'
              WHEN NOT (well AND list_bool_and(list_transform(nums, lambda x: x IS NOT NULL AND isfinite(x)))) THEN 'bad_value'
              WHEN len(nums) <> {_COHORT_WIDTH_SQL} THEN 'wrong_width' END AS error
  FROM v)
"""

PARSE_REQUESTS_SQL = _CHECKED_REQUESTS_SQL + "SELECT request_id, CASE WHEN error IS NULL THEN nums END AS values, error FROM e"

REQUEST_ERROR_COUNTS_SQL = (
    _CHECKED_REQUESTS_SQL
    + "SELECT CAST(received_at AS DATE) AS day, coalesce(error, 'ok') AS outcome, count(*) AS requests FROM e GROUP BY ALL"
)


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CHARGE_REQUESTS)


def feature_width(cohort: DataFrame) -> int:
    """1 + the distinct values of each categorical feature: the model's vector width."""
    aggs = [F.count_distinct(c).alias(c) for c in P.CATEGORICAL_FEATURES]
    row = cohort.agg(*aggs).first()
    return len(P.NUMERIC_FEATURES) + sum(int(row[c]) for c in P.CATEGORICAL_FEATURES)


def checked_requests(reqs: DataFrame, width: int) -> DataFrame:
    """request_id, received_at, values (the numbers if good) and error (the reason if not)."""
    return check_bodies(reqs.select("request_id", "received_at", "body"), width)


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request body as a checked numeric feature row, or the reason it cannot be scored."""
    width = feature_width(z38_cohort(spark, data_dir))
    return checked_requests(requests(spark, data_dir), width).select("request_id", "values", "error")


def request_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per UTC day and outcome ('ok' or the reason)."""
    width = feature_width(z38_cohort(spark, data_dir))
    checked = checked_requests(requests(spark, data_dir), width)
    # Arrival times are stored without a time zone and mean UTC.
    day = F.to_date(F.col("received_at").cast("timestamp_ntz"))
    return (
        checked.groupBy(day.alias("day"), F.coalesce("error", F.lit("ok")).alias("outcome"))
        .agg(F.count("*").alias("requests"))
    )


def score_checked(checked: DataFrame, model: PipelineModel | str) -> DataFrame:
    """Score checked requests with a fitted or saved model: request_id, prediction, error.

    One pass: a request that cannot be scored carries a zero vector through the trees
    and gets a NULL prediction, so the table is read and checked once.
    """
    trees = trees_of(jobs.load_model(model) if isinstance(model, str) else model)
    placeholder = F.array_repeat(F.lit(0.0), trees.numFeatures)
    vectors = checked.withColumn(
        "features", array_to_vector(F.when(F.col("error").isNull(), F.col("values")).otherwise(placeholder))
    )
    scored = trees.transform(vectors)
    return scored.select(
        "request_id", F.when(F.col("error").isNull(), F.col("prediction")).alias("prediction"), "error"
    )


def score_requests(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score every request with the saved charge model; malformed requests get a NULL
    prediction and a reason."""
    from chargewise.plans.modeling import saved_model

    model = jobs.load_model(model_path or saved_model(spark, data_dir))
    width = trees_of(model).numFeatures
    return score_checked(checked_requests(requests(spark, data_dir), width), model)
