"""Analyses that set stays beside something else: the survey's population, stays with other
diagnoses, the records a model was trained on. Each has its SQL statement beside it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargewise import presets as P
from chargewise.functions.codes import category
from chargewise.functions.numeric import all_digits
from chargewise.operators.cohort import prepare_cohort
from chargewise.operators.profiling import value_counts
from chargewise.plans.cohort_sql import COHORT
from chargewise.plans.lines import lines
from chargewise.plans.lines_sql import PRESENT, field_sql
from chargewise.plans.records import records, z38_cohort
from chargewise.sources.deliveries import present_lines
from chargewise.sources.fixed_width import field_text, read_layout

#: Diagnosis slots beside the first.
OTHER_DIAGNOSES = tuple(f"I10_DX{i}" for i in range(2, 31))

NATIONAL_ESTIMATES_SQL = r"""
WITH stays AS (
    SELECT substr(I10_DX1, 1, 3) AS category, NIS_STRATUM AS stratum, HOSP_NIS AS hospital, CAST(DISCWT AS DOUBLE) AS w,
           CASE WHEN regexp_full_match(coalesce(TOTCHG, ''), '[0-9]+') THEN CAST(TOTCHG AS DOUBLE) END AS charge
    FROM discharge_records
    WHERE regexp_full_match(coalesce(DISCWT, ''), '[0-9]+(\.[0-9]+)?') AND NIS_STRATUM IS NOT NULL AND HOSP_NIS IS NOT NULL
), hospitals AS (SELECT DISTINCT stratum, hospital FROM stays),
categories AS (SELECT DISTINCT category, coalesce(category, '(none)') AS name FROM stays),
weights AS (SELECT coalesce(category, '(none)') AS name, stratum, hospital, sum(w) AS z FROM stays GROUP BY ALL),
spread AS (
    SELECT c.name, h.stratum, count(*) AS n, var_pop(coalesce(z, 0)) * count(*) AS squares
    FROM categories c CROSS JOIN hospitals h LEFT JOIN weights w
      ON w.name = c.name AND w.stratum = h.stratum AND w.hospital = h.hospital
    GROUP BY ALL
), errors AS (SELECT name, sqrt(sum(CASE WHEN n > 1 THEN n / (n - 1) * squares ELSE 0 END)) AS standard_error FROM spread GROUP BY name)
SELECT category, count(*) AS stays, sum(w) AS national_stays, any_value(standard_error) AS standard_error,
       sum(w * charge) / nullif(sum(w) FILTER (WHERE charge IS NOT NULL), 0) AS mean_charge
FROM stays JOIN errors ON name = coalesce(category, '(none)')
GROUP BY category
"""


def national_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """National stays with their standard error, and the weighted mean charge, per diagnosis
    category, from the discharge weights of a sample stratified by hospital.

    The error comes from how a category's weight differs between the hospitals of a stratum.
    Hospitals without the category count as zeros; they enter through their number, so no
    row is made for them."""
    charge = F.when(all_digits(P.TARGET), F.col(P.TARGET).try_cast("double"))
    weight = F.when(F.col("DISCWT").rlike(r"\A[0-9]+(\.[0-9]+)?\z"), F.col("DISCWT").try_cast("double"))
    stays = records(spark, data_dir).select(
        category().alias("category"), "NIS_STRATUM", P.HOSPITAL, weight.alias("w"), charge.alias("charge")
    ).where(F.col("w").isNotNull() & F.col("NIS_STRATUM").isNotNull() & F.col(P.HOSPITAL).isNotNull())
    by_hospital = stays.groupBy("category", "NIS_STRATUM", P.HOSPITAL).agg(
        F.count("*").alias("stays"),
        F.sum("w").alias("z"),
        F.sum(F.col("w") * F.col("charge")).alias("charges"),
        F.sum(F.when(F.col("charge").isNotNull(), F.col("w"))).alias("charged"),
    )
    strata = stays.groupBy("NIS_STRATUM").agg(F.count_distinct(P.HOSPITAL).alias("n"))
    by_stratum = by_hospital.groupBy("category", "NIS_STRATUM").agg(
        F.sum("stays").alias("stays"),
        F.sum("z").alias("z"),
        F.count("*").alias("k"),
        F.var_pop("z").alias("var"),
        F.sum("charges").alias("charges"),
        F.sum("charged").alias("charged"),
    )
    # Squared distances to the mean over n hospitals, n - k of which have weight 0.
    squares = F.col("k") * F.col("var") + F.col("z") * F.col("z") * (F.col("n") - F.col("k")) / (F.col("n") * F.col("k"))
    error = F.when(F.col("n") > 1, F.col("n") / (F.col("n") - 1) * squares).otherwise(0.0)
    return (
        by_stratum.join(strata, "NIS_STRATUM")
        .groupBy("category")
        .agg(
            F.sum("stays").alias("stays"),
            F.sum("z").alias("national_stays"),
            F.sqrt(F.sum(error)).alias("standard_error"),
            F.try_divide(F.sum("charges"), F.sum("charged")).alias("mean_charge"),
        )
    )


COMORBIDITY_CHARGES_SQL = f"""
WITH stays AS (
    SELECT row_number() OVER () AS stay, substr(I10_DX1, 1, 3) AS category, CAST(TOTCHG AS DOUBLE) AS charge,
           [{', '.join(f'substr({c}, 1, 3)' for c in OTHER_DIAGNOSES)}] AS others
    FROM discharge_records WHERE I10_DX1 IS NOT NULL AND regexp_full_match(coalesce(TOTCHG, ''), '[0-9]+')
), pairs AS (
    SELECT DISTINCT stay, category, charge, accompanying FROM (SELECT *, unnest(others) AS accompanying FROM stays)
    WHERE accompanying <> category
), totals AS (SELECT category, count(*) AS n, sum(charge) AS charges FROM stays GROUP BY category)
SELECT category, accompanying, count(*) AS stays, avg(charge) AS mean_charge,
       (any_value(charges) - sum(charge)) / nullif(any_value(n) - count(*), 0) AS mean_charge_without
FROM pairs JOIN totals USING (category) GROUP BY category, accompanying
"""


def comorbidity_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean charge of a diagnosis category's stays with and without each accompanying category.

    Stays without an accompanying one are the rest of the category's total, so they are
    counted once and not per pair."""
    stays = records(spark, data_dir).where(F.col(P.FIRST_DIAGNOSIS).isNotNull() & all_digits(P.TARGET)).select(
        category().alias("category"),
        F.col(P.TARGET).try_cast("double").alias("charge"),
        F.array_distinct(F.array_compact(F.array(*[category(c) for c in OTHER_DIAGNOSES]))).alias("others"),
    )
    totals = stays.groupBy("category").agg(F.count("*").alias("n"), F.sum("charge").alias("charges"))
    pairs = (
        stays.select("category", "charge", F.explode("others").alias("accompanying"))
        .where("accompanying <> category")
        .groupBy("category", "accompanying")
        .agg(F.count("*").alias("stays"), F.sum("charge").alias("with"))
    )
    return pairs.join(totals, "category").select(
        "category",
        "accompanying",
        "stays",
        (F.col("with") / F.col("stays")).alias("mean_charge"),
        F.try_divide(F.col("charges") - F.col("with"), F.col("n") - F.col("stays")).alias("mean_charge_without"),
    )


MODEL_INPUTS = (*P.NUMERIC_FEATURES, *P.CATEGORICAL_FEATURES)
_LINE_FIELDS = tuple(dict.fromkeys(
    (P.KEY, P.FIRST_DIAGNOSIS, P.SECOND_DIAGNOSIS, P.FIRST_PROCEDURE, P.SECOND_PROCEDURE, *P.CATEGORICAL_FEATURES, *P.VALIDATED_NUMERICS)
))
_DELIVERED = COHORT.replace(
    "FROM discharge_records", f"FROM (SELECT {', '.join(f'{field_sql(c)} AS {c}' for c in _LINE_FIELDS)} FROM {PRESENT})"
)

COHORT_DRIFT_SQL = "WITH delivered AS {d}, trained AS {t} ".format(d=_DELIVERED, t=COHORT) + " UNION ALL ".join(
    f"""
SELECT '{c}' AS feature, count(*) FILTER (WHERE b IS NULL AND a > 0) AS new_values,
       CASE WHEN sum(a) > 0 AND sum(b) > 0 THEN coalesce(sum(a) FILTER (WHERE b IS NULL), 0) / sum(a) END AS new_share,
       CASE WHEN sum(a) > 0 AND sum(b) > 0 THEN
         sum(abs(coalesce(a, 0) / (SELECT count(*) FROM delivered) - coalesce(b, 0) / (SELECT count(*) FROM trained))) / 2 END AS distance
FROM (SELECT {c} AS v, count(*) AS a FROM delivered GROUP BY v) x
FULL JOIN (SELECT {c} AS v, count(*) AS b FROM trained GROUP BY v) y ON x.v IS NOT DISTINCT FROM y.v
"""
    for c in MODEL_INPUTS
)


def cohort_drift(spark: SparkSession, data_dir: str, diagnosis: str = P.DEFAULT_DIAGNOSIS) -> DataFrame:
    """How far the delivered cohort stays differ from the recorded ones, per model input: values
    never seen in the records, their share, and half the sum of differences in share.

    Stays are counted per value first; what is compared are the values' counts alone."""
    layout = read_layout(spark, data_dir)
    arrived = present_lines(lines(spark, data_dir), {c: field_text(layout.field(c)) for c in _LINE_FIELDS})
    delivered = value_counts(prepare_cohort(arrived, diagnosis), MODEL_INPUTS)
    trained = value_counts(z38_cohort(spark, data_dir, diagnosis), MODEL_INPUTS)
    none = F.lit(0).cast("long")
    both = (
        delivered.select("column", "value", F.col("count").alias("a"), none.alias("b"))
        .union(trained.select("column", "value", none, "count"))
        .groupBy("column", "value")
        .agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    )
    feature = Window.partitionBy("column")
    shares = both.select("column", "a", "b", F.sum("a").over(feature).alias("n_a"), F.sum("b").over(feature).alias("n_b"))
    unseen = F.col("b") == 0
    found = shares.groupBy(F.col("column").alias("feature")).agg(
        F.count_if(unseen).alias("new_values"),
        F.sum(F.when(unseen, F.col("a")).otherwise(0)).alias("new"),
        F.sum(F.abs(F.try_divide("a", "n_a") - F.try_divide("b", "n_b"))).alias("apart"),
        F.max("n_a").alias("n_a"),
        F.max("n_b").alias("n_b"),
    )
    features = spark.range(1).select(F.explode(F.array(*map(F.lit, MODEL_INPUTS))).alias("feature"))
    return features.join(found, "feature", "left").select(
        "feature",
        F.coalesce("new_values", none).alias("new_values"),
        F.when(F.col("n_b") > 0, F.try_divide("new", "n_a")).alias("new_share"),
        (F.col("apart") / 2).alias("distance"),
    )


NATIONAL_MEDIAN_CHARGES_SQL = r"""
WITH stays AS (
    SELECT coalesce(substr(I10_DX1, 1, 3), '(none)') AS name, substr(I10_DX1, 1, 3) AS category, NIS_STRATUM AS stratum,
           HOSP_NIS AS hospital, CAST(DISCWT AS DECIMAL(18, 8)) AS w, CAST(TOTCHG AS DOUBLE) AS charge
    FROM discharge_records
    WHERE regexp_full_match(coalesce(DISCWT, ''), '[0-9]+(\.[0-9]+)?') AND CAST(DISCWT AS DOUBLE) > 0
      AND regexp_full_match(coalesce(TOTCHG, ''), '[0-9]+') AND NIS_STRATUM IS NOT NULL AND HOSP_NIS IS NOT NULL
), curve AS (
    SELECT name, charge, sum(sum(w)) OVER (PARTITION BY name ORDER BY charge) AS upto, sum(sum(w)) OVER (PARTITION BY name) AS total
    FROM stays GROUP BY name, charge
), middle AS (SELECT name, min(charge) AS median_charge, any_value(total) AS total FROM curve WHERE upto * 2 >= total GROUP BY name),
hospitals AS (SELECT DISTINCT stratum, hospital FROM stays),
leaning AS (
    SELECT name, stratum, hospital, sum(CAST(w AS DOUBLE) / CAST(total AS DOUBLE) * CASE WHEN charge <= median_charge THEN 0.5 ELSE -0.5 END) AS z
    FROM stays JOIN middle USING (name) GROUP BY ALL
), spread AS (
    SELECT m.name, h.stratum, count(*) AS n, var_pop(coalesce(z, 0)) * count(*) AS squares
    FROM middle m CROSS JOIN hospitals h LEFT JOIN leaning l ON l.name = m.name AND l.stratum = h.stratum AND l.hospital = h.hospital
    GROUP BY ALL
), errors AS (SELECT name, sqrt(sum(CASE WHEN n > 1 THEN n / (n - 1) * squares ELSE 0 END)) AS s FROM spread GROUP BY name),
bounds AS (
    SELECT name, min(charge) FILTER (WHERE CAST(upto AS DOUBLE) >= greatest(0.5 - 1.96 * s, 0) * CAST(total AS DOUBLE)) AS low,
           min(charge) FILTER (WHERE CAST(upto AS DOUBLE) >= least(0.5 + 1.96 * s, 1) * CAST(total AS DOUBLE)) AS high
    FROM curve JOIN errors USING (name) GROUP BY name
)
SELECT any_value(category) AS category, count(*) AS stays, any_value(median_charge) AS median_charge,
       any_value(low) AS low, any_value(high) AS high
FROM stays JOIN middle USING (name) JOIN bounds USING (name) GROUP BY name
"""


def national_median_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The national median charge per diagnosis category with a 95% confidence interval.

    The interval is where the weighted share of stays up to a charge may be half, given how much
    that share differs between the hospitals of a stratum; hospitals without the category count.
    Weights are added up exactly, per distinct charge of a category first, so a frequent category
    is no longer than its different charges."""
    weight = F.when(F.col("DISCWT").rlike(r"\A[0-9]+(\.[0-9]+)?\z"), F.col("DISCWT").try_cast("decimal(18,8)"))
    stays = records(spark, data_dir).where(all_digits(P.TARGET)).select(
        F.struct(category().alias("name")).alias("category"),  # never NULL, so that joins keep stays without a diagnosis
        "NIS_STRATUM", P.HOSPITAL, weight.alias("w"), F.col(P.TARGET).try_cast("double").alias("charge"),
    ).where((F.col("w") > 0) & F.col("NIS_STRATUM").isNotNull() & F.col(P.HOSPITAL).isNotNull())
    group = Window.partitionBy("category")
    curve = stays.groupBy("category", "charge").agg(F.count("*").alias("stays"), F.sum("w").alias("w")).select(
        "category", "charge", "stays",
        F.sum("w").over(group.orderBy("charge")).cast("decimal(32,8)").alias("upto"),
        F.sum("w").over(group).cast("decimal(32,8)").alias("total"),
    )
    middle = curve.groupBy("category").agg(
        F.sum("stays").alias("stays"),
        F.min(F.when(F.col("upto") + F.col("upto") >= F.col("total"), F.col("charge"))).alias("median_charge"),
        F.first("total").alias("total"),
    )
    side = F.when(F.col("charge") <= F.col("median_charge"), 0.5).otherwise(-0.5)
    leaning = stays.join(middle.drop("stays"), "category").groupBy("category", "NIS_STRATUM", P.HOSPITAL).agg(
        F.sum(F.col("w").cast("double") / F.col("total").cast("double") * side).alias("z")
    )
    strata = stays.groupBy("NIS_STRATUM").agg(F.count_distinct(P.HOSPITAL).alias("n"))
    by_stratum = leaning.groupBy("category", "NIS_STRATUM").agg(F.sum("z").alias("z"), F.sum(F.col("z") * F.col("z")).alias("zz"))
    squares = F.col("zz") - F.col("z") * F.col("z") / F.col("n")
    error = F.when(F.col("n") > 1, F.col("n") / (F.col("n") - 1) * squares).otherwise(0.0)
    spread = by_stratum.join(strata, "NIS_STRATUM").groupBy("category").agg((1.96 * F.sqrt(F.greatest(F.sum(error), F.lit(0.0)))).alias("s"))
    reached = lambda share: F.min(F.when(F.col("upto").cast("double") >= share * F.col("total").cast("double"), F.col("charge")))
    bounds = curve.join(spread, "category").groupBy("category").agg(
        reached(F.greatest(0.5 - F.col("s"), F.lit(0.0))).alias("low"), reached(F.least(0.5 + F.col("s"), F.lit(1.0))).alias("high")
    )
    return middle.join(bounds, "category").select(F.col("category.name").alias("category"), "stays", "median_charge", "low", "high")
