"""Analyses of the parsed record table (``discharge_records``).

Each function reads the table from ``data_dir`` and returns a DataFrame; nothing
is collected. The cohort is the single-code stays whose first diagnosis contains
Z38 and whose 14 numeric columns are valid (see :mod:`chargewise.operators.cohort`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargewise import presets as P
from chargewise.functions.codes import category, single_code
from chargewise.functions.numeric import all_valid
from chargewise.operators import cohort as C
from chargewise.operators import profiling as prof
from chargewise.session import fresh_path
from chargewise.sources.tables import DISCHARGE_RECORDS, read_table


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DISCHARGE_RECORDS)


def z38_cohort(spark: SparkSession, data_dir: str, diagnosis: str = P.DEFAULT_DIAGNOSIS) -> DataFrame:
    """The clean cohort with every record column; the 14 numerics as doubles."""
    return C.prepare_cohort(records(spark, data_dir), diagnosis)


def single_code_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays with one first diagnosis and one first procedure and no second of either."""
    return C.single_code_stays(records(spark, data_dir)).select(P.KEY, P.TARGET, P.FIRST_DIAGNOSIS, P.FIRST_PROCEDURE)


def diagnosis_filter(spark: SparkSession, data_dir: str, diagnosis: str = P.DEFAULT_DIAGNOSIS) -> DataFrame:
    """Stays whose first diagnosis contains ``diagnosis`` (case-sensitive)."""
    return C.diagnosis_stays(records(spark, data_dir), diagnosis).select(P.KEY, P.TARGET, P.FIRST_DIAGNOSIS)


def numeric_coerce(spark: SparkSession, data_dir: str, lower_limit: int = 0) -> DataFrame:
    """The 14 numerics of every record as doubles, -1 for missing or invalid text."""
    df = C.coerce_numerics(records(spark, data_dir), P.VALIDATED_NUMERICS, lower_limit)
    return df.select(P.KEY, *P.NUMERICS_IN_RECORD_ORDER)


def drop_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose 14 numerics are all valid, typed as doubles."""
    df = C.drop_invalid(C.coerce_numerics(records(spark, data_dir)))
    return df.select(P.KEY, *P.NUMERICS_IN_RECORD_ORDER)


def threshold_outliers(spark: SparkSession, data_dir: str, threshold: float = 30) -> DataFrame:
    """Cohort stays longer than ``threshold`` days; listed only, they stay in training data."""
    return C.threshold_outliers(
        z38_cohort(spark, data_dir), "LOS", threshold, ["I10_DX1", "I10_PR1", "HOSP_DIVISION", "LOS"]
    )


def cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records left after each cohort step, all counted in one pass."""
    return C.stage_counts(records(spark, data_dir))


def rejected_rows(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Z38 single-code stays dropped for invalid numbers, written to a quarantine table
    and read back: key, first failing column and its raw text."""
    path = quarantine_path or fresh_path(spark, "quarantine-rejected-rows")
    C.rejected_stays(records(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def invalid_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and invalid counts of each of the 14 numeric columns over all records."""
    return C.invalid_value_counts(records(spark, data_dir))


def cohort_funnel_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per three-character diagnosis category: single-code stays, and those with valid numerics."""
    df = records(spark, data_dir).filter(single_code())
    return df.groupBy(category().alias("category")).agg(
        F.count("*").alias("single_code"), F.count_if(all_valid(P.VALIDATED_NUMERICS)).alias("valid")
    )


def cohort_charges_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid Z38 single-code stays and their total charge per diagnosis code, most stays first."""
    return (
        z38_cohort(spark, data_dir)
        .groupBy(P.FIRST_DIAGNOSIS)
        .agg(F.count("*").alias("stays"), F.sum(P.TARGET).alias("total_charge"))
        .orderBy(F.col("stays").desc(), F.col(P.FIRST_DIAGNOSIS).asc())
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the columns training needs: key, label, length of stay and the three categories."""
    return records(spark, data_dir).select(P.KEY, P.TARGET, "LOS", *P.CATEGORICAL_FEATURES)


def prepare_cohort(spark: SparkSession, data_dir: str, diagnosis: str = P.DEFAULT_DIAGNOSIS) -> DataFrame:
    """The clean, typed Z38 cohort: key, diagnosis, procedure and the 14 numerics as doubles."""
    from chargewise.sources.fixed_width import read_layout

    layout = read_layout(spark, data_dir)
    df = C.prepare_cohort(records(spark, data_dir), diagnosis, required=layout.names)
    return df.select(P.KEY, P.FIRST_DIAGNOSIS, P.FIRST_PROCEDURE, *P.NUMERICS_IN_RECORD_ORDER)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort stays per value of each categorical feature."""
    return prof.value_counts(z38_cohort(spark, data_dir), P.CATEGORICAL_FEATURES)


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent values per categorical feature: 81 procedures, 20 of the others."""
    counts = prof.value_counts(z38_cohort(spark, data_dir), P.CATEGORICAL_FEATURES)
    return prof.top_values(counts, {"I10_PR1": 81, "*": 20})


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct values per categorical feature, NULL counting as a value."""
    return prof.distinct_counts(z38_cohort(spark, data_dir), P.CATEGORICAL_FEATURES)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of the charge and length of stay."""
    return prof.numeric_summary(z38_cohort(spark, data_dir), [P.TARGET, "LOS"], [P.LABEL, "LOS"])


def numeric_summary_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same summary for all 14 validated numerics."""
    return prof.numeric_summary(z38_cohort(spark, data_dir), P.VALIDATED_NUMERICS)


def label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of the charge with each validated numeric, itself included."""
    return prof.correlations_with(z38_cohort(spark, data_dir), P.TARGET, P.VALIDATED_NUMERICS)


def charge_summary_by_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charge statistics per hospital census division."""
    return prof.group_summary(
        z38_cohort(spark, data_dir),
        "HOSP_DIVISION",
        stays=F.count("*"),
        mean_charge=F.avg(P.TARGET),
        stddev_charge=F.stddev_samp(P.TARGET),
        min_charge=F.min(P.TARGET),
        max_charge=F.max(P.TARGET),
    )


def los_summary_by_procedure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first procedure: stays, mean and longest stay, mean charge."""
    return prof.group_summary(
        z38_cohort(spark, data_dir),
        P.FIRST_PROCEDURE,
        stays=F.count("*"),
        mean_los=F.avg("LOS"),
        max_los=F.max("LOS"),
        mean_charge=F.avg(P.TARGET),
    )


def cohort_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per discharge quarter: stays, mean length of stay and mean charge."""
    return prof.group_summary(
        z38_cohort(spark, data_dir), "DQTR", stays=F.count("*"), mean_los=F.avg("LOS"), mean_charge=F.avg(P.TARGET)
    )


def los_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays and mean charge for each length of stay."""
    return prof.group_summary(z38_cohort(spark, data_dir), "LOS", stays=F.count("*"), mean_charge=F.avg(P.TARGET))


# Length-of-stay bands, as (first day, label): 0-2, 3-7, 8-30 and over 30 days.
STAY_LENGTH_BANDS = ((0, "0-2"), (3, "3-7"), (8, "8-30"), (31, "31+"))


def charge_by_stay_length_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort charges per length-of-stay band (0-2, 3-7, 8-30, over 30 days): stays, mean,
    sample standard deviation, minimum and maximum charge, to see how charges grow with
    the stay and where long stays sit."""
    los = F.col("LOS")
    band, first_day = F.lit(None).cast("string"), F.lit(None).cast("int")
    for start, label in STAY_LENGTH_BANDS:
        band = F.when(los >= start, F.lit(label)).otherwise(band)
        first_day = F.when(los >= start, F.lit(start)).otherwise(first_day)
    df = z38_cohort(spark, data_dir).withColumns({"band": band, "first_day": first_day})
    return prof.group_summary(
        df,
        ["band", "first_day"],
        stays=F.count("*"),
        mean_charge=F.avg(P.TARGET),
        stddev_charge=F.stddev_samp(P.TARGET),
        min_charge=F.min(P.TARGET),
        max_charge=F.max(P.TARGET),
    )


def procedure_mix_by_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each first procedure among a hospital's cohort stays beside its share over
    all hospitals, to spot hospitals whose coding differs before pooling them in one model.

    Counts are aggregated per (hospital, procedure) first; the per-hospital and
    per-procedure totals are windows over those few aggregated rows, and the grand total
    is a single number, so no step gathers stays of a large hospital into one task.
    """
    counts = (
        z38_cohort(spark, data_dir)
        .groupBy(P.HOSPITAL, P.FIRST_PROCEDURE)
        .agg(F.count("*").alias("stays"))
    )
    total = counts.agg(F.sum("stays")).first()[0] or 0
    by_hospital = Window.partitionBy(P.HOSPITAL)
    by_procedure = Window.partitionBy(P.FIRST_PROCEDURE)
    return counts.select(
        P.HOSPITAL,
        P.FIRST_PROCEDURE,
        "stays",
        (F.col("stays") / F.sum("stays").over(by_hospital)).alias("hospital_share"),
        (F.sum("stays").over(by_procedure) / F.lit(float(total))).alias("overall_share"),
    )


def hospital_charge_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hospital, valid single-code stays of any diagnosis and their charges.

    Hospitals are skewed (one may hold a large share of stays); the aggregate is
    partial per task before the shuffle, so a hot hospital costs one row per task.
    """
    df = C.valid_stays(records(spark, data_dir).filter(single_code()))
    return prof.group_summary(
        df,
        P.HOSPITAL,
        stays=F.count("*"),
        mean_charge=F.avg(P.TARGET),
        max_charge=F.max(P.TARGET),
        mean_los=F.avg("LOS"),
    )


def single_code_top_diagnoses(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most common first diagnoses among single-code stays, to choose a cohort.

    ``orderBy(...).limit(k)`` plans as a per-task top-k followed by a merge of those
    k-row lists, so only the final k rows are ranked in one place.
    """
    counts = records(spark, data_dir).filter(single_code()).groupBy(P.FIRST_DIAGNOSIS).agg(F.count("*").alias("count"))
    order = [F.col("count").desc(), F.col(P.FIRST_DIAGNOSIS).asc_nulls_last()]
    top = counts.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), P.FIRST_DIAGNOSIS, "count")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, RMSE, R-squared and MAE of predicting each cohort stay's charge by the mean
    charge of its first procedure (a baseline for the boosted model)."""
    from chargewise.operators.model import regression_metrics as metrics

    cohort = z38_cohort(spark, data_dir)
    means = cohort.groupBy(P.FIRST_PROCEDURE).agg(F.avg(P.TARGET).alias("prediction"))
    scored = cohort.select(P.FIRST_PROCEDURE, F.col(P.TARGET).alias(P.LABEL)).join(means, P.FIRST_PROCEDURE)
    return metrics(scored).select("n", "mse", "rmse", "r2", "mae")
