"""Predictions that can be relied on: ranges with a promised hit rate, reasons for each
prediction, and a new model that must beat the present one before it is used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise import presets as P
from chargewise.operators import features as FT
from chargewise.operators.cohort import prepare_cohort
from chargewise.operators.explain import explain_predictions
from chargewise.operators.model import fit_charge_model, regression_metrics, training_columns
from chargewise.plans import jobs
from chargewise.plans.lines import lines
from chargewise.plans.modeling import labelled_cohort, model_root, saved_model
from chargewise.session import fresh_path
from chargewise.sources.deliveries import present_lines
from chargewise.sources.fixed_width import field_text, read_layout

#: Inputs of the charge model, in the order of its feature vector.
MODEL_INPUTS = (*P.NUMERIC_FEATURES, *P.CATEGORICAL_FEATURES)
#: Quantile sketches are off by at most one in so many ranks.
ACCURACY = 100_000


def calibrated_ranges(scored: DataFrame, calibration: DataFrame, coverage: float = 0.9) -> DataFrame:
    """``scored`` with ``low`` and ``high`` around ``prediction``, such that the true value lies
    between them with a chance of ``coverage``.

    ``calibration`` holds ``label`` and ``prediction`` of stays that the model was not fitted on.
    How many times the prediction their charges were tells how far off others may be; with few of
    them, the ranges end at the furthest seen. Without any, they are the prediction alone."""
    times = F.col(P.LABEL) / F.greatest("prediction", F.lit(1.0))
    n = calibration.count()
    tail = (1 - coverage) / 2 * (n + 1) / n if n else 0.0
    low, high = calibration.agg(F.percentile_approx(times, [min(tail, 0.5), max(1 - tail, 0.5)], ACCURACY)).first()[0] or (1.0, 1.0)
    around = F.greatest("prediction", F.lit(1.0))
    return scored.withColumns({"low": F.least("prediction", around * low), "high": F.greatest("prediction", around * high)})


def charge_ranges(spark: SparkSession, data_dir: str, coverage: float = 0.9) -> DataFrame:
    """A range for the charge of each held-out stay that holds it nine times in ten.

    Stays are split by key: 30% are tested, and of the others 30% only calibrate the ranges."""
    cohort = labelled_cohort(spark, data_dir)
    cohort = cohort.select(P.KEY, *training_columns(), FT.split_side(cohort).alias("side"), FT.split_side(cohort, P.SPLIT_SEED + 1).alias("use"))
    known = cohort.where(F.col("side") == FT.TRAIN)
    model = fit_charge_model(known.where(F.col("use") == FT.TRAIN))
    ranges = calibrated_ranges(
        model.transform(cohort.where(F.col("side") == FT.TEST)), model.transform(known.where(F.col("use") == FT.TEST)), coverage
    )
    return ranges.select(P.KEY, P.LABEL, "low", "prediction", "high")


def explain_charges(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """How much length of stay, diagnosis, procedure and hospital division raise or lower the
    charge that the saved model predicts for each cohort stay, against the mean prediction."""
    model = jobs.load_model(model_path or saved_model(spark, data_dir))
    stays = labelled_cohort(spark, data_dir).select(P.KEY, *MODEL_INPUTS)
    parts = ("los_part", "diagnosis_part", "procedure_part", "division_part")
    return explain_predictions(stays, model, MODEL_INPUTS).select(
        P.KEY, "prediction", "base", *[F.col("parts")[i].alias(name) for i, name in enumerate(parts)]
    )


def delivered_cohort(spark: SparkSession, data_dir: str, diagnosis: str = P.DEFAULT_DIAGNOSIS) -> DataFrame:
    """The cohort among the present delivered lines, with the model's inputs and the charge as ``label``."""
    layout = read_layout(spark, data_dir)
    codes = (P.FIRST_DIAGNOSIS, P.SECOND_DIAGNOSIS, P.FIRST_PROCEDURE, P.SECOND_PROCEDURE)
    names = dict.fromkeys((P.KEY, *codes, *MODEL_INPUTS, *P.VALIDATED_NUMERICS))
    arrived = present_lines(lines(spark, data_dir), {n: field_text(layout.field(n)) for n in names})
    return prepare_cohort(arrived, diagnosis).withColumnRenamed(P.TARGET, P.LABEL)


def promote_better_model(
    spark: SparkSession, data_dir: str, diagnosis: str = P.DEFAULT_DIAGNOSIS, service_root: str | None = None
) -> DataFrame:
    """Train a candidate on the recorded and 70% of the delivered stays, compare it with the saved
    model on the other 30%, and save the better one, encoders included, as the model in service.

    Delivered stays are split by key. The saved model itself stays as it is, and it stays in
    service on a tie or if there is no delivered stay to test on."""
    columns = [P.KEY, *training_columns()]
    known = labelled_cohort(spark, data_dir, diagnosis).select(*columns)
    delivered = delivered_cohort(spark, data_dir, diagnosis).select(*columns)
    path = fresh_path(spark, "delivered-cohort")  # the lines are cut once, not for every use below
    delivered.withColumn("side", FT.split_side(delivered)).write.parquet(path)
    delivered = spark.read.parquet(path)
    training = known.union(delivered.where(F.col("side") == FT.TRAIN).select(*columns))
    models = {"current": jobs.load_model(saved_model(spark, data_dir, diagnosis)), "candidate": fit_charge_model(training)}
    trained = {"current": known.count(), "candidate": training.count()}
    test = delivered.where(F.col("side") == FT.TEST)
    errors = {name: regression_metrics(model.transform(test)).first() for name, model in models.items()}
    better = errors["current"]["n"] > 0 and errors["candidate"]["rmse"] < errors["current"]["rmse"]
    chosen = "candidate" if better else "current"
    path = jobs.model_path(service_root or f"{model_root(spark, data_dir)}/in-service", diagnosis)
    models[chosen].write().overwrite().save(path)
    return spark.createDataFrame(
        [(name, trained[name], e["n"], e["rmse"], e["mae"], name == chosen) for name, e in errors.items()],
        "model string, n_train long, n_test long, rmse double, mae double, chosen boolean",
    )
