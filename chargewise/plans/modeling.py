"""Feature encoding, training, scoring and evaluation of the charge model on the Z38 cohort.

Every analysis here fits on the executors with MLlib; only fitted parameters (code
lists, trees) live on the driver. Splits are keyed hashes, so a rerun gives the
same sides whatever the partitioning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import reduce
from itertools import product
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from chargewise import presets as P
from chargewise.functions.codes import category, contains_code, single_code
from chargewise.functions.numeric import all_digits, all_valid
from chargewise.operators import features as FT
from chargewise.operators.model import error_by_round, fit_charge_model, regression_metrics, training_columns
from chargewise.plans import jobs
from chargewise.plans.records import records, z38_cohort
from chargewise.session import fresh_path, path_exists, work_path
from chargewise.sources.libsvm import read_libsvm, write_libsvm


def labelled_cohort(spark: SparkSession, data_dir: str, diagnosis: str = P.DEFAULT_DIAGNOSIS) -> DataFrame:
    """The cohort with the charge renamed ``label``."""
    return z38_cohort(spark, data_dir, diagnosis).withColumnRenamed(P.TARGET, P.LABEL)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """About 70% of cohort rows on the training side, 30% on the test side, seed 11."""
    cohort = z38_cohort(spark, data_dir)
    return cohort.select(P.KEY, FT.split_side(cohort).alias("side"))


def _fitted(cohort: DataFrame, handle_invalid: str = "error") -> PipelineModel:
    return FT.fit_features(cohort, handle_invalid=handle_invalid)


def string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency index of each categorical feature (0 = most frequent, ties by value)."""
    cohort = z38_cohort(spark, data_dir)
    model = FT.indexer().fit(cohort)
    return model.transform(cohort).select(P.KEY, *[FT.index_col(c) for c in P.CATEGORICAL_FEATURES])


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator vector of each categorical feature, one slot per distinct cohort value."""
    cohort = z38_cohort(spark, data_dir)
    out = _fitted(cohort).transform(cohort)
    return out.select(P.KEY, *[FT.vector_col(c) for c in P.CATEGORICAL_FEATURES])


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vector per stay: length of stay, then diagnosis, procedure and division blocks."""
    cohort = labelled_cohort(spark, data_dir)
    return _fitted(cohort).transform(cohort).select(P.KEY, P.LABEL, "features")


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded cohort rows reduced to exactly ``label`` and ``features`` for export."""
    cohort = labelled_cohort(spark, data_dir)
    encoded = _fitted(cohort).transform(cohort)
    return SQLTransformer(statement="SELECT label, features FROM __THIS__").transform(encoded)


def encoding_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every categorical value with its learned index and indicator vector."""
    return FT.encoding_dictionary(spark, FT.indexer().fit(z38_cohort(spark, data_dir)))


def fit_feature_encoders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoders fitted on the training side only and applied to every cohort row;
    a value unseen in training, or NULL, sets no slot."""
    cohort = FT.with_side(labelled_cohort(spark, data_dir))
    model = _fitted(cohort.filter(F.col("side") == FT.TRAIN), handle_invalid="keep")
    return model.transform(cohort).select(P.KEY, "side", P.LABEL, "features")


def boosted_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """15 rounds of squared-error boosted trees fitted on the whole cohort; its predictions."""
    cohort = labelled_cohort(spark, data_dir)
    model = fit_charge_model(cohort)
    return model.transform(cohort).select(P.KEY, P.LABEL, "prediction")


def model_root(spark: SparkSession, data_dir: str) -> str:
    """Where the models trained on a data folder are kept, the same for every process."""
    name = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return work_path(spark, "models", name)


def saved_model(spark: SparkSession, data_dir: str, diagnosis: str = P.DEFAULT_DIAGNOSIS) -> str:
    """Path of the model that :func:`build_model_job` saved for these tables; only if there
    is none is one trained."""
    root = model_root(spark, data_dir)
    path = jobs.model_path(root, diagnosis)
    return path if path_exists(spark, f"{path}/metadata") else jobs.build_model(spark, records(spark, data_dir), diagnosis, root)


def build_model_job(spark: SparkSession, data_dir: str, diagnosis: str = P.DEFAULT_DIAGNOSIS) -> DataFrame:
    """Train on the whole cohort, save the fitted model under the diagnosis in place of an
    earlier one, reload it, and return its predictions for the cohort."""
    path = jobs.build_model(spark, records(spark, data_dir), diagnosis, model_root(spark, data_dir))
    cohort = labelled_cohort(spark, data_dir, diagnosis)
    return jobs.load_model(path).transform(cohort).select(P.KEY, P.LABEL, "prediction")


def scorable_stays(df: DataFrame, diagnosis: str = P.DEFAULT_DIAGNOSIS) -> DataFrame:
    """Single-code stays of the diagnosis that carry the model's inputs, whatever their
    charge holds: digits-only length of stay and a hospital division."""
    return df.filter(
        single_code() & contains_code(diagnosis) & all_digits("LOS") & F.col("HOSP_DIVISION").isNotNull()
    ).withColumn("LOS", F.col("LOS").try_cast("double"))


def batch_score(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Predicted charge from the saved model for Z38 single-code stays, including stays
    whose recorded charge is missing or invalid; unseen codes still get a prediction."""
    model = jobs.load_model(model_path or saved_model(spark, data_dir))
    stays = scorable_stays(records(spark, data_dir))
    return model.transform(stays).select(P.KEY, "LOS", "prediction")


def hospital_charge_index(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Charges of each hospital's cohort stays beside what the saved model expects for them;
    an index above 1 marks a hospital dearer than its mix of stays explains."""
    model = jobs.load_model(model_path or saved_model(spark, data_dir))
    scored = model.transform(labelled_cohort(spark, data_dir))
    return (
        scored.groupBy(P.HOSPITAL)
        .agg(
            F.count("*").alias("stays"),
            F.sum(P.LABEL).alias("observed_charge"),
            F.sum("prediction").alias("expected_charge"),
        )
        .withColumn("charge_index", F.try_divide("observed_charge", "expected_charge"))
    )


def _holdout(spark: SparkSession, data_dir: str) -> tuple[DataFrame, PipelineModel]:
    cohort = FT.with_side(labelled_cohort(spark, data_dir))
    model = fit_charge_model(cohort.filter(F.col("side") == FT.TRAIN))
    return cohort, model


def evaluate_holdout_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the 70% side, score the 30% side: sizes and hold-out MSE, RMSE, R-squared, MAE."""
    cohort, model = _holdout(spark, data_dir)
    n_train = cohort.filter(F.col("side") == FT.TRAIN).count()
    test = model.transform(cohort.filter(F.col("side") == FT.TEST))
    return regression_metrics(test).select(
        F.lit(n_train).cast("long").alias("n_train"), F.col("n").alias("n_test"), "mse", "rmse", "r2", "mae"
    )


def metrics_by_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out error of the charge model per hospital census division."""
    cohort, model = _holdout(spark, data_dir)
    test = model.transform(cohort.filter(F.col("side") == FT.TEST))
    return regression_metrics(test, by="HOSP_DIVISION").select("HOSP_DIVISION", "n", "mse", "rmse", "mae", "r2")


def holdout_error_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test RMSE of the model made of its first k trees, k = 1..15."""
    cohort, model = _holdout(spark, data_dir)
    train = error_by_round(model, cohort.filter(F.col("side") == FT.TRAIN))
    test = error_by_round(model, cohort.filter(F.col("side") == FT.TEST))
    rows = [(k + 1, train[k], test[k]) for k in range(len(train))]
    return spark.createDataFrame(rows, "round int, train_rmse double, test_rmse double")


def tune_charge_model(
    spark: SparkSession,
    data_dir: str,
    models: str | None = None,
    depths: Sequence[int] = (3, 6),
    rates: Sequence[float] = (0.1, 0.3),
    folds: int = 3,
    at_once: int = 4,
) -> DataFrame:
    """Cross-validated error of the charge model for every tree depth and learning rate. The
    setting with the lowest RMSE is fitted again on the whole cohort and saved below
    ``models``, in place of an earlier one and apart from the model that scoring jobs load.

    Every stay is predicted by a model, encoders included, that has not seen its fold; the
    errors are over all stays, not averages of folds. The cohort is written once to the
    shared folder, and ``at_once`` of the fits, each a distributed job, run side by side.
    """
    cohort = labelled_cohort(spark, data_dir)
    path = fresh_path(spark, "tuning-cohort")
    cohort.select(*training_columns(), FT.split_bucket(cohort, folds).cast("int").alias("fold")).write.parquet(path)
    stays = spark.read.parquet(path)

    def predicted(setting: tuple[int, int, float]) -> DataFrame:
        fold, depth, rate = setting
        model = fit_charge_model(stays.filter(F.col("fold") != fold), max_depth=depth, step_size=rate)
        return model.transform(stays.filter(F.col("fold") == fold)).select(
            F.lit(depth).alias("max_depth"), F.lit(rate).alias("learning_rate"), P.LABEL, "prediction"
        )

    with ThreadPool(at_once) as pool:
        scored = pool.map(inheritable_thread_target(spark)(predicted), list(product(range(folds), depths, rates)))
    errors = regression_metrics(reduce(DataFrame.union, scored), by=["max_depth", "learning_rate"]).collect()
    best = min(errors, key=lambda r: (r["rmse"], r["max_depth"], r["learning_rate"]))
    model = fit_charge_model(stays, max_depth=best["max_depth"], step_size=best["learning_rate"])
    model.write().overwrite().save(jobs.model_path(models or f"{model_root(spark, data_dir)}/tuned", P.DEFAULT_DIAGNOSIS))
    return spark.createDataFrame(
        [(r["max_depth"], r["learning_rate"], r["rmse"], r["mae"], r is best) for r in errors],
        "max_depth int, learning_rate double, rmse double, mae double, best boolean",
    )


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted model with its encoders, load it back, and score the cohort with both.

    The reloaded model scores the rows already scored by the fitted one, so the two
    predictions sit on the same row without a join.
    """
    cohort = labelled_cohort(spark, data_dir)
    model = fit_charge_model(cohort)
    path = fresh_path(spark, "model-roundtrip")
    model.write().save(path)
    reloaded = PipelineModel.load(path)
    before = model.transform(cohort).select(*cohort.columns, F.col("prediction").alias("before"))
    return reloaded.transform(before).select(P.KEY, "before", F.col("prediction").alias("after"))


def export_training_libsvm(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Every encoded cohort example written as LibSVM text (replacing earlier output) and read back."""
    cohort = labelled_cohort(spark, data_dir)
    model = _fitted(cohort)
    width = model.transform(cohort.limit(0)).schema["features"].metadata["ml_attr"]["num_attrs"]
    out = path or fresh_path(spark, "libsvm-training")
    write_libsvm(model.transform(cohort), out)
    return read_libsvm(spark, out, width)


def export_test_libsvm(spark: SparkSession, data_dir: str, path: str | None = None, n: int = 100) -> DataFrame:
    """``n`` held-out examples, encoded with training-side encoders, written as LibSVM
    text (replacing earlier output) and read back. The rows are the first ``n`` test
    stays by key, so the export is repeatable."""
    cohort = FT.with_side(labelled_cohort(spark, data_dir))
    model = _fitted(cohort.filter(F.col("side") == FT.TRAIN), handle_invalid="keep")
    width = model.transform(cohort.limit(0)).schema["features"].metadata["ml_attr"]["num_attrs"]
    test = FT.first_rows(cohort.filter(F.col("side") == FT.TEST), n, [P.KEY, P.LABEL])
    out = path or fresh_path(spark, "libsvm-test")
    write_libsvm(model.transform(test), out)
    return read_libsvm(spark, out, width)


def models_per_category(
    spark: SparkSession, data_dir: str, min_rows: int = 200, models: str | None = None, at_once: int | None = None
) -> DataFrame:
    """One charge model per three-character diagnosis category with at least ``min_rows``
    clean single-code stays: split 70/30, train, save, and report test RMSE and R-squared.

    The clean single-code stays are written once to a table in the shared folder,
    partitioned by category, so each category's fit reads only its own partition
    instead of rescanning the records; rows are dealt by category first, so a category has
    few files. Categories are few (ICD-10 has under 2,000); each fit is a distributed job
    over that category's rows, and ``at_once`` of them, by default one for each core, run
    side by side, the largest first.
    """
    from chargewise.operators.cohort import valid_stays

    base = records(spark, data_dir).filter(single_code() & all_valid(P.VALIDATED_NUMERICS))
    typed = FT.with_side(valid_stays(base).withColumnRenamed(P.TARGET, P.LABEL)).select(
        P.KEY, P.LABEL, *P.NUMERIC_FEATURES, *P.CATEGORICAL_FEATURES, "side", category().alias("category")
    )
    stays_path = fresh_path(spark, "stays-by-category")
    typed.hint("rebalance", "category").write.partitionBy("category").parquet(stays_path)
    # The schema is given so category folders are read back as text ("001" stays "001").
    stays = spark.read.schema(typed.schema).parquet(stays_path)
    sizes = stays.groupBy("category").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("side") == FT.TRAIN).alias("n_train"),
        F.count_if(F.col("side") == FT.TEST).alias("n_test"),
    )
    chosen = sizes.filter((F.col("n") >= min_rows) & (F.col("n_train") > 0)).orderBy(F.desc("n"), "category").collect()
    root = models or f"{model_root(spark, data_dir)}/by-category"

    def train(row: Row) -> tuple:
        rows = stays.filter(F.col("category") == row["category"])
        model = fit_charge_model(rows.filter(F.col("side") == FT.TRAIN))
        model.write().overwrite().save(f"{root}/{row['category']}")
        m = regression_metrics(model.transform(rows.filter(F.col("side") == FT.TEST))).collect()
        rmse, r2 = (m[0]["rmse"], m[0]["r2"]) if m else (None, None)
        return row["category"], row["n_train"], row["n_test"], rmse, r2

    # A fit mostly waits for its next small stage to start, so fewer fits than cores leave cores idle.
    with ThreadPool(at_once or spark.sparkContext.defaultParallelism) as pool:
        results = sorted(pool.map(inheritable_thread_target(spark)(train), chosen, chunksize=1))
    trained = spark.createDataFrame(results, "category string, n_train bigint, n_test bigint, rmse double, r2 double")
    trained.write.mode("overwrite").parquet(f"{root}/trained")
    return trained


def score_by_category_models(spark: SparkSession, data_dir: str, models: str | None = None, at_once: int = 4) -> DataFrame:
    """Predicted charge of every single-code stay from the saved model of its diagnosis
    category; NULL where the category has none.

    ``models`` is a folder that :func:`models_per_category` wrote; only without any is it
    run first. Stays are dealt by category once, so each model reads its own stays alone."""
    root = models or f"{model_root(spark, data_dir)}/by-category"
    if not path_exists(spark, f"{root}/trained"):
        models_per_category(spark, data_dir, models=root)
    names = [r["category"] for r in spark.read.parquet(f"{root}/trained").select("category").collect()]
    stays = scorable_stays(records(spark, data_dir), "").select(
        P.KEY, *P.NUMERIC_FEATURES, *P.CATEGORICAL_FEATURES, category().alias("category")
    )
    has_model = F.col("category").isin(names)
    rest = stays.where(~has_model).select(P.KEY, "category", F.lit(None).cast("double").alias("prediction"))
    if not names:
        return rest
    staged, out = fresh_path(spark, "scorable-by-category"), fresh_path(spark, "scored-by-category")
    stays.where(has_model).hint("rebalance", "category").write.partitionBy("category").parquet(staged)
    dealt = spark.read.schema(stays.schema).parquet(staged)

    def score(numbered: tuple[int, str]) -> None:
        number, name = numbered
        scored = jobs.load_model(f"{root}/{name}").transform(dealt.where(F.col("category") == name))
        scored.select(P.KEY, "category", "prediction").write.parquet(f"{out}/model={number}")

    with ThreadPool(at_once) as pool:
        pool.map(inheritable_thread_target(spark)(score), list(enumerate(names)))
    return spark.read.parquet(out).select(P.KEY, "category", "prediction").union(rest)


def model_error_by_arrival_month(spark: SparkSession, data_dir: str, diagnosis: str = P.DEFAULT_DIAGNOSIS) -> DataFrame:
    """Error of the saved charge model on the cohort stays of delivered lines, per month of
    their file's first arrival: stays, RMSE, MAE and the median relative error. The model
    is trained on the record table, so these stays are new to it; a month whose error
    grows says retraining on arrival would pay off.

    Lines are cut to the fields the cohort and the model need before copies are removed;
    the median comes from a fixed-size quantile sketch per month.
    """
    from chargewise.operators.cohort import prepare_cohort
    from chargewise.plans.lines import lines
    from chargewise.sources.deliveries import first_arrival_lines
    from chargewise.sources.fixed_width import field_text, read_layout

    layout = read_layout(spark, data_dir)
    needed = (
        P.KEY, P.FIRST_DIAGNOSIS, P.SECOND_DIAGNOSIS, P.FIRST_PROCEDURE, P.SECOND_PROCEDURE,
        "HOSP_DIVISION", *P.VALIDATED_NUMERICS,
    )
    fields = {n: field_text(layout.field(n)) for n in dict.fromkeys(needed)}
    arrived = first_arrival_lines(lines(spark, data_dir), fields)
    cohort = prepare_cohort(arrived, diagnosis).withColumnRenamed(P.TARGET, P.LABEL)
    scored = jobs.load_model(saved_model(spark, data_dir, diagnosis)).transform(cohort)
    e = F.col(P.LABEL) - F.col("prediction")
    relative = F.when(F.col(P.LABEL) > 0, F.abs(e) / F.col(P.LABEL))
    return (
        scored.groupBy(F.date_trunc("month", "arrived_at").cast("date").alias("arrival_month"))
        .agg(
            F.count("*").alias("stays"),
            F.sqrt(F.avg(e * e)).alias("rmse"),
            F.avg(F.abs(e)).alias("mae"),
            F.percentile_approx(relative, 0.5, 10_000).alias("median_relative_error"),
        )
    )
