"""The charge model: boosted regression trees on encoded stay features.

The model is a :class:`~pyspark.ml.PipelineModel` holding the encoders and the
trees, so a saved model scores raw cohort columns directly. Training runs on the
executors (MLlib trees are distributed); the pruned training frame is persisted
while the estimator makes its passes and released afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewise import presets as P
from chargewise.operators.features import feature_stages
from chargewise.session import shared_root

# Tree settings of the charge model: 15 rounds of squared-error boosting.
MAX_DEPTH = 6
STEP_SIZE = 0.3


def charge_regressor(
    rounds: int = P.BOOSTING_ROUNDS, seed: int = P.SPLIT_SEED, max_depth: int = MAX_DEPTH, step_size: float = STEP_SIZE
) -> GBTRegressor:
    return GBTRegressor(
        featuresCol="features",
        labelCol=P.LABEL,
        predictionCol="prediction",
        maxIter=rounds,
        lossType="squared",
        maxDepth=max_depth,
        stepSize=step_size,
        seed=seed,
    )


def charge_pipeline(
    numeric: Sequence[str] = P.NUMERIC_FEATURES,
    categorical: Sequence[str] = P.CATEGORICAL_FEATURES,
    rounds: int = P.BOOSTING_ROUNDS,
    handle_invalid: str = "keep",
    **trees: float,
) -> Pipeline:
    """Encoders plus regressor. With ``keep``, values unseen in training set no slot.
    ``trees`` are settings of :func:`charge_regressor`."""
    return Pipeline(stages=[*feature_stages(numeric, categorical, handle_invalid), charge_regressor(rounds, **trees)])


def training_columns(
    numeric: Sequence[str] = P.NUMERIC_FEATURES, categorical: Sequence[str] = P.CATEGORICAL_FEATURES
) -> list[str]:
    return [P.LABEL, *numeric, *categorical]


def fit_charge_model(
    train: DataFrame,
    numeric: Sequence[str] = P.NUMERIC_FEATURES,
    categorical: Sequence[str] = P.CATEGORICAL_FEATURES,
    rounds: int = P.BOOSTING_ROUNDS,
    handle_invalid: str = "keep",
    **trees: float,
) -> PipelineModel:
    """Fit encoders and trees on rows holding ``label`` and the feature columns.
    ``trees`` are settings of :func:`charge_regressor`, such as ``max_depth``.

    Raises ``ValueError`` on an empty training set rather than fitting nothing.
    """
    # Boosting cuts its lineage every few rounds into the shared checkpoint folder.
    shared_root(train.sparkSession)
    pruned = train.select(*training_columns(numeric, categorical)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if not pruned.count():
            raise ValueError("the training cohort is empty; check the diagnosis and the input path")
        # Boosting makes hundreds of passes, and a cohort is a small part of each piece of a large
        # table: with one partition for each core, few tasks have to start for a pass.
        cores = train.sparkSession.sparkContext.defaultParallelism
        return charge_pipeline(numeric, categorical, rounds, handle_invalid, **trees).fit(pruned.coalesce(cores))
    finally:
        pruned.unpersist()


def trees_of(model: PipelineModel) -> GBTRegressionModel:
    return model.stages[-1]


def regression_metrics(
    scored: DataFrame, label: str = P.LABEL, prediction: str = "prediction", by: str | Sequence[str] | None = None
) -> DataFrame:
    """n, MSE, RMSE, R-squared and MAE of ``prediction`` against ``label`` (per group if ``by``).

    R-squared is 1 - MSE / population variance of the label, NULL when that variance is 0.
    """
    e = F.col(label) - F.col(prediction)
    keys = [] if by is None else ([by] if isinstance(by, str) else list(by))
    agg = (scored.groupBy(*keys) if keys else scored).agg(
        F.count("*").alias("n"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.var_pop(label).alias("label_var"),
    )
    return agg.select(
        *keys,
        "n",
        "mse",
        F.sqrt("mse").alias("rmse"),
        F.when(F.col("label_var") > 0, 1 - F.col("mse") / F.col("label_var")).alias("r2"),
        "mae",
    )


def error_by_round(model: PipelineModel, rows: DataFrame) -> list[float]:
    """Root mean squared error after each boosting round over ``rows`` (with ``label``).

    The per-round losses come from one distributed pass of the tree ensemble.
    """
    encoded = PipelineModel(stages=model.stages[:-1]).transform(rows)
    losses = trees_of(model).evaluateEachIteration(encoded, "squared")
    return [math.sqrt(x) if x is not None else float("nan") for x in losses]
