"""Feature encoding and the reproducible train/test split.

Categorical features are indexed by frequency (the most frequent value is 0,
ties broken by value) and one-hot encoded; the length of stay and the indicator
blocks are assembled into one vector. Two encodings are offered:

* ``handle_invalid="error"``: fitted and applied on the same rows; n values give
  n slots and an unseen or NULL value is an error.
* ``handle_invalid="keep"``: for scoring new rows; n values seen in fitting give
  n slots and an unseen or NULL value sets none (its index n is the dropped slot).

Fitting an indexer brings one (value, count) list per column to the driver; code
vocabularies are small (thousands of codes), whatever the number of stays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from chargewise import presets as P

TRAIN, TEST = "train", "test"

# Split resolution: the hash is reduced to one of this many buckets.
_BUCKETS = 1_000_000


def index_col(c: str) -> str:
    return f"{c}_IND"


def vector_col(c: str) -> str:
    return f"{c}_ENC"


def indexer(categorical: Sequence[str] = P.CATEGORICAL_FEATURES, handle_invalid: str = "error") -> StringIndexer:
    return StringIndexer(
        inputCols=list(categorical),
        outputCols=[index_col(c) for c in categorical],
        stringOrderType="frequencyDesc",
        handleInvalid=handle_invalid,
    )


def encoder(categorical: Sequence[str] = P.CATEGORICAL_FEATURES, handle_invalid: str = "error") -> OneHotEncoder:
    # With "keep" the indexer adds one extra index for unseen values; dropping the
    # last slot turns that index into an all-zero block, so n values give n slots.
    return OneHotEncoder(
        inputCols=[index_col(c) for c in categorical],
        outputCols=[vector_col(c) for c in categorical],
        dropLast=handle_invalid == "keep",
        handleInvalid="error",
    )


def assembler(
    numeric: Sequence[str] = P.NUMERIC_FEATURES, categorical: Sequence[str] = P.CATEGORICAL_FEATURES
) -> VectorAssembler:
    return VectorAssembler(
        inputCols=[*numeric, *[vector_col(c) for c in categorical]], outputCol="features", handleInvalid="error"
    )


def feature_stages(
    numeric: Sequence[str] = P.NUMERIC_FEATURES,
    categorical: Sequence[str] = P.CATEGORICAL_FEATURES,
    handle_invalid: str = "error",
) -> list:
    return [
        indexer(categorical, handle_invalid),
        encoder(categorical, handle_invalid),
        assembler(numeric, categorical),
    ]


def feature_pipeline(
    numeric: Sequence[str] = P.NUMERIC_FEATURES,
    categorical: Sequence[str] = P.CATEGORICAL_FEATURES,
    handle_invalid: str = "error",
) -> Pipeline:
    """Index, encode and assemble: ``features`` = numerics, then one block per category."""
    return Pipeline(stages=feature_stages(numeric, categorical, handle_invalid))


def fit_features(
    df: DataFrame,
    numeric: Sequence[str] = P.NUMERIC_FEATURES,
    categorical: Sequence[str] = P.CATEGORICAL_FEATURES,
    handle_invalid: str = "error",
) -> PipelineModel:
    return feature_pipeline(numeric, categorical, handle_invalid).fit(df)


def split_bucket(df: DataFrame, buckets: int, seed: int = P.SPLIT_SEED, key: str = P.KEY) -> Column:
    """A number from 0 to ``buckets - 1`` for each row, from a seeded hash.

    The hash is of the stay key, so a stay and its corrections fall together and the split
    does not depend on partitioning or row order. A row without a key is hashed on all its
    values: identical rows fall together, other rows spread evenly.
    """
    keyed = F.xxhash64(F.lit(seed), F.col(key))
    unkeyed = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    return F.pmod(F.when(F.col(key).isNotNull(), keyed).otherwise(unkeyed), F.lit(buckets))


def split_side(df: DataFrame, seed: int = P.SPLIT_SEED, train_fraction: float = P.TRAIN_FRACTION, key: str = P.KEY) -> Column:
    """``'train'`` or ``'test'`` for each row, see :func:`split_bucket`."""
    in_training = split_bucket(df, _BUCKETS, seed, key) < F.lit(int(round(train_fraction * _BUCKETS)))
    return F.when(in_training, F.lit(TRAIN)).otherwise(F.lit(TEST))


def with_side(df: DataFrame, seed: int = P.SPLIT_SEED, train_fraction: float = P.TRAIN_FRACTION, key: str = P.KEY) -> DataFrame:
    return df.withColumn("side", split_side(df, seed, train_fraction, key))


def first_rows(df: DataFrame, n: int, order: Sequence[str] | None = None) -> DataFrame:
    """``n`` rows of ``df``: the first ``n`` by ``order`` when given (repeatable), else any ``n``.

    Ordered, this plans as a per-task top-n and a merge of those short lists.
    """
    return df.orderBy(*order).limit(n) if order else df.limit(n)


def encoding_dictionary(spark: SparkSession, model: StringIndexerModel, categorical: Sequence[str] = P.CATEGORICAL_FEATURES) -> DataFrame:
    """Every non-NULL value of each categorical column with its learned index and its
    indicator vector (length n, no slot dropped), from the value lists of a fitted indexer."""
    rows = [
        (c, value, float(i), Vectors.sparse(len(values), [i], [1.0]))
        for c, values in zip(categorical, model.labelsArray)
        for i, value in enumerate(values)
    ]
    kinds = {"column": StringType(), "value": StringType(), "index": DoubleType(), "vector": VectorUDT()}
    return spark.createDataFrame(rows, StructType([StructField(name, kind) for name, kind in kinds.items()]))
