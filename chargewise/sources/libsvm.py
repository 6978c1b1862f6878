"""LibSVM text export of labelled feature vectors (1-based indices, zeros omitted)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_libsvm(df: DataFrame, path: str, label: str = "label", features: str = "features", mode: str = "overwrite") -> None:
    """Write ``label`` and ``features`` only; the format holds nothing else."""
    df.select(df[label].cast("double").alias("label"), df[features].alias("features")).write.format("libsvm").mode(
        mode
    ).save(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """Read LibSVM text back as (label, features) with the known vector width."""
    return spark.read.format("libsvm").option("numFeatures", str(num_features)).load(path)
