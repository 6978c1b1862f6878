"""Approximate profiles with stated error bounds, built on mergeable sketches.

Each task keeps a fixed-size sketch per group (quantile summary, HyperLogLog++,
frequent-items), and sketches are merged after the shuffle, so memory per group
stays bounded however many rows or distinct values a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise import presets as P
from chargewise.functions.codes import category, single_code
from chargewise.plans.records import records, z38_cohort

# Quantile accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count estimates.
DISTINCT_RSD = 0.01
# Items tracked by the frequent-items sketch; count error is about 3.5 / this share of rows.
TOP_ITEMS_TRACKED = 10_000


def approx_charge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th-percentile charge per Z38 diagnosis code, each a charge from the group,
    with exact stay counts."""
    q = F.percentile_approx(P.TARGET, [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        z38_cohort(spark, data_dir)
        .groupBy(P.FIRST_DIAGNOSIS)
        .agg(F.count("*").alias("stays"), q.alias("q"))
        .select(P.FIRST_DIAGNOSIS, "stays", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def approx_distinct_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct first procedures per three-character diagnosis category of
    single-code stays, with exact stay counts."""
    df = records(spark, data_dir).filter(single_code())
    return df.groupBy(category().alias("category")).agg(
        F.count("*").alias("stays"), F.approx_count_distinct(P.FIRST_PROCEDURE, DISTINCT_RSD).alias("procedures")
    )


def frequent_values(df: DataFrame, column: str, k: int, min_share: float, tracked: int = TOP_ITEMS_TRACKED) -> DataFrame:
    """Up to ``k`` non-NULL values of ``column`` whose estimated count reaches ``min_share``
    of the non-NULL rows, with their estimated counts (largest first).

    One aggregate computes the row count and a frequent-items sketch together.
    """
    sketch = F.expr(f"approx_top_k(`{column}`, {int(k)}, {int(tracked)})")
    agg = df.filter(F.col(column).isNotNull()).agg(F.count("*").alias("n"), sketch.alias("top"))
    items = agg.select("n", F.inline("top"))
    return (
        items.filter(F.col("count") >= F.col("n") * F.lit(min_share))
        .select(F.col("item").alias(column), F.col("count").cast("bigint").alias("count"))
    )


def approx_top_procedures(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The most frequent first procedures over all records with approximate counts.

    Values are listed when their estimated count is at least 1.9% of the rows with a
    procedure: with count errors under 0.1%, every value above 2% is listed and none
    below 1.8% is.
    """
    return frequent_values(records(spark, data_dir), P.FIRST_PROCEDURE, k, 0.019)
