"""Cohort profiles: frequencies, summaries and correlations.

Several columns are profiled in one pass: each row is turned into one
``(column, value)`` cell per profiled column and a single aggregate counts them,
with map-side partial aggregation, instead of one scan per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    return df.select(F.inline(cells))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per (column, value); NULL is its own value and values compare exactly."""
    return _cells(df, columns).groupBy("column", "value").agg(F.count("*").alias("count"))


def top_values(counts: DataFrame, k: int | Mapping[str, int] = 20) -> DataFrame:
    """First k values of each column by count descending, then value ascending with NULL last.

    ``counts`` is the output of :func:`value_counts`; ``k`` may differ per column.
    Spark pushes the per-column limit below the shuffle, so each task sends only
    its own top rows.
    """
    w = Window.partitionBy("column").orderBy(F.col("count").desc(), F.col("value").asc_nulls_last())
    largest = max(k.values()) if isinstance(k, Mapping) else k
    # A literal bound lets Spark keep only the first rows of each column in every task
    # before the shuffle; the per-column limits are applied afterwards.
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= largest)
    if isinstance(k, Mapping):
        limit: Column = F.lit(k.get("*", 20))
        for name, n in k.items():
            if name != "*":
                limit = F.when(F.col("column") == name, F.lit(n)).otherwise(limit)
        ranked = ranked.filter(F.col("rank") <= limit)
    return ranked.select("column", F.col("rank").cast("int"), "value", "count")


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact distinct values per column, a NULL counting as one value when present."""
    return (
        _cells(df, columns)
        .distinct()
        .groupBy("column")
        .agg(F.count("*").alias("distinct_values"))
    )


def numeric_summary(df: DataFrame, columns: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of each column.

    One aggregate computes every statistic of every column; the result is one row per
    column (named by ``names`` when given). An empty input gives n 0 and NULL statistics,
    and a single row gives a NULL standard deviation.
    """
    names = list(names or columns)
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"sd{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    wide = df.agg(*aggs)
    cells = F.array(
        *[
            F.struct(
                F.lit(name).alias("column"),
                F.col(f"n{i}").alias("n"),
                F.col(f"mean{i}").alias("mean"),
                F.col(f"sd{i}").alias("stddev"),
                F.col(f"min{i}").alias("min"),
                F.col(f"max{i}").alias("max"),
            )
            for i, name in enumerate(names)
        ]
    )
    return wide.select(F.inline(cells))


def correlations_with(df: DataFrame, target: str, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of ``target`` with each column, one row per column in order,
    over the rows that have all of them.

    Correlation is cov(y, x) / sqrt(cov(y, y) * cov(x, x)), so a column with itself gives
    exactly 1.0, and a constant column (or fewer than two rows) gives NULL rather than a
    division error.
    """
    y = F.col(target).cast("double")
    aggs = [F.covar_pop(y, y).alias("yy")]
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.covar_pop(y, x).alias(f"xy{i}"), F.covar_pop(x, x).alias(f"xx{i}")]
    cells = []
    for i, c in enumerate(columns):
        scale = F.sqrt(F.col("yy") * F.col(f"xx{i}"))
        cells.append(F.struct(F.lit(c).alias("column"), F.when(scale > 0, F.col(f"xy{i}") / scale).alias("correlation")))
    return df.dropna(subset=[target, *columns]).agg(*aggs).select(F.inline(F.array(*cells)))


def group_summary(df: DataFrame, by: str | Sequence[str], **stats: Column) -> DataFrame:
    """``groupBy(by).agg(...)`` with named statistics; NULL keys form their own group."""
    keys = [by] if isinstance(by, str) else list(by)
    return df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in stats.items()])
