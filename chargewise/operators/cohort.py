"""Cohort selection: single-code stays of one diagnosis with valid numbers.

Every step is a filter or a projection, so the whole cohort is one narrow stage:
NULL tests reach the Parquet scan as pushed filters, and the digit checks and
conversions run in generated code right after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewise import presets as P
from chargewise.functions.codes import contains_code, single_code
from chargewise.functions.numeric import all_digits, all_valid, first_invalid, first_invalid_value, to_number


def require_columns(df: DataFrame, names: Sequence[str]) -> None:
    """Fail clearly when a table lacks expected columns (matched by name)."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        shown = ", ".join(missing[:10]) + (" ..." if len(missing) > 10 else "")
        raise ValueError(f"input lacks {len(missing)} expected column(s): {shown}")


def in_record_order(df: DataFrame, names: Sequence[str]) -> list[str]:
    """The given column names in the order they appear in ``df``."""
    wanted = set(names)
    return [c for c in df.columns if c in wanted]


def single_code_stays(df: DataFrame) -> DataFrame:
    """Stays with a first diagnosis and first procedure and no second of either."""
    return df.filter(single_code())


def diagnosis_stays(df: DataFrame, diagnosis: str = P.DEFAULT_DIAGNOSIS, column: str = P.FIRST_DIAGNOSIS) -> DataFrame:
    """Stays whose first diagnosis contains ``diagnosis`` (case-sensitive substring)."""
    return df.filter(contains_code(diagnosis, column))


def coerce_numerics(df: DataFrame, numerics: Sequence[str] = P.VALIDATED_NUMERICS, lower_limit: int = 0) -> DataFrame:
    """Replace each listed text column by its digits-only value as a double, -1 otherwise."""
    return df.withColumns({c: to_number(c, lower_limit) for c in numerics})


def drop_invalid(df: DataFrame, numerics: Sequence[str] = P.VALIDATED_NUMERICS) -> DataFrame:
    """Keep rows whose converted numerics are all at least 0 (one filter, not one per column)."""
    cond = F.lit(True)
    for c in numerics:
        cond = cond & (F.col(c) >= 0)
    return df.filter(cond)


def valid_stays(df: DataFrame, numerics: Sequence[str] = P.VALIDATED_NUMERICS) -> DataFrame:
    """Keep rows whose listed text columns are all digits only, converted to doubles.

    Same rows and values as ``drop_invalid(coerce_numerics(df))`` with a lower limit
    of 0, tested once on the text instead of after conversion.
    """
    return df.filter(all_valid(numerics)).withColumns({c: F.col(c).try_cast("double") for c in numerics})


def prepare_cohort(
    records: DataFrame,
    diagnosis: str = P.DEFAULT_DIAGNOSIS,
    numerics: Sequence[str] = P.VALIDATED_NUMERICS,
    required: Sequence[str] | None = None,
) -> DataFrame:
    """The clean, typed cohort: single-code stays of ``diagnosis`` with every listed
    numeric valid. All input columns are kept; the numerics become doubles.

    ``required`` lists the columns the input must have (for example the record layout).
    """
    if required is not None:
        require_columns(records, required)
    require_columns(records, [P.FIRST_DIAGNOSIS, P.SECOND_DIAGNOSIS, P.FIRST_PROCEDURE, P.SECOND_PROCEDURE, *numerics])
    return valid_stays(records.filter(single_code() & contains_code(diagnosis)), numerics)


def cohort_flags(df: DataFrame, diagnosis: str = P.DEFAULT_DIAGNOSIS, numerics: Sequence[str] = P.VALIDATED_NUMERICS) -> DataFrame:
    """Add boolean columns for the three cohort steps, each implying the one before."""
    sc = single_code()
    dx = sc & contains_code(diagnosis)
    return df.withColumns({"is_single_code": sc, "is_diagnosis": dx, "is_valid": dx & all_valid(numerics)})


def stage_counts(df: DataFrame, diagnosis: str = P.DEFAULT_DIAGNOSIS, numerics: Sequence[str] = P.VALIDATED_NUMERICS) -> DataFrame:
    """Rows left after each cohort step, counted in one pass: single_code, diagnosis, valid."""
    flagged = cohort_flags(df, diagnosis, numerics)
    return flagged.agg(
        F.count_if("is_single_code").alias("single_code"),
        F.count_if("is_diagnosis").alias("diagnosis"),
        F.count_if("is_valid").alias("valid"),
    )


def rejected_stays(df: DataFrame, diagnosis: str = P.DEFAULT_DIAGNOSIS, numerics: Sequence[str] = P.VALIDATED_NUMERICS) -> DataFrame:
    """Single-code stays of ``diagnosis`` dropped for invalid numbers: the key, the first
    failing column (in ``numerics`` order) and its raw text."""
    return (
        df.filter(single_code() & contains_code(diagnosis) & ~all_valid(numerics))
        .select(
            F.col(P.KEY),
            first_invalid(numerics).alias("column"),
            first_invalid_value(numerics).alias("raw_value"),
        )
    )


def invalid_value_counts(df: DataFrame, numerics: Sequence[str] = P.VALIDATED_NUMERICS) -> DataFrame:
    """Per numeric column: all rows, NULL values, invalid non-NULL text and valid values.

    One aggregate over the table computes every count; the result is then turned
    into one row per column.
    """
    aggs = [F.count("*").alias("rows")]
    for i, c in enumerate(numerics):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
        aggs.append(F.count_if(F.col(c).isNotNull() & ~all_digits(c)).alias(f"i{i}"))
    wide = df.agg(*aggs)
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("nulls"), F.col(f"i{i}").alias("invalid"))
            for i, c in enumerate(numerics)
        ]
    )
    return wide.select("rows", F.inline(cells)).select(
        "column",
        "rows",
        "nulls",
        "invalid",
        (F.col("rows") - F.col("nulls") - F.col("invalid")).alias("valid"),
    )


def threshold_outliers(cohort: DataFrame, column: str, threshold: float, columns: Sequence[str]) -> DataFrame:
    """Rows whose ``column`` exceeds ``threshold`` (strictly), with the listed columns.

    The rows are only listed; they are not removed from the cohort.
    """
    return cohort.filter(F.col(column) > threshold).select(*columns)
