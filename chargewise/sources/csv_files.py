"""Headed CSV tables of string fields.

Values are written exactly: leading and trailing white space (a tab, say) is kept,
NULL is written as an empty unquoted field and read back as NULL. Reading binds
columns by the header names, not by position, and fails on a header that does
not match the expected schema instead of silently misreading columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write part files with a header; ``overwrite`` replaces the folder's earlier output."""
    df.write.mode(mode).options(header="true", **_KEEP_SPACES).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV as the given string schema, checking the header against it."""
    return (
        spark.read.schema(schema)
        .options(header="true", enforceSchema="false", mode="FAILFAST", lineSep="\n", **_KEEP_SPACES)
        .csv(path)
    )
