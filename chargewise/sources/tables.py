"""Named Parquet tables in a data folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DISCHARGE_LINES = "discharge_lines"
DISCHARGE_RECORDS = "discharge_records"
LAYOUT_FIELDS = "layout_fields"
CHARGE_REQUESTS = "charge_requests"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; Parquet lets Spark prune columns and push filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))
