"""Analyses of raw fixed-width lines (``discharge_lines``) and the record layout.

Lines are cut by the layout in one projection; only the fields a step uses are
computed. Deliveries are resolved as described in :mod:`chargewise.sources.deliveries`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise import presets as P
from chargewise.operators import cohort as C
from chargewise.session import fresh_path
from chargewise.sources.deliveries import present_lines, repeated_deliveries
from chargewise.sources.fixed_width import Layout, check_layout, field_text, parse_lines, parse_long, read_layout
from chargewise.sources.tables import DISCHARGE_LINES, LAYOUT_FIELDS, read_table

LINE_COLUMNS = ("file_name", "line_no", "arrived_at")


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DISCHARGE_LINES)


def fixed_width_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line (repeats included) cut into the layout's fields: one row per line and field."""
    return parse_long(lines(spark, data_dir), read_layout(spark, data_dir), keep=LINE_COLUMNS)


def length_issues(df: DataFrame, record_length: int = P.RECORD_LENGTH) -> DataFrame:
    """Lines whose length in characters differs from the record length, with a reason."""
    n = F.char_length("value")
    reason = F.when(n == 0, "empty").when(n < record_length, "short").otherwise("long")
    return df.filter(n != record_length).select(*LINE_COLUMNS, n.cast("int").alias("length"), reason.alias("reason"))


def parse_quarantine(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Lines that are not exactly one record long, written to a quarantine table and read back.
    They are still parsed by the other jobs; this only sets them apart for review."""
    path = quarantine_path or fresh_path(spark, "quarantine-line-length")
    length_issues(lines(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the layout: contiguous from position 1, no gaps, overlaps or repeated names."""
    return check_layout(read_table(spark, data_dir, LAYOUT_FIELDS), P.RECORD_LENGTH)


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files delivered more than once, with first and last arrival and line count."""
    return repeated_deliveries(lines(spark, data_dir))


def _keyed(df: DataFrame, layout: Layout, *names: str) -> DataFrame:
    return df.withColumns({n: field_text(layout.field(n)) for n in names})


def _cut(layout: Layout, *names: str) -> dict:
    return {n: field_text(layout.field(n)) for n in names}


def duplicate_stay_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stay keys on two or more present lines, with the number of distinct line texts."""
    layout = read_layout(spark, data_dir)
    fields = _cut(layout, P.KEY) | {"text": F.sha2("value", 256)}
    present = present_lines(lines(spark, data_dir), fields).filter(F.col(P.KEY).isNotNull())
    return (
        present.groupBy(P.KEY)
        .agg(F.count("*").alias("copies"), F.count_distinct("text").alias("versions"))
        .filter(F.col("copies") >= 2)
    )


def hospital_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present lines and distinct stays per hospital (NULL hospital is a group).

    The distinct count is planned as an aggregate on (hospital, stay) first, so a
    hospital holding a large share of lines is spread over many tasks.
    """
    layout = read_layout(spark, data_dir)
    present = present_lines(lines(spark, data_dir), _cut(layout, P.HOSPITAL, P.KEY))
    return present.groupBy(P.HOSPITAL).agg(F.count("*").alias("lines"), F.count_distinct(P.KEY).alias("stays"))


def approx_distinct_stays_by_hospital(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact line count and estimated distinct stays per hospital over all lines.

    Each task keeps one fixed-size HyperLogLog++ sketch per hospital, so the cost of
    a hot hospital does not grow with its distinct stays.
    """
    layout = read_layout(spark, data_dir)
    df = _keyed(lines(spark, data_dir), layout, P.HOSPITAL, P.KEY).filter(F.col(P.HOSPITAL).isNotNull())
    return df.groupBy(P.HOSPITAL).agg(
        F.count("*").alias("lines"), F.approx_count_distinct(P.KEY, rsd).alias("stays")
    )


def cohort_from_lines(spark: SparkSession, data_dir: str, diagnosis: str = P.DEFAULT_DIAGNOSIS) -> DataFrame:
    """The clean cohort straight from present raw lines, with no CSV in between."""
    layout = read_layout(spark, data_dir)
    needed = (P.KEY, P.FIRST_DIAGNOSIS, P.SECOND_DIAGNOSIS, P.FIRST_PROCEDURE, P.SECOND_PROCEDURE, *P.VALIDATED_NUMERICS)
    parsed = present_lines(lines(spark, data_dir), _cut(layout, *needed))
    cohort = C.prepare_cohort(parsed, diagnosis)
    return cohort.select(P.KEY, P.FIRST_DIAGNOSIS, P.FIRST_PROCEDURE, *P.NUMERICS_IN_RECORD_ORDER)


def upsert_latest_stays(
    spark: SparkSession, data_dir: str, table_path: str | None = None, as_of: datetime | None = None
) -> DataFrame:
    """One current version per stay key from all arrived lines, later arrivals winning.

    The table keeps the version of every stay after each delivery; ``as_of`` reads it as
    it was after the deliveries up to that time."""
    from chargewise.operators.upsert import stay_versions, stays_as_of

    layout = read_layout(spark, data_dir)
    path = table_path or fresh_path(spark, "stay-versions")
    stay_versions(lines(spark, data_dir), layout).write.mode("overwrite").parquet(path)
    return stays_as_of(spark.read.parquet(path), layout, as_of).select(P.KEY, P.TARGET, "file_name", "arrived_at")


def ingest_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Convert the present delivered lines into a headed CSV table of the 98 fields
    (replacing earlier output at ``output``) and read key columns back from it."""
    from chargewise.plans import jobs
    from chargewise.sources.tables import table_path

    layout = read_layout(spark, data_dir)
    out = output or fresh_path(spark, "ingested-csv")
    jobs.ingest(spark, table_path(data_dir, DISCHARGE_LINES), out, layout)
    return jobs.read_ingested(spark, out, layout).select(P.KEY, P.HOSPITAL, P.TARGET, P.FIRST_DIAGNOSIS)


def stay_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays delivered with two or more different charges, to audit corrections before
    retraining: distinct charges, the first and the latest charge by arrival, and the
    first and last arrival. Every delivery counts; copies once.

    One aggregate per stay key with map-side partial aggregation; a stay repeated many
    times costs one row per task before the shuffle.
    """
    layout = read_layout(spark, data_dir)
    # Every aggregate below gives the same result with or without copies, so no
    # shuffle is spent removing them.
    df = _keyed(lines(spark, data_dir), layout, P.KEY, P.TARGET).filter(F.col(P.KEY).isNotNull())
    order = F.struct("arrived_at", "line_no", "value", "file_name")
    return (
        df.groupBy(P.KEY)
        .agg(
            F.count_distinct(P.TARGET).alias("charges"),
            F.min_by(P.TARGET, order).alias("first_charge"),
            F.max_by(P.TARGET, order).alias("latest_charge"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .filter(F.col("charges") >= 2)
    )


def arrival_lag_by_quarter(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """How long after the end of each discharge quarter its stays arrived, counting each
    file at its first delivery: lines, files, and the minimum, median, 90th percentile
    and maximum lag in days. Used to decide when a data year is complete.

    Lines whose YEAR or DQTR is not a valid year and quarter form one group with null
    year, quarter and lags, so the counts add up to all lines. Quantiles come from
    fixed-size sketches, so a quarter holding most lines is no hot spot.
    """
    from chargewise.sources.deliveries import first_arrival_lines

    layout = read_layout(spark, data_dir)
    df = first_arrival_lines(lines(spark, data_dir), _cut(layout, "YEAR", "DQTR"))
    valid = F.col("YEAR").rlike(r"\A[0-9]{4}\z") & F.col("DQTR").rlike(r"\A[1-4]\z")
    year, qtr = (F.when(valid, F.col(c).try_cast("int")) for c in ("YEAR", "DQTR"))
    quarter_end = F.date_sub(F.add_months(F.make_date(year, qtr * 3, F.lit(1)), 1), 1)
    lag = F.datediff(F.to_date("arrived_at"), quarter_end)
    q = F.percentile_approx("lag", [0.5, 0.9], accuracy)
    return (
        df.select(year.alias("YEAR"), qtr.alias("DQTR"), "file_name", lag.alias("lag"))
        .groupBy("YEAR", "DQTR")
        .agg(
            F.count("*").alias("lines"),
            F.count_distinct("file_name").alias("files"),
            F.min("lag").alias("min_lag_days"),
            q.alias("q"),
            F.max("lag").alias("max_lag_days"),
        )
        .select(
            "YEAR", "DQTR", "lines", "files", "min_lag_days",
            F.col("q")[0].alias("p50_lag_days"), F.col("q")[1].alias("p90_lag_days"), "max_lag_days",
        )
    )


__all__ = [
    "approx_distinct_stays_by_hospital", "arrival_lag_by_quarter", "cohort_from_lines", "duplicate_deliveries", "duplicate_stay_keys",
    "fixed_width_parse", "hospital_volume", "ingest_job", "layout_check",
    "parse_quarantine", "stay_corrections", "upsert_latest_stays",
]


def stay_history(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Every version of each stay with the time it was valid, from all arrived lines. The table
    written holds all 98 fields, so a model can be trained again on the stays as known at a time:
    those with ``valid_from`` up to it and ``valid_to`` after it or NULL."""
    from chargewise.operators.upsert import stay_periods, stay_versions

    layout = read_layout(spark, data_dir)
    path = table_path or fresh_path(spark, "stay-history")
    stay_periods(stay_versions(lines(spark, data_dir), layout), layout).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(P.KEY, "valid_from", "valid_to", P.TARGET)
