"""Keyed stays: one current version of each stay, later arrivals replacing earlier ones.

Which line wins for a stay key is decided by the largest ``(arrived_at, line_no,
value, file_name)``. Taking a maximum is associative and commutative, so merging
arrivals all at once, one delivery at a time, or in any grouping gives the same table.

The table holds the best line per stay and arrival time. The stays after any delivery are
the latest of these up to its time, so one write keeps every version, and adding arrivals
only appends. Lines are stored whole and cut into fields on reading.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargewise import presets as P
from chargewise.sources.fixed_width import Layout, field_text, parse_lines

RAW_COLUMNS = ("file_name", "line_no", "arrived_at", "value")
VERSION_SCHEMA = "KEY_NIS string, arrived_at timestamp_ntz, line_no bigint, value string, file_name string"
_ORDER = ("arrived_at", "line_no", "value", "file_name")


def stay_versions(lines: DataFrame, layout: Layout) -> DataFrame:
    """The winning line of each stay at each arrival time. Lines without a key have none."""
    keyed = lines.select(field_text(layout.field(P.KEY)).alias(P.KEY), *_ORDER).filter(F.col(P.KEY).isNotNull())
    return keyed.groupBy(P.KEY, "arrived_at").agg(F.max(F.struct(*_ORDER[1:])).alias("w")).select(P.KEY, "arrived_at", "w.*")


def stays_as_of(versions: DataFrame, layout: Layout, time: datetime | None = None) -> DataFrame:
    """One row per stay: its latest version, up to ``time`` if given, with the line's file,
    number, arrival and text and all parsed fields."""
    if time is not None:
        versions = versions.filter(F.col("arrived_at") <= F.lit(time).cast("timestamp_ntz"))
    latest = versions.groupBy(P.KEY).agg(F.max(F.struct(*_ORDER)).alias("w")).select("w.*")
    return parse_lines(latest, layout, keep=RAW_COLUMNS)


def stay_periods(versions: DataFrame, layout: Layout) -> DataFrame:
    """All parsed fields of every version of a stay, with the time it was valid: ``valid_from``
    and ``valid_to``, which is NULL for the present one. A delivery that changes no field of a
    stay starts no new version. A stay has one row per delivery at most before this step, so
    its versions fit into a window."""
    # Lines are shuffled and sorted whole and cut afterwards: as fields they take several times the room.
    lines = versions.select(F.col(P.KEY).alias("_stay"), "arrived_at", "value").repartition("_stay")
    fields = parse_lines(lines.sortWithinPartitions("_stay", "arrived_at"), layout, keep=("_stay", "arrived_at"))
    stay = Window.partitionBy("_stay")
    whole = F.struct(*[F.col(f.name) for f in layout.fields])
    before = fields.withColumn("_before", F.lag(whole).over(stay.orderBy("arrived_at")))
    changed = before.where(F.col("_before").isNull() | ~whole.eqNullSafe(F.col("_before"))).withColumnRenamed("arrived_at", "valid_from")
    return changed.withColumn("valid_to", F.lead("valid_from").over(stay.orderBy("valid_from"))).drop("_stay", "_before")


def charge_changes(versions: DataFrame, layout: Layout) -> DataFrame:
    """Stays whose charge differs, as text, from that of their delivery before: the key,
    ``corrected_at``, ``old_charge`` and ``new_charge``. NULL is a charge like others."""
    latest = versions.groupBy(P.KEY, "arrived_at").agg(F.max(F.struct(*_ORDER[1:])).alias("w"))
    charges = latest.select(P.KEY, "arrived_at", field_text(layout.field(P.TARGET), "w.value").alias("new_charge"))
    before = F.lag(F.struct("new_charge")).over(Window.partitionBy(P.KEY).orderBy("arrived_at"))
    return charges.withColumn("before", before).where(
        F.col("before").isNotNull() & ~F.col("before.new_charge").eqNullSafe(F.col("new_charge"))
    ).select(P.KEY, F.col("arrived_at").alias("corrected_at"), F.col("before.new_charge").alias("old_charge"), "new_charge")
