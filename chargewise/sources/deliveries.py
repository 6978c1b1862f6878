"""Which delivered lines count.

``discharge_lines`` holds one row per line of each delivered file. A file may be
delivered more than once (the same rows listed again, or the whole file again
later), and a line may be listed twice within a delivery. Rows equal in
``(file_name, arrived_at, line_no)`` are copies of one line.

* *Present* lines: per file, the lines of its latest delivery, each once. This is
  what a batch job that rereads the landing folder sees after redeliveries replace
  older copies.
* *First-arrival* lines: per file, the lines of its first delivery, each once. This
  is what a job that ingests each file once, on arrival, has seen.

Both are built from aggregates with map-side partial aggregation, so a hot file
or a large group of copies is collapsed before any shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE_KEY = ("file_name", "arrived_at", "line_no")


def _chosen_delivery(lines: DataFrame, latest: bool, fields: Mapping[str, Column] | None) -> DataFrame:
    pick = F.max if latest else F.min
    delivery = ["file_name", "arrived_at"]
    if fields is not None:
        # Cut first: neither the join nor the removal of copies then moves whole lines.
        cut = lines.select(*LINE_KEY, *[expr.alias(name) for name, expr in fields.items()])
        chosen = lines.groupBy("file_name").agg(pick("arrived_at").alias("arrived_at"))
        return cut.join(chosen, delivery, "left_semi").distinct()
    # Whole lines are shuffled only where a delivery lists some twice, which the line
    # numbers alone tell.
    counts = lines.groupBy(*delivery).agg((F.count("*") > F.count_distinct("line_no")).alias("copies"))
    chosen = counts.groupBy("file_name").agg(
        pick("arrived_at").alias("arrived_at"), (F.max_by if latest else F.min_by)("copies", "arrived_at").alias("copies")
    )
    clean = lines.join(chosen.where("not copies"), delivery, "left_semi")
    return clean.union(lines.join(chosen.where("copies"), delivery, "left_semi").distinct())


def present_lines(lines: DataFrame, fields: Mapping[str, Column] | None = None) -> DataFrame:
    """Lines of each file's latest delivery, copies once.

    With ``fields`` (name -> expression on the line), the result holds the line key and
    those columns instead of the whole line.
    """
    return _chosen_delivery(lines, True, fields)


def first_arrival_lines(lines: DataFrame, fields: Mapping[str, Column] | None = None) -> DataFrame:
    """Lines of each file's first delivery, copies once (``fields`` as in :func:`present_lines`)."""
    return _chosen_delivery(lines, False, fields)


def repeated_deliveries(lines: DataFrame) -> DataFrame:
    """Files delivered two or more times: deliveries, first and last arrival, and the
    number of distinct lines in the last delivery."""
    per_delivery = lines.groupBy("file_name", "arrived_at").agg(F.count_distinct("line_no").alias("lines"))
    return (
        per_delivery.groupBy("file_name")
        .agg(
            F.count("*").alias("deliveries"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
            F.max_by("lines", "arrived_at").alias("lines"),
        )
        .filter(F.col("deliveries") >= 2)
        .select("file_name", "deliveries", "first_arrived_at", "last_arrived_at", F.col("lines").cast("bigint"))
    )
