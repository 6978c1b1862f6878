"""Streaming jobs over delivered discharge lines.

Deliveries land in a folder as Parquet files of lines ``(file_name, line_no,
arrived_at, value)``. The stream reads new
landing files in arrival order and counts each discharge file once, at its first
delivery: a later delivery of the same file name, and repeated rows, add nothing.

That rule is kept with a small registry of seen files and their first arrival, joined
against each micro-batch. Line numbers tell which deliveries list a line twice; only theirs
are shuffled to remove copies. A delivery may land in several files and over several runs: the
numbers of its lines taken so far tell which of the new ones to add. Each batch writes its
outputs to folders named for it and replaces them when it is replayed, so stopping and
restarting at any point, or rerunning with no new files, repeats and loses nothing.

Running totals are kept as per-batch partial aggregates and summed on read, which
is exact, cheap (the partials are small) and independent of how arrivals were
grouped into batches. Because no result depends on the grouping, a trigger takes all
new landing files by default; ``files_per_batch`` bounds a batch (for a backfill, say).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargewise import presets as P
from chargewise.functions.codes import contains_code, single_code
from chargewise.functions.numeric import all_digits, all_valid
from chargewise.sources.deliveries import LINE_KEY
from chargewise.sources.fixed_width import Layout, field_text, parse_lines

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("value", T.StringType()),
    ]
)
FILES_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("arrived_at", T.TimestampNTZType())]
)

Handler = Callable[[DataFrame, int], dict[str, DataFrame]]

TAKEN_SCHEMA = "file_name string, arrived_at timestamp_ntz, line_no bigint"
DELIVERY_SCHEMA = "file_name string, arrived_at timestamp_ntz, copies boolean"


class BatchOutputs:
    """Named outputs of a stream, one folder per batch: ``<root>/<name>/batch_id=<n>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, batch_id: int, outputs: Mapping[str, DataFrame]) -> None:
        """Write a batch's outputs; a replayed batch replaces what it wrote before."""
        for name, df in outputs.items():
            df.write.mode("overwrite").parquet(f"{self.root}/{name}/batch_id={batch_id}")

    def read_batch(self, name: str, schema: T.StructType | str, batch_id: int) -> DataFrame:
        """The rows that one batch has written to an output."""
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}/batch_id={batch_id}")

    def read(self, name: str, schema: T.StructType | str, before: int | None = None) -> DataFrame:
        """All rows of an output, or those of the batches before one; none if there is no batch."""
        empty = self.spark.createDataFrame([], schema)
        try:
            rows = self.spark.read.schema(T.StructType([*empty.schema, T.StructField("batch_id", T.LongType())])).parquet(
                f"{self.root}/{name}"
            )
        except AnalysisException as e:
            if e.getCondition() == "PATH_NOT_FOUND":
                return empty
            raise
        return (rows if before is None else rows.filter(F.col("batch_id") < before)).drop("batch_id")


def read_landing(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream over Parquet files arriving in ``landing``, oldest first."""
    # Landing areas are often nested (by day, by sender); read every file below the folder.
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(landing)


def read_landing_lines(
    spark: SparkSession, landing: str, landing_format: str = "parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Delivered lines as a stream.

    ``parquet``: files of delivered lines (file_name, line_no, arrived_at, value).
    ``text``: the fixed-width files themselves; the file name and its modification time
    stand for file_name and arrived_at, and line_no is NULL. A text file is a whole
    delivery, and all its lines count, equal ones too.
    """
    if landing_format == "parquet":
        return read_landing(spark, landing, LINE_SCHEMA, files_per_batch)
    if landing_format == "text":
        reader = spark.readStream.option("recursiveFileLookup", "true").option("lineSep", "\n")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
        return reader.text(landing).select(
            F.col("_metadata.file_name").alias("file_name"),
            F.lit(None).cast("bigint").alias("line_no"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived_at"),
            "value",
        )
    raise ValueError(f"unknown landing format {landing_format!r}; use 'parquet' or 'text'")


def run_batches(stream: DataFrame, checkpoint: str, process: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_arrivals(
    spark: SparkSession,
    landing: str,
    state: str,
    handler: Handler,
    files_per_batch: int | None = None,
    landing_format: str = "parquet",
    fields: Mapping[str, Column] | None = None,
    copies_matter: bool = True,
) -> BatchOutputs:
    """Feed each batch's first-arrival lines to ``handler`` and write its outputs.

    ``handler(lines, batch_id)`` returns named DataFrames to write for the batch.
    With ``fields`` (name -> expression on the line), the handler gets the line key and
    those fields instead of whole lines, which keeps the copy-removing shuffle narrow.
    Copies are left in where the handler's result is the same with them (``copies_matter``).
    """
    out = BatchOutputs(spark, f"{state}/out")
    delivery = ["file_name", "arrived_at"]
    numbered = landing_format == "parquet"

    def process(batch: DataFrame, batch_id: int) -> None:
        seen = out.read("files", FILES_SCHEMA, before=batch_id)
        counts = batch.groupBy(*delivery).agg((F.count("*") > F.count_distinct("line_no")).alias("copies"))
        out.write(batch_id, {"listed": counts})
        listed = out.read_batch("listed", DELIVERY_SCHEMA, batch_id)
        new = listed.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at")).join(seen, "file_name", "left_anti")
        out.write(batch_id, {"files": new})
        # The registry now has the first delivery of every file, also of those begun in an earlier batch.
        first = seen.union(out.read_batch("files", FILES_SCHEMA, batch_id))
        out.write(batch_id, {"deliveries": listed.join(first, delivery, "left_semi")})
        taking = out.read_batch("deliveries", DELIVERY_SCHEMA, batch_id)
        lines, keys = batch, batch.select(*LINE_KEY).join(taking, delivery, "left_semi")
        if fields is not None:
            lines = lines.select(*LINE_KEY, *[expr.alias(name) for name, expr in fields.items()])
        kinds = {row["copies"] for row in taking.select("copies").distinct().collect()} if numbered and copies_matter else {False}
        if kinds == {True, False}:
            clean = lines.join(taking.where("not copies"), delivery, "left_semi")
            lines = clean.union(lines.join(taking.where("copies"), delivery, "left_semi").distinct())
        else:
            lines = lines.join(taking, delivery, "left_semi")
            lines = lines.distinct() if True in kinds else lines
        begun = taking.join(seen, delivery, "left_semi")
        if numbered and not begun.isEmpty():
            taken = out.read("taken", TAKEN_SCHEMA, before=batch_id).join(begun, delivery, "left_semi")
            lines, keys = (rows.join(taken, list(LINE_KEY), "left_anti") for rows in (lines, keys))
        # The numbers come straight from the batch: whole lines are read, and copies removed, only once.
        out.write(batch_id, {**handler(lines, batch_id), "taken": keys})

    stream = read_landing_lines(spark, landing, landing_format, files_per_batch)
    run_batches(stream, f"{state}/checkpoint", process)
    return out


# ---- handlers -------------------------------------------------------------------------


def _fields(lines: DataFrame, layout: Layout, names: Sequence[str]) -> DataFrame:
    """Add the named fields that are not cut already."""
    missing = {n: field_text(layout.field(n)) for n in names if n not in lines.columns}
    return lines.withColumns(missing) if missing else lines


def _cut(layout: Layout, names: Sequence[str]) -> dict[str, Column]:
    return {n: field_text(layout.field(n)) for n in dict.fromkeys(names)}


def ingest_handler(layout: Layout) -> Handler:
    """Parsed 98-field rows of the new lines."""

    def handle(lines: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        return {"records": parse_lines(lines, layout)}

    return handle


COHORT_FIELDS = (P.KEY, P.FIRST_DIAGNOSIS, P.SECOND_DIAGNOSIS, P.FIRST_PROCEDURE, P.SECOND_PROCEDURE)


def cohort_counts_handler(layout: Layout, diagnosis: str = P.DEFAULT_DIAGNOSIS) -> Handler:
    """Partial counts of lines passing each cohort step."""

    def handle(lines: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        df = _fields(lines, layout, [*COHORT_FIELDS, *P.VALIDATED_NUMERICS])
        sc = single_code()
        dx = sc & contains_code(diagnosis)
        part = df.agg(
            F.count_if(sc).alias("single_code"),
            F.count_if(dx).alias("diagnosis"),
            F.count_if(dx & all_valid(P.VALIDATED_NUMERICS)).alias("valid"),
        )
        return {"counts": part}

    return handle


def diagnosis_counts_handler(layout: Layout, diagnosis: str = P.DEFAULT_DIAGNOSIS) -> Handler:
    """Partial stays and charge totals per diagnosis code of cohort lines."""

    def handle(lines: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        df = _fields(lines, layout, [*COHORT_FIELDS, *P.VALIDATED_NUMERICS])
        cohort = df.filter(single_code() & contains_code(diagnosis) & all_valid(P.VALIDATED_NUMERICS))
        part = cohort.groupBy(P.FIRST_DIAGNOSIS).agg(
            F.count("*").alias("stays"), F.sum(F.col(P.TARGET).try_cast("double")).alias("total_charge")
        )
        return {"counts": part}

    return handle


def hospital_volume_handler(layout: Layout) -> Handler:
    """Partial line counts per hospital (partial aggregation makes a hot hospital cheap)."""

    def handle(lines: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        df = _fields(lines, layout, [P.HOSPITAL])
        return {"counts": df.groupBy(P.HOSPITAL).agg(F.count("*").alias("lines"))}

    return handle


def invalid_counts_handler(layout: Layout, numerics: Sequence[str] = P.VALIDATED_NUMERICS) -> Handler:
    """Partial NULL and invalid counts per numeric field."""

    def handle(lines: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        from chargewise.operators.cohort import invalid_value_counts

        df = _fields(lines, layout, list(numerics))
        counts = invalid_value_counts(df, numerics).select(
            "column", F.col("rows").alias("lines"), "nulls", "invalid"
        )
        return {"counts": counts}

    return handle


# ---- jobs -----------------------------------------------------------------------------


def ingest_on_arrival(
    spark: SparkSession, landing: str, state: str, layout: Layout, files_per_batch: int | None = None,
    landing_format: str = "parquet",
) -> DataFrame:
    """Parse each newly arrived file once and append its 98 fields to the job's own
    sink; returns every ingested record so far."""
    log = run_arrivals(spark, landing, state, ingest_handler(layout), files_per_batch, landing_format)
    return log.read("records", layout.schema())


def stream_cohort_counts(spark: SparkSession, landing: str, state: str, layout: Layout, files_per_batch: int | None = None) -> DataFrame:
    """Running counts of arrived lines passing each cohort step."""
    fields = _cut(layout, [*COHORT_FIELDS, *P.VALIDATED_NUMERICS])
    log = run_arrivals(spark, landing, state, cohort_counts_handler(layout), files_per_batch, fields=fields)
    schema = "single_code bigint, diagnosis bigint, valid bigint"
    parts = log.read("counts", schema)
    return parts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("single_code", "diagnosis", "valid")])


def stream_diagnosis_counts(spark: SparkSession, landing: str, state: str, layout: Layout, files_per_batch: int | None = None) -> DataFrame:
    """Running stays and charge total per Z38 diagnosis code."""
    fields = _cut(layout, [*COHORT_FIELDS, *P.VALIDATED_NUMERICS])
    log = run_arrivals(spark, landing, state, diagnosis_counts_handler(layout), files_per_batch, fields=fields)
    parts = log.read("counts", "I10_DX1 string, stays bigint, total_charge double")
    return parts.groupBy(P.FIRST_DIAGNOSIS).agg(
        F.sum("stays").cast("bigint").alias("stays"), F.sum("total_charge").alias("total_charge")
    )


def stream_hospital_volume(spark: SparkSession, landing: str, state: str, layout: Layout, files_per_batch: int | None = None) -> DataFrame:
    """Running line counts per hospital."""
    fields = _cut(layout, [P.HOSPITAL])
    log = run_arrivals(spark, landing, state, hospital_volume_handler(layout), files_per_batch, fields=fields)
    parts = log.read("counts", "HOSP_NIS string, lines bigint")
    return parts.groupBy(P.HOSPITAL).agg(F.sum("lines").cast("bigint").alias("lines"))


def stream_invalid_counts(
    spark: SparkSession, landing: str, state: str, layout: Layout, files_per_batch: int | None = None,
    numerics: Sequence[str] = P.VALIDATED_NUMERICS,
) -> DataFrame:
    """Running NULL and invalid counts per numeric field; every field is listed, with
    zeros before any line arrives."""
    fields = _cut(layout, numerics)
    log = run_arrivals(spark, landing, state, invalid_counts_handler(layout, numerics), files_per_batch, fields=fields)
    parts = log.read("counts", "column string, lines bigint, nulls bigint, invalid bigint")
    totals = parts.groupBy("column").agg(*[F.sum(c).alias(c) for c in ("lines", "nulls", "invalid")])
    names = spark.createDataFrame([(c, i) for i, c in enumerate(numerics)], "column string, pos int")
    return (
        names.join(totals, "column", "left")
        .orderBy("pos")
        .select("column", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("lines", "nulls", "invalid")])
    )


def stream_upsert_stays(spark: SparkSession, landing: str, state: str, layout: Layout, files_per_batch: int | None = None) -> DataFrame:
    """Merge arrived lines into the keyed stays: each batch adds the versions it brings."""
    from chargewise.operators.upsert import VERSION_SCHEMA, stay_versions, stays_as_of

    def handle(lines: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        return {"stays": stay_versions(lines, layout)}

    # The latest version of a stay is the same with copies.
    out = run_arrivals(spark, landing, state, handle, files_per_batch, copies_matter=False)
    return stays_as_of(out.read("stays", VERSION_SCHEMA), layout)


ALERT_SCHEMA = "KEY_NIS string, corrected_at timestamp_ntz, old_charge string, new_charge string"


def charge_correction_alerts(
    spark: SparkSession, landing: str, state: str, layout: Layout, files_per_batch: int | None = None
) -> DataFrame:
    """An alert for every stay whose charge an arriving file changes, however long ago the stay
    came before; returns all alerts so far.

    Each batch reads the earlier versions of its own stays only and appends the alerts that were
    not raised yet. Deliveries are expected to land in the order of their arrival."""
    from chargewise.operators.upsert import VERSION_SCHEMA, charge_changes, stay_versions

    log = BatchOutputs(spark, f"{state}/out")

    def handle(lines: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        log.write(batch_id, {"stays": stay_versions(lines, layout)})
        new = log.read_batch("stays", VERSION_SCHEMA, batch_id)
        touched = new.select(P.KEY).distinct()
        earlier = log.read("stays", VERSION_SCHEMA, before=batch_id).join(touched, P.KEY, "left_semi")
        raised = log.read("alerts", ALERT_SCHEMA, before=batch_id).join(touched, P.KEY, "left_semi")
        return {"alerts": charge_changes(earlier.union(new), layout).subtract(raised)}

    run_arrivals(spark, landing, state, handle, files_per_batch, copies_matter=False)
    return log.read("alerts", ALERT_SCHEMA)


def stream_score_stays(
    spark: SparkSession, landing: str, state: str, layout: Layout, model_path: str,
    diagnosis: str = P.DEFAULT_DIAGNOSIS, files_per_batch: int | None = None,
) -> DataFrame:
    """Predicted charge of each arriving Z38 single-code line with a usable length of stay
    and division, scored once by the saved model."""
    from pyspark.ml import PipelineModel

    model = PipelineModel.load(model_path)
    needed = [P.KEY, P.FIRST_DIAGNOSIS, P.SECOND_DIAGNOSIS, P.FIRST_PROCEDURE, P.SECOND_PROCEDURE, "LOS", "HOSP_DIVISION"]

    def handle(lines: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        df = _fields(lines, layout, needed).filter(
            single_code() & contains_code(diagnosis) & all_digits("LOS") & F.col("HOSP_DIVISION").isNotNull()
        )
        scored = model.transform(df.withColumn("LOS", F.col("LOS").try_cast("double")))
        return {"scores": scored.select("file_name", "line_no", P.KEY, "prediction")}

    log = run_arrivals(spark, landing, state, handle, files_per_batch, fields=_cut(layout, needed))
    return log.read("scores", "file_name string, line_no bigint, KEY_NIS string, prediction double")


REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)


def stream_score_requests(
    spark: SparkSession, landing: str, state: str, model_path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Score prediction requests as they land; each request is scored exactly once."""
    from chargewise.operators.model import trees_of
    from chargewise.plans.jobs import load_model
    from chargewise.plans.requests import checked_requests, score_checked

    model = load_model(model_path)
    width = trees_of(model).numFeatures
    log = BatchOutputs(spark, f"{state}/out")

    def process(batch: DataFrame, batch_id: int) -> None:
        log.write(batch_id, {"scores": score_checked(checked_requests(batch, width), model)})

    run_batches(read_landing(spark, landing, REQUEST_SCHEMA, files_per_batch), f"{state}/checkpoint", process)
    return log.read("scores", "request_id bigint, prediction double, error string")


def retrain_on_arrival(
    spark: SparkSession, landing: str, state: str, layout: Layout, model_root: str,
    diagnosis: str = P.DEFAULT_DIAGNOSIS, files_per_batch: int | None = None, landing_format: str = "parquet",
) -> DataFrame:
    """Ingest newly arrived files, then retrain the charge model on the updated cohort.

    Training starts only after ingestion finished: an ingest failure raises before
    any model is touched. A marker names the number of lines that the last finished
    training has seen: without a new line the saved model stays, and a training that
    failed is made up for by the next run. Returns the model's predictions for the cohort.
    """
    from chargewise.operators.cohort import prepare_cohort
    from chargewise.plans.jobs import build_model, load_model, model_path
    from chargewise.session import path_exists

    out = run_arrivals(spark, landing, f"{state}/ingest", ingest_handler(layout), files_per_batch, landing_format)
    records = out.read("records", layout.schema())
    path = model_path(model_root, diagnosis)
    trained = f"{state}/trained/{diagnosis}/lines={out.read('taken', TAKEN_SCHEMA).count()}"
    if not (path_exists(spark, trained) and path_exists(spark, f"{path}/metadata")):
        build_model(spark, records, diagnosis, model_root)
        spark.range(1).write.mode("ignore").parquet(trained)
    cohort = prepare_cohort(records, diagnosis).withColumnRenamed(P.TARGET, P.LABEL)
    return load_model(path).transform(cohort).select(P.KEY, P.LABEL, "prediction")
