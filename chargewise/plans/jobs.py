"""Command-line jobs: ingest fixed-width files into CSV, build the charge model, process
arriving files, and run any named analysis.

All take their paths as arguments and can be started with ``spark-submit``::

    spark-submit chargewise/plans/jobs.py ingest --source LINES --layout LAYOUT --output CSV_DIR
    spark-submit chargewise/plans/jobs.py build-model --source RECORDS --diagnosis Z38 --model-root DIR
    spark-submit chargewise/plans/jobs.py ingest-on-arrival --landing DIR --state DIR --layout LAYOUT
    spark-submit chargewise/plans/jobs.py retrain-on-arrival --landing DIR --state DIR --layout LAYOUT \
        --diagnosis Z38 --model-root DIR

    spark-submit chargewise/plans/jobs.py run-analysis --name cohort_charges_by_diagnosis \
        --data DATA_DIR --output OUT [--format parquet|csv]

The arrival commands process every landing file not yet seen and stop, so a scheduler
or storage notification can start them whenever files land. ``run-analysis`` runs any
analysis of :mod:`chargewise.plans` on a folder of tables and writes its result.

(ship the package with ``--py-files``), or ``python -m chargewise.plans.jobs ...`` locally.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise import presets as P
from chargewise.operators.cohort import prepare_cohort
from chargewise.operators.model import fit_charge_model
from chargewise.sources.csv_files import read_csv, write_csv
from chargewise.sources.deliveries import present_lines
from chargewise.sources.fixed_width import Layout, layout_from_frame, parse_lines


def _require(**paths: str | None) -> None:
    missing = [name for name, value in paths.items() if not value]
    if missing:
        raise ValueError(f"missing required argument(s): {', '.join(missing)}")


def read_arrived_lines(spark: SparkSession, source: str, source_format: str = "lines") -> DataFrame:
    """The present lines of a landing area.

    ``lines``: a table of delivered lines (file_name, line_no, arrived_at, value) in
    Parquet; each file counts with its latest delivery, copies once.
    ``text``: a folder or glob of fixed-width text files, one row per line; every file
    present is current.
    """
    if source_format == "lines":
        return present_lines(spark.read.parquet(source))
    if source_format == "text":
        return spark.read.text(source, lineSep="\n").select(
            F.col("_metadata.file_name").alias("file_name"),
            F.lit(None).cast("bigint").alias("line_no"),
            F.col("_metadata.file_modification_time").alias("arrived_at"),
            "value",
        )
    raise ValueError(f"unknown source format {source_format!r}; use 'lines' or 'text'")


def ingest(
    spark: SparkSession, source: str, output: str, layout: Layout | str, source_format: str = "lines"
) -> None:
    """Parse every present line into the layout's fields and write a headed CSV folder,
    replacing earlier output. One narrow stage: read, cut, write; no shuffle beyond
    resolving deliveries."""
    _require(source=source, output=output)
    if isinstance(layout, str):
        layout = layout_from_frame(spark.read.parquet(layout))
    parsed = parse_lines(read_arrived_lines(spark, source, source_format), layout)
    write_csv(parsed, output, mode="overwrite")


def read_ingested(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read an ingested CSV folder back as the layout's string columns."""
    return read_csv(spark, path, layout.schema())


def model_path(model_root: str, diagnosis: str) -> str:
    return f"{model_root.rstrip('/')}/{diagnosis}"


def build_model(spark: SparkSession, records: DataFrame, diagnosis: str, model_root: str) -> str:
    """Prepare the cohort, rename the charge to ``label``, fit encoders and trees on all
    of it, and save the whole fitted model under the diagnosis, replacing an earlier one.

    Returns the model's path. An empty cohort raises ``ValueError``.
    """
    _require(diagnosis=diagnosis, model_root=model_root)
    cohort = prepare_cohort(records, diagnosis).withColumnRenamed(P.TARGET, P.LABEL)
    model = fit_charge_model(cohort)
    path = model_path(model_root, diagnosis)
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def _records_frame(spark: SparkSession, source: str, source_format: str) -> DataFrame:
    if source_format == "parquet":
        return spark.read.parquet(source)
    if source_format == "csv":
        return spark.read.options(header="true", enforceSchema="false").csv(source)
    raise ValueError(f"unknown records format {source_format!r}; use 'parquet' or 'csv'")


ANALYSIS_MODULES = ("records", "lines", "approx", "modeling", "requests", "comparisons", "relations", "predictions")


def analyses() -> dict:
    """Every analysis ``(spark, data_dir) -> DataFrame`` of the plans modules, by name."""
    import importlib
    import inspect

    found = {}
    for name in ANALYSIS_MODULES:
        module = importlib.import_module(f"chargewise.plans.{name}")
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            returns_frame = sig.return_annotation in ("DataFrame", DataFrame)
            takes_folder = list(sig.parameters)[:2] == ["spark", "data_dir"]
            if fn.__module__ == module.__name__ and not fname.startswith("_") and takes_folder and returns_frame:
                found[fname] = fn
    return found


def run_analysis(spark: SparkSession, name: str, data_dir: str, output: str, fmt: str = "parquet") -> None:
    """Run one analysis and write its result (``csv`` only for results without vectors)."""
    found = analyses()
    if name not in found:
        raise ValueError(f"unknown analysis {name!r}; known: {', '.join(sorted(found))}")
    result = found[name](spark, data_dir)
    if fmt == "csv":
        write_csv(result, output)
    else:
        result.write.mode("overwrite").parquet(output)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="chargewise.plans.jobs", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    ing = sub.add_parser("ingest", help="fixed-width lines to headed CSV")
    ing.add_argument("--source", required=True)
    ing.add_argument("--layout", required=True, help="Parquet table of the record layout")
    ing.add_argument("--output", required=True)
    ing.add_argument("--source-format", default="lines", choices=["lines", "text"])
    bm = sub.add_parser("build-model", help="train and save the charge model for a diagnosis")
    bm.add_argument("--source", required=True)
    bm.add_argument("--diagnosis", required=True)
    bm.add_argument("--model-root", required=True)
    bm.add_argument("--source-format", default="parquet", choices=["parquet", "csv"])
    for name, helptext in (
        ("ingest-on-arrival", "parse newly landed files once and append them to the job's sink"),
        ("retrain-on-arrival", "ingest newly landed files, then retrain the charge model"),
    ):
        arr = sub.add_parser(name, help=helptext)
        arr.add_argument("--landing", required=True)
        arr.add_argument("--state", required=True, help="folder for the stream's progress and outputs")
        arr.add_argument("--layout", required=True, help="Parquet table of the record layout")
        arr.add_argument("--files-per-batch", type=int, default=None)
        arr.add_argument("--landing-format", default="parquet", choices=["parquet", "text"])
        if name == "retrain-on-arrival":
            arr.add_argument("--diagnosis", required=True)
            arr.add_argument("--model-root", required=True)
    ra = sub.add_parser("run-analysis", help="run a named analysis on a folder of tables and write its result")
    ra.add_argument("--name", required=True)
    ra.add_argument("--data", required=True, help="folder holding the discharge tables")
    ra.add_argument("--output", required=True)
    ra.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = parser.parse_args(argv)

    spark = SparkSession.builder.getOrCreate()
    if args.command == "run-analysis":
        run_analysis(spark, args.name, args.data, args.output, args.format)
    elif args.command == "ingest":
        ingest(spark, args.source, args.output, args.layout, args.source_format)
    elif args.command == "build-model":
        build_model(spark, _records_frame(spark, args.source, args.source_format), args.diagnosis, args.model_root)
    else:
        from chargewise.streaming import arrivals

        layout = layout_from_frame(spark.read.parquet(args.layout))
        if args.command == "ingest-on-arrival":
            arrivals.ingest_on_arrival(
                spark, args.landing, args.state, layout, args.files_per_batch, args.landing_format
            )
        else:
            arrivals.retrain_on_arrival(
                spark, args.landing, args.state, layout, args.model_root, args.diagnosis,
                args.files_per_batch, args.landing_format,
            )
    return 0


if __name__ == "__main__":
    sys.exit(main())
