"""Session helpers: a configured local session for tests and tools, and the shared
work folder that jobs use for intermediate tables, models and stream progress."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

#: Settings every job relies on: UTC timestamps and adaptive execution (runtime
#: join selection, partition coalescing and skew-join splitting).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "chargewise") -> SparkSession:
    """A local session with the UI off, for tests and command-line use on one machine."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach; jobs
    write their intermediate tables, models and stream checkpoints below it.
    Only a local session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    # The setting comes first: Spark adds a folder of its own for each application.
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="chargewise-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder can be read; any other fault than its absence is raised."""
    try:
        spark.read.text(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared root, e.g. ``work_path(spark, "models", "Z38")``."""
    return "/".join([shared_root(spark), *[p.strip("/") for p in parts]])


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared root for one run of a job."""
    return work_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")
