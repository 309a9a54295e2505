"""Spark session utilities for shared storage, reliable checkpoints and parallelism."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile larger methods, so very wide projections run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Capturing the Python call site of every column expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    local_cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession in local mode if `local_cores` is set, otherwise on the `spark-submit` master."""
    builder = SparkSession.builder.appName("tillwise").config(map=SESSION_SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(
            "spark.sql.shuffle.partitions", local_cores
        )
    return builder.config(map=settings or {}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory that is accessible to all executors and survives executor loss.

    On a cluster, `spark.checkpoint.dir` is required. In local mode, it defaults to a temporary
    directory that is deleted when the process exits.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="tillwise-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory under the shared directory and delete it on exit."""
    temp_dir = make_scratch_path(spark, "temporary")
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"could not make {temp_dir}")
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame) -> DataFrame:
    """Repartition `df` so that expensive per-row work uses every core.

    Only inputs with fewer partitions than cores are shuffled; large tables and streams are returned unchanged.
    """
    task_slots = get_task_slots(df.sparkSession)
    if df.isStreaming or df.rdd.getNumPartitions() >= task_slots:
        return df
    return df.repartition(task_slots)
