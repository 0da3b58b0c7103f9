"""Spark session setup, the shared working folder, and checkpointing that survives executor loss."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Approximate maximum number of rows a task should sort or group, and the config key to override it.
TASK_ROWS = 500_000
TASK_ROWS_SETTING = "spark.cellgauge.taskRows"

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site costs ten JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With isolation enabled, a streaming query recompiles its generated code on every start.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, conf: Mapping[str, Any] | None = None
) -> SparkSession:
    """Return a session with the library's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName("cellgauge")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def with_shuffle_partitions(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Return a new session with the config of ``spark`` but its own shuffle partition count."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Application-wide configs cannot be set here, but already apply to every session.
        with suppress(AnalysisException):
            session.conf.set(name, value)
    session.conf.set(PARTITIONS_SETTING, num_partitions)
    return session


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="cellgauge-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/cellgauge/{prefix}-{uuid.uuid4().hex}"


def output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for ``name`` under ``output_dir``, or else a unique path in the shared folder."""
    return f"{output_dir.rstrip('/')}/{name}" if output_dir else new_folder(spark, name)


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so later actions can reuse it."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, prefix: str, *partition_by: str) -> DataFrame:
    """Materialize as Parquet: slower to write than a checkpoint, but smaller and supports pruning."""
    folder = new_folder(df.sparkSession, prefix)
    df.write.parquet(folder, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the session's target number of rows per task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))


def get_task_count(spark: SparkSession, size: int) -> int:
    """Return the task count for ``size`` rows, splitting tasks up to tenfold to use idle cores."""
    full_tasks = size / get_rows_per_task(spark)
    return max(
        2,
        math.ceil(full_tasks),
        min(spark.sparkContext.defaultParallelism, math.ceil(10 * full_tasks)),
    )


def repartition_by_key(df: DataFrame, *key_cols: str, size: int = 0) -> DataFrame:
    """Hash-partition rows into a fixed number of partitions before compute-intensive work.

    Adaptive execution sizes partitions by bytes alone and would leave most cores idle. The count
    is the session's shuffle partitions if set, otherwise its default parallelism. It is increased
    if ``size`` rows would exceed the target number of rows per task.
    """
    spark = df.sparkSession
    num_partitions = (
        spark.conf.get(PARTITIONS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    )
    return df.repartition(
        max(int(num_partitions), math.ceil(size / get_rows_per_task(spark))), *key_cols
    )


def ensure_min_parallelism(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition a scan that would use at most half the cores; larger scans are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, *key_cols)
        if df.rdd.getNumPartitions() * 2 <= cores
        else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
