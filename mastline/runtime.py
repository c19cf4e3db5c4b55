"""Spark session setup, library configuration and shared storage for intermediate data."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any, TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

_RUN_FOLDER = f"mastline-{uuid.uuid4().hex}"
_stage_scope: ContextVar[ExitStack | None] = ContextVar("stage_scope", default=None)
_stage_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Multi-step jobs and streaming micro-batches repeatedly generate the same code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # The cost of writing many partitions depends on file count rather than bytes, so avoid coalescing small tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    # Partition discovery needs only a few tasks rather than one per folder.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@dataclass(frozen=True)
class StrategyThreshold:
    """A size threshold at which an operator switches execution strategy. It never affects results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


HOT_KEY_ROWS = StrategyThreshold("spark.mastline.hotKeyRows", 200_000)
TASK_ROWS = StrategyThreshold("spark.mastline.taskRows", 200_000)
CORES = StrategyThreshold("spark.mastline.expectedCores", 8)
BROADCAST_ROWS = StrategyThreshold("spark.mastline.broadcastRows", 1_000_000)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. If ``master`` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("mastline").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def session_settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may do without the setting. It gets a temporary folder that lasts as
    long as the process.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_folder = tempfile.mkdtemp(prefix="mastline-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    sc.setCheckpointDir(f"file://{temp_folder}")
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under this run's subfolder of the shared folder."""
    return f"{get_shared_folder(spark)}/{_RUN_FOLDER}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def run_folder(spark: SparkSession) -> Iterator[None]:
    """Wrap an entire run, deleting its intermediate data and scratch databases on exit."""
    folder = f"{get_shared_folder(spark)}/{_RUN_FOLDER}"
    try:
        yield
    finally:
        _delete_folder(spark, folder)


def get_file_system(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate their lineage by writing them to the shared folder.

    The copy survives executor loss and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "stage")
    if scope := _stage_scope.get():
        scope.callback(_delete_folder, spark, folder)
    rows.write.parquet(folder)
    stage = spark.read.schema(rows.schema).parquet(folder)
    _stage_folders[stage] = folder
    return stage


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return the named aggregate metrics without running a second job."""
    observation = Observation()
    rows = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(rows), observation.get


def release(*stages: DataFrame) -> None:
    """Delete the files backing the given :func:`materialize` results, which must not be read again."""
    for stage in stages:
        _delete_folder(stage.sparkSession, _stage_folders.pop(stage))


@contextmanager
def temporary_stages() -> Iterator[None]:
    """Delete :func:`materialize` output on exit. The wrapped block or function must save all of its results."""
    with ExitStack() as scope:
        scope.callback(_stage_scope.reset, _stage_scope.set(scope))
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def broadcast_if_small(join_side: DataFrame, max_row_count: int) -> DataFrame:
    """Broadcast a join side if its row count is within the threshold; otherwise hint a sort-merge join.

    Intended for exploded DataFrames, whose size the planner underestimates. In the sort-merge
    join, adaptive query execution splits skewed partitions.
    """
    return (
        broadcast(join_side)
        if max_row_count <= BROADCAST_ROWS.of(join_side.sparkSession)
        else join_side.hint("merge")
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, using Arrow so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark action per item concurrently and wait for all results."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def _delete_folder(spark: SparkSession, own_folder: str) -> None:
    fs, path = get_file_system(spark, own_folder)
    fs.delete(path, True)
