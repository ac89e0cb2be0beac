"""Runtime utilities for multi-step jobs: scratch space, snapshots and task sizing.

Iterative algorithms truncate lineage by writing a Parquet *snapshot* to the shared directory set
in ``spark.checkpoint.dir``. A snapshot survives executor loss, gives the optimizer accurate size
statistics for broadcast decisions, and collects loop-control metrics in the job that writes it.
"""

from __future__ import annotations

import math
import tempfile
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from knotwork.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"
TASK_EDGES = "spark.knotwork.taskEdges"
DEFAULT_TASK_EDGES = 1_000_000
_EVENT_SECONDS = 20
_INPUT_BYTES_PER_FILE = 4 << 20
_MERGING = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)

_scoped_paths: ContextVar[list[str] | None] = ContextVar("scoped_paths", default=None)


def get_max_edges_per_task(spark: SparkSession) -> int:
    """Return the maximum number of edges that a single task may hold in memory."""
    return int(spark.conf.get(TASK_EDGES, str(DEFAULT_TASK_EDGES)))


def compute_num_tasks(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Return a task count that uses every core and averages at most ``rows_per_task`` rows."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / rows_per_task))


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the session's shared checkpoint directory."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors can reach."
            )
        root = _get_local_scratch_dir().name
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


@cache
def _get_local_scratch_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch directory for local sessions. It is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="knotwork-", ignore_cleanup_errors=True)


def write_measured(
    frame: DataFrame, path: str, *partition_by: str, **metrics: Column
) -> dict[str, Any]:
    """Write a new Parquet directory; return the ``rows`` count and metrics from the same job."""
    observation = Observation()
    aggs = [
        F.expr("count(*) AS rows"),
        *(metric.alias(name) for name, metric in metrics.items()),
    ]
    frame.observe(observation, *aggs).write.parquet(
        path, partitionBy=list(partition_by) or None
    )
    # Observed metrics arrive as a listener event, which an overloaded session may drop.
    future = observation._jo.future()
    deadline = time.monotonic() + _EVENT_SECONDS
    while time.monotonic() < deadline:
        if future.isCompleted():
            return observation.get
        time.sleep(0.002)
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .agg(*aggs)
        .first()
        .asDict()
    )


@dataclass(frozen=True)
class Snapshot:
    """A DataFrame written to shared scratch space, with the metrics collected during the write."""

    frame: DataFrame
    rows: int
    metrics: dict[str, Any]
    _path: str

    def release(self) -> None:
        """Delete the snapshot's files. ``frame`` must not be read afterwards."""
        files.remove(self.frame.sparkSession, self._path)


def snapshot(
    frame: DataFrame, session: SparkSession | None = None, **metrics: Column
) -> Snapshot:
    """Materialize ``frame`` and truncate its lineage, reading it back with ``session`` if given."""
    spark = session or frame.sparkSession
    path = new_scratch_path(spark, "snapshot")
    if (tracked_paths := _scoped_paths.get()) is not None:
        tracked_paths.append(path)
    observed = write_measured(frame, path, **metrics)
    return Snapshot(
        spark.read.schema(frame.schema).parquet(path), observed["rows"], observed, path
    )


def coalesce_for_write(frame: DataFrame) -> DataFrame:
    """Repartition ``frame`` by input size, where needed, to avoid writing many small files.

    Without adaptive partition coalescing, Spark writes one file per partition, however small.
    Each file costs writer buffers and, on a local disk, executor child processes. The shuffle
    happens after the rows are computed, so upstream parallelism is unchanged.
    """
    spark = frame.sparkSession
    if all(spark.conf.get(key).lower() == "true" for key in _MERGING):
        return frame
    max_files = int(spark.conf.get("spark.sql.shuffle.partitions")) // 4
    num_bytes = 0
    for path in frame.inputFiles():
        num_bytes += files.size(spark, path)
        if compute_num_tasks(spark, num_bytes, _INPUT_BYTES_PER_FILE) > max_files:
            return frame
    return (
        frame.repartition(compute_num_tasks(spark, num_bytes, _INPUT_BYTES_PER_FILE))
        if num_bytes
        else frame
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Snapshot ``frame`` so that it can be reused without recomputation."""
    return snapshot(frame).frame


@dataclass(frozen=True)
class BucketedTable:
    """A scratch table bucketed by ``keys``, so joins and aggregations on them avoid a shuffle."""

    spark: SparkSession
    name: str
    keys: Sequence[str]
    buckets: int

    def read(self) -> DataFrame:
        """Return all rows written so far."""
        return self.spark.table(self.name)

    def append(self, rows: DataFrame) -> None:
        """Append ``rows``, whose columns must match the table's by position."""
        rows.repartition(self.buckets, *self.keys).write.insertInto(self.name)


@contextmanager
def temp_bucketed_table(
    frame: DataFrame, keys: Sequence[str], buckets: int
) -> Iterator[BucketedTable]:
    """Save ``frame`` as a temporary bucketed table that is dropped on exit.

    Plain files carry no bucketing metadata, so the table is registered in the session catalog.
    """
    spark = frame.sparkSession
    name = f"knotwork_{uuid.uuid4().hex}"
    path = files.qualify_path(spark, new_scratch_path(spark, "buckets"))
    try:
        writer = frame.repartition(buckets, *keys).write.bucketBy(buckets, *keys)
        writer.saveAsTable(name, format="parquet", path=path)
        yield BucketedTable(spark, name, keys, buckets)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        files.remove(spark, path)


@contextmanager
def snapshot_scope(spark: SparkSession) -> Iterator[None]:
    """Track the snapshots created inside the block and delete them on exit.

    Jobs and micro-batches run in a scope and save their outputs, so scratch usage stays bounded.
    """
    tracked_paths: list[str] = []
    token = _scoped_paths.set(tracked_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in tracked_paths:
            files.remove(spark, path)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [pool.submit(copy_context().run, wrap_target(step)) for step in steps]
        return [future.result() for future in futures]
