"""Shared Spark runtime utilities: scratch storage, checkpointing, size limits and concurrent actions."""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import reduce
from typing import Any, TypeVar
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession

log = logging.getLogger(__name__)

Item = TypeVar("Item")
Result = TypeVar("Result")

BROADCAST_SETTING = "spark.claimsift.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

_MIN_TASK_BYTES = 64 << 10
# Half a typical Parquet row group: with less input per core, most cores would not get an input split.
_FULL_TASK_BYTES = 64 << 20
MAX_CONCURRENT_ACTIONS = 6
_checkpoint_lock = threading.Lock()
# Collects the paths of new checkpoints while a ``CheckpointTracker`` is recording.
_tracked_checkpoints: ContextVar[list | None] = ContextVar("recorded", default=None)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a table or weight matrix that may be broadcast."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    If that is unset, it lies in the warehouse folder, which on a cluster must be on a shared file system.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _checkpoint_lock:
        current_dir = sc.getCheckpointDir()
        if configured_dir and (
            current_dir is None
            or urlparse(configured_dir).path.strip("./") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
            if (
                urlparse(warehouse_dir).scheme == "file"
                and sc.master.partition("[")[0] != "local"
            ):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(f"{warehouse_dir}/_claimsift")
        return sc.getCheckpointDir()


def require_path(path: str | None) -> str:
    """Return ``path`` as a string, rejecting an empty one before Spark resolves it to the working directory."""
    if path is None or not str(path).strip():
        raise ValueError("The path must not be empty")
    return str(path)


def resolve_output_folder(
    spark: SparkSession, out_dir: str | None, job_name: str
) -> str:
    """Return a job's output directory: ``out_dir`` if given, otherwise a unique path under the scratch root."""
    output_path = (
        f"{get_scratch_root(spark)}/{job_name}-{uuid.uuid4().hex[:12]}"
        if out_dir is None
        else require_path(out_dir)
    )
    log.info("%s writes to %s", job_name, output_path)
    return output_path


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def cleanup_shuffle_files(df: DataFrame) -> None:
    """Delete the shuffle files of a DataFrame that was collected or checkpointed and will not be recomputed.

    By default, Spark only cleans them up when garbage collection runs on the driver.
    """
    plan = df._jdf.queryExecution().executedPlan()
    cleaner = df.sparkSession._jsc.sc().cleaner()
    if plan.nodeName() == "AdaptiveSparkPlan" and cleaner.isDefined():
        for shuffle_id in list(plan.context().shuffleIds()):
            cleaner.get().doCleanupShuffle(shuffle_id, False)


class CheckpointTracker:
    """Tracks the checkpoints created by a unit of work, so they can be deleted once they are no longer needed."""

    def __init__(self, spark: SparkSession):
        self._spark, self._folders = spark, []
        if (parent_checkpoints := _tracked_checkpoints.get()) is not None:
            parent_checkpoints.append(self._folders)

    @contextmanager
    def recording(self) -> Iterator[None]:
        """Track checkpoints created in this block, including by concurrent steps, and eagerly free their shuffle files."""
        token = _tracked_checkpoints.set(self._folders)
        try:
            yield
        finally:
            _tracked_checkpoints.reset(token)

    def delete(self) -> None:
        """Delete the tracked checkpoints, including those of nested trackers. They must not be read afterwards."""
        while self._folders:
            entry = self._folders.pop()
            if isinstance(entry, list):
                self._folders.extend(entry)
            else:
                path = self._spark._jvm.org.apache.hadoop.fs.Path(entry)
                path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                    path, True
                )


def materialize_and_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the DataFrame returned by ``build`` and delete its intermediate checkpoints."""
    tracker = CheckpointTracker(spark)
    with tracker.recording():
        rows = build()
    with CheckpointTracker(spark).recording():
        result_df = materialize(rows)
    tracker.delete()
    return result_df


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a reliable checkpoint, which survives executor loss."""
    get_scratch_root(rows.sparkSession)
    # Without fresh attribute IDs, Spark can fail to join a checkpoint with the DataFrame it was derived from.
    source_df = rows.toDF(*rows.columns)
    checkpointed_df = source_df.checkpoint()
    if (checkpoint_paths := _tracked_checkpoints.get()) is not None:
        checkpoint_paths.append(
            checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
        cleanup_shuffle_files(source_df)
    if _estimate_size_bytes(checkpointed_df) < 2**63:
        return checkpointed_df
    # A checkpoint inherits its plan's size estimate, and every join multiplies the estimates. In a loop they soon
    # grow large enough for BigInt arithmetic to stall the planner, so drop an estimate that has become meaningless.
    spark = rows.sparkSession
    jdf = checkpointed_df._jdf
    jdf_without_stats = spark._jsparkSession.internalCreateDataFrame(
        jdf.queryExecution().toRdd(), jdf.schema(), False
    )
    return DataFrame(jdf_without_stats, spark)


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute global aggregates in the same pass."""
    observation = Observation()
    checkpointed_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return checkpointed_df, observation.get


def repartition_if_small(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a small input before expensive per-row work. Large inputs already have enough partitions."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = _estimate_size_bytes(rows)
    num_partitions = min(parallelism, size_bytes // _MIN_TASK_BYTES)
    return (
        rows.repartition(num_partitions, *partition_cols)
        if num_partitions > 1 and size_bytes < parallelism * _FULL_TASK_BYTES
        else rows
    )


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result, raising if it exceeds ``limit`` rows so the driver does not run out of memory."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(f"Found more than {limit} {description}")
    return collected


def submit(
    spark: SparkSession,
    pool: ThreadPoolExecutor,
    action: Callable[..., Result],
    *args: Any,
) -> Future[Result]:
    """Run Spark actions on a thread of ``pool`` that inherits the caller's job group and tags."""
    return pool.submit(
        copy_context().run, inheritable_thread_target(spark)(action), *args
    )


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Apply ``action`` to independent items concurrently, so their Spark jobs can use otherwise idle cores."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [submit(spark, pool, action, item) for item in items]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
