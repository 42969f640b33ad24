"""Scratch space on shared storage, and helpers for running a job's Spark actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from pathlib import Path
from typing import Any, TypeVar
from weakref import WeakKeyDictionary

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from officepulse.sources.storage import StoragePath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Result = TypeVar("Result")

_block_folder: ContextVar[StoragePath | None] = ContextVar("block_folder", default=None)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new path under ``spark.checkpoint.dir`` that lasts until the application ends."""
    return f"{_block_folder.get() or _scratch_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_for_block(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch space that this thread allocated inside the ``with`` block."""
    with _scratch_root(spark).short_lived_child("block") as folder:
        token = _block_folder.set(folder)
        try:
            yield
        finally:
            _block_folder.reset(token)


def _scratch_root(spark: SparkSession) -> StoragePath:
    """Return the application's scratch root. The shared folder is optional only in local mode.

    On a cluster, a node's local temporary folder is not visible to the other executors and is lost
    if the node fails.
    """
    shared = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared = f"file:{Path(tempfile.gettempdir()).as_posix()}"
    return _application_folder(spark.sparkContext, shared)


@cache
def _application_folder(context: SparkContext, shared: str) -> StoragePath:
    return StoragePath(context, shared).make_temporary_child("officepulse")


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a new scratch folder."""
    return str(output) if output is not None else scratch_folder(spark, "output")


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to shared scratch space and read them back, using ``spark`` if given.

    The result survives executor loss, has no lineage, and gives the optimizer accurate size
    statistics, so later joins broadcast it only when it really is small.
    """
    spark = spark or rows.sparkSession
    path = scratch_folder(spark, "rows")
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete :func:`materialize` results that will not be read again; ignore other DataFrames."""
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            StoragePath(df.sparkSession.sparkContext, path).remove_scratch()


def materialize_measured(
    rows: DataFrame, spark: SparkSession | None = None, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and collect the named aggregate metrics in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed, spark), observation.get


def parallelism(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, or the number of cores if unset."""
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured) if configured else spark.sparkContext.defaultParallelism


def repartition_for_explode(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``rows``, by ``keys`` if given, before a step that multiplies the row count.

    Adaptive query execution sizes tasks by their input, so it would run that step in too few tasks.
    """
    return rows.repartition(parallelism(rows.sparkSession), *keys)


def ensure_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan with far fewer files than cores, before expensive per-row processing.

    A large table already has enough files to use every core, and is returned unchanged.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores, *keys)
        if 0 < len(rows.inputFiles()) < cores // 2
        else rows
    )


@contextmanager
def default_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Set a Spark config value for the duration of the block, unless it is already set."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.unset(name)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap file listing parallelism in the block, as Spark would otherwise run one task per path."""
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return default_setting(spark, config_key, parallelism(spark))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        thread_targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]
