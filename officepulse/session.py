"""Spark session configuration for the CLI."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let AQE split skewed join partitions at runtime, even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Reports are mostly zeros, so 1 MB of shuffle data holds many rows and is worth parallelizing.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Sorts, aggregations and broadcasts allocate whole memory pages (up to 64 MB by default), which
    # adds GC pressure. With 4 MB pages, a task can still address 32 GB.
    "spark.buffer.pageSize": "4m",
    # Export files are small; the default would pack only about 30 of them into each task.
    "spark.sql.files.openCostInBytes": "512k",
    # Wide reports are planned much faster without capturing a stack trace for every column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark regenerates the plan description after every stage, listing all columns by default.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # All sessions run the same code, so generated classes need no per-session class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    # Streaming jobs never drop late rows, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``.

    Results do not depend on these settings, so any other session works too.
    """
    builder = SparkSession.builder.appName("officepulse")
    if master is not None:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
