"""Backfill a new streaming job by replaying entire source tables through it."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from officepulse.functions.dates import timestamp_ntz_literal
from officepulse.sources.storage import StoragePath
from officepulse.sources.tables import Source, Tables, open_tables
from officepulse.streaming.job import LiveJob, Streams, watch_table
from officepulse.workspace import (
    resolve_output_folder,
    run_concurrently,
    scratch_folder,
    ensure_parallelism,
)

MIN_BATCHES = 3


def backfill(
    job_class: type[LiveJob],
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    min_batches: int = MIN_BATCHES,
    **job_options: object,
) -> DataFrame:
    """Replay a job's feeds in at least ``min_batches`` micro-batches and return its output table.

    If every feed has enough files, they are streamed in place and the job can later resume from
    its checkpoint. Otherwise the feeds are copied into batches by arrival time, and the job is
    restarted between batches, as in scheduled runs. ``output`` must be a new folder.
    """
    tables = open_tables(spark, source, *job_class.feeds, *job_class.static)
    folder = resolve_output_folder(spark, output)
    if StoragePath(spark.sparkContext, f"{folder}/progress").exists():
        raise FileExistsError(f"a live job has already run in {folder}")
    create_job = partial(job_class, tables, folder, **job_options)
    if create_job().can_follow_in(max(min_batches, 2)):
        runs = [create_job().source_streams(min_batches)]
    else:
        runs = _replay_in_batches(tables, job_class, min_batches)
    for streams in runs:
        create_job().catch_up(streams)
    return create_job().read()


def _replay_in_batches(
    tables: Tables, job_class: type[LiveJob], count: int
) -> Iterator[Streams]:
    """Yield the feed streams ``count`` times, adding one batch to their source folders each time."""
    spark, feeds = tables.spark, job_class.feeds
    root = StoragePath(spark.sparkContext, scratch_folder(spark, "feeds"))
    split_actions = (
        partial(_split, tables[f], feeds[f], f"{root}/due/{f}", count) for f in feeds
    )
    run_concurrently(spark, *split_actions)
    for index in range(count):
        for feed in feeds:
            (root / f"due/{feed}/instalment={index}").rename(
                root / f"arrived/{feed}/{index}"
            )
        yield {
            feed: watch_table(spark, feed, f"{root}/arrived/{feed}/*") for feed in feeds
        }


def _split(rows: DataFrame, columns: Sequence[str], folder: str, count: int) -> None:
    """Write ``rows`` to ``count`` numbered partition folders, bucketed by arrival time."""
    arrival_ts = col("loaded_at" if "loaded_at" in rows.columns else "modified_at")
    min_ts, max_ts = rows.agg(F.min(arrival_ts), F.max(arrival_ts)).first()
    min_ts, max_ts = min_ts or datetime.max, max_ts or datetime.max
    cutoffs = (min_ts + (max_ts - min_ts) * index / count for index in range(1, count))
    cutoff_flags = (
        when(arrival_ts >= timestamp_ntz_literal(cutoff), 1).otherwise(0)
        for cutoff in cutoffs
    )
    bucketed_df = rows.select(*columns, sum(cutoff_flags, lit(0)).alias("instalment"))
    if "file_text" in columns:
        bucketed_df = ensure_parallelism(bucketed_df, "file_path")
    bucketed_df.write.partitionBy("instalment").parquet(folder)
    written_partitions = StoragePath(
        rows.sparkSession.sparkContext, folder
    ).subfolders()
    for missing_partition in {f"instalment={index}" for index in range(count)} - set(
        written_partitions
    ):
        rows.select(*columns).limit(0).write.parquet(f"{folder}/{missing_partition}")
