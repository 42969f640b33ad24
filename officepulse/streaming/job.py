"""Base class and helpers for streaming jobs: startup, recovery and exactly-once batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import ClassVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from officepulse.plans.exports.parsing import EXPORT_FOLDER
from officepulse.sources.drop_folder import UNLIMITED_FILE_AGE, watch_folder
from officepulse.sources.schemas import SCHEMAS
from officepulse.sources.stored import Notes, StoredTable
from officepulse.sources.tables import Tables
from officepulse.workspace import default_setting, parallelism, scratch_for_block

FILES_PER_BATCH = 10_000

Streams = Mapping[str, DataFrame]


class LiveJob(ABC):
    """A job that streams selected columns of its ``feeds`` and uses ``static`` lookup tables.

    Tables and checkpoints are stored under ``output``. A job created later with the same folder
    resumes from those checkpoints, using the static tables as they are at that time.
    """

    feeds: ClassVar[Mapping[str, Sequence[str]]]
    static: ClassVar[tuple[str, ...]] = ()

    def __init__(self, tables: Tables, output: str):
        self.tables = tables.require(*self.static)
        self.spark = tables.spark
        self.output = output

    @abstractmethod
    def writers(self, streams: Streams) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by sink name, given one stream per feed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def source_streams(self, min_batches: int = 1) -> Streams:
        """Return a file stream per feed, sized to split existing files into ``min_batches``."""

        def read_feed(feed: str) -> DataFrame:
            target_files = (
                self._stored_files(feed) // min_batches
                if min_batches > 1
                else FILES_PER_BATCH
            )
            files_per_batch = max(min(target_files, FILES_PER_BATCH), 1)
            if self._is_drop_folder(feed):
                return watch_folder(
                    self.spark, self.tables.landing, EXPORT_FOLDER, files_per_batch
                )
            return watch_table(
                self.spark, feed, self.tables.paths[feed], files_per_batch
            )

        return {feed: read_feed(feed) for feed in self.feeds}

    def can_follow_in(self, num_batches: int) -> bool:
        """Return whether every feed is a drop folder or has enough files for ``num_batches``."""
        return all(
            self._is_drop_folder(f) or self._stored_files(f) >= num_batches
            for f in self.feeds
        )

    def start(self, streams: Streams, **trigger: object) -> list[StreamingQuery]:
        """Start the streaming queries, with a trigger such as ``processingTime="5 minutes"``."""
        streams = {
            feed: streams[feed].select(*columns) for feed, columns in self.feeds.items()
        }
        # A query's shuffle partition count is fixed at its first start and is never coalesced.
        with default_setting(
            self.spark, "spark.sql.shuffle.partitions", parallelism(self.spark)
        ):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.output}/progress/{name}"
                )
                for name, writer in self.writers(streams).items()
            ]

    def catch_up(self, streams: Streams) -> None:
        """Process everything that has arrived since the job last ran, then stop."""
        queries = self.start(streams, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _stored_files(self, feed: str) -> int:
        """Return the number of files available to stream for a feed."""
        if self._is_drop_folder(feed):
            return self.tables.drop_folder(EXPORT_FOLDER).listing.count()
        return len(self.tables[feed].inputFiles()) if feed in self.tables.paths else 0

    def _is_drop_folder(self, feed: str) -> bool:
        return feed == "landing_files" and self.tables.landing is not None


def watch_table(
    spark: SparkSession,
    table_name: str,
    path: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files arriving at ``path``, using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    ).parquet(path)


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream on ``keys``, or on all columns by default.

    Spark would shuffle every duplicate to the single task that holds its state, so each task first
    drops duplicates locally.
    """

    def drop_local_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.Table.from_batches([batch]).group_by(
                batch.column_names, use_threads=False
            )
            yield from grouped.aggregate([]).to_batches()

    return stream.mapInArrow(
        drop_local_duplicates, stream.schema.toNullable()
    ).dropDuplicates(list(keys) or None)


def make_idempotent_batch_writer(
    table: StoredTable, write_fn: Callable[[DataFrame, Notes], None]
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` function that skips a micro-batch already committed to the table.

    Spark replays the last micro-batch on restart. ``write_fn`` must commit the metadata it receives
    together with the rows, so that the batch id is recorded in the table.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = table.notes().get("batch_id", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                "the table is ahead of its progress folder; backfill a new one"
            )
        if batch_id > last_batch_id:
            with scratch_for_block(table.spark):
                write_fn(batch_df, {"batch_id": batch_id})
        else:
            # A replayed batch must still run, so that Spark's state store catches up with the table.
            batch_df.write.format("noop").mode("append").save()

    return write_batch
