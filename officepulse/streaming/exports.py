"""Streaming ingestion of chat export files."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from officepulse.plans.exports.incremental import IncrementalExportTable
from officepulse.plans.exports.parsing import EXPORT_FOLDER
from officepulse.sources.drop_folder import is_direct_child
from officepulse.sources.records import TextFiles
from officepulse.sources.stored import Notes
from officepulse.sources.tables import Source, Tables
from officepulse.streaming.backfill import backfill
from officepulse.streaming.job import LiveJob, Streams, make_idempotent_batch_writer
from officepulse.workspace import scratch_for_block


class ExportIngest(LiveJob):
    """Appends the cleaned chats from each new export file exactly once.

    The feed has ``file_path`` and ``file_text``, or only paths when watching a landing folder.
    Each file is parsed using its own header, so new columns do not require a restart.
    """

    feeds = {"landing_files": ("file_path", "file_text")}
    static = ("report_rules",)

    def __init__(self, tables: Tables, output: str):
        super().__init__(tables, output)
        self._ledger = IncrementalExportTable(self.spark, output, self.tables.rules)
        if tables.landing is not None:
            self.feeds = {"landing_files": ("file_path",)}

    def writers(self, streams: Streams) -> dict[str, DataStreamWriter]:
        """Write each micro-batch's chats, quarantined records and file list in a single commit."""
        files = streams["landing_files"].filter(
            is_direct_child(col("file_path"), EXPORT_FOLDER)
        )
        ingest_texts = make_idempotent_batch_writer(
            self._ledger.table, self._take_texts
        )
        write_batch = ingest_texts if self.tables.landing is None else self._take_paths
        return {"exports": files.writeStream.foreachBatch(write_batch)}

    def read(self) -> DataFrame:
        """Return the cleaned chats ingested so far, each with its source file."""
        return self._ledger.chats().drop("record_no", "run_no")

    def quarantine(self) -> DataFrame:
        """Return the rejected files and bad records quarantined so far."""
        return self._ledger.quarantine()

    def _take_texts(self, files: DataFrame, notes: Notes) -> None:
        self._ledger.append(TextFiles(files), notes)

    def _take_paths(self, batch_df: DataFrame, batch_id: int) -> None:
        """Ingest the files with the batch reader, adding the empty files that the stream omits.

        Files already ingested are skipped, so replaying a micro-batch is idempotent.
        """
        with scratch_for_block(self.spark):
            folder = self.tables.drop_folder(EXPORT_FOLDER)
            batch_files = folder.listing.filter("size > 0").join(
                batch_df, "file_path", "left_semi"
            )
            empty_files = folder.listing.filter("size = 0")
            self._ledger.ingest(
                replace(folder, entries=batch_files.unionByName(empty_files))
            )


def stream_chat_export_ingest(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return the cleaned chats from all export files, ingesting each file once as it arrives.

    Backfills the streaming job :class:`ExportIngest`.
    """
    return backfill(ExportIngest, spark, source, output)
