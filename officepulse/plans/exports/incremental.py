"""Incremental loads and upserts of chat exports."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit, max_by, struct, when

from officepulse.functions.answers import clean_answer
from officepulse.functions.dates import timestamp_ntz_literal
from officepulse.operators.joins import skew_aware_join
from officepulse.operators.shaping import conform_to_schema, union_by_name
from officepulse.periods import start_of_day
from officepulse.plans.chat.archive import get_latest_chats
from officepulse.plans.exports.parsing import (
    EXPORT_FOLDER,
    EXPORT_TABLES,
    ParsedExports,
)
from officepulse.rules import ReportRules
from officepulse.sources.drop_folder import DropFolder
from officepulse.sources.records import TextFiles
from officepulse.sources.stored import Commit, Notes, StoredTable
from officepulse.sources.tables import Source, open_tables
from officepulse.workspace import materialize, resolve_output_folder, run_concurrently

FILES_PER_COMMIT = 20_000

_RECORD_KEY = ["file_path", "record_no"]


class IncrementalExportTable:
    """A cleaned chat table that ingests each export file exactly once.

    Each batch commits its chats, quarantined records and processed file list atomically, so an
    interrupted run never leaves a batch partially ingested.
    """

    def __init__(self, spark: SparkSession, output: str, rules: ReportRules):
        self.table = StoredTable(spark, f"{output}/ingested_chats")
        self._rules = rules

    def chats(self) -> DataFrame:
        """Return the cleaned chats with their ``file_path``, ``record_no`` and ``run_no``."""
        return self.table.read()

    def files(self) -> DataFrame:
        """Return the processed files, whether read or rejected."""
        return self.table.read("files")

    def quarantine(self) -> DataFrame:
        """Return rejected files and invalid records from all runs, excluding recovered records.

        The table is append-only, so a recovered record is marked by a tombstone with a null reason.
        """
        entries = self.table.read("quarantine")
        tombstones = entries.filter(isnull("reason")).select(*_RECORD_KEY)
        return entries.dropna(subset=["reason"]).join(
            tombstones, _RECORD_KEY, "left_anti"
        )

    def ingest(self, folder: DropFolder, arrived_before: date | None = None) -> None:
        """Ingest pending files without reopening those already processed."""
        for commit_batch in self.write_batches(folder, arrived_before):
            commit_batch()

    def write_batches(
        self,
        folder: DropFolder,
        arrived_before: date | None = None,
        files_per_commit: int = FILES_PER_COMMIT,
    ) -> Iterator[Callable[[], None]]:
        """Stage new files in batches, yielding a commit callback for each batch."""
        has_more = True
        while has_more:
            pending_files = self._waiting(folder, arrived_before).take(
                files_per_commit + 1
            )
            if not pending_files and self.table.exists():
                return
            has_more = len(pending_files) > files_per_commit
            files = folder.read_only(pending_files[:files_per_commit])
            yield partial(
                self.table.commit,
                self._stage(files, {} if has_more else self._run_ended()),
            )

    def append(self, files: TextFiles, metadata: Notes) -> None:
        """Ingest ``files`` as a single run. The caller must ensure they are new."""
        self.table.commit(self._stage(files, {**metadata, **self._run_ended()}))

    def retry_quarantine(self) -> None:
        """Move quarantined records that pass the current rules to the chat table in one commit.

        No export file is opened. If no record passes, nothing is written.
        """
        revalidated = ParsedExports.from_quarantine(
            self.quarantine(), self._rules
        ).cleaned()
        recovered = materialize(revalidated.chats(*_RECORD_KEY, self._this_run()))
        if not recovered.isEmpty():
            tombstones = conform_to_schema(
                recovered.select(*_RECORD_KEY), self.quarantine().schema
            )
            empty_file_list = self.files().limit(0)
            self.table.append(
                recovered,
                self._run_ended(),
                files=empty_file_list,
                quarantine=tombstones,
            )

    def _stage(self, files: TextFiles, metadata: Notes) -> Commit:
        exports = ParsedExports.from_files(files, self._rules).cleaned().stored()
        return self.table.stage(
            exports.chats(*_RECORD_KEY, self._this_run()),
            metadata,
            files=exports.files().select("*", self._this_run()),
            quarantine=exports.quarantine(),
        )

    def _run_ended(self) -> Notes:
        return {"finished_runs": self.table.notes().get("finished_runs", 0) + 1}

    def _this_run(self) -> Column:
        return lit(self._run_ended()["finished_runs"]).alias("run_no")

    def _waiting(self, folder: DropFolder, arrived_before: date | None) -> DataFrame:
        listing = folder.listing
        if arrived_before is not None:
            listing = listing.filter(
                col("modified_at") < timestamp_ntz_literal(start_of_day(arrived_before))
            )
        if self.table.exists():
            listing = listing.join(self.files(), "file_path", "left_anti")
        return listing.orderBy("file_path")


def ingest_new_exports(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Append chats from newly arrived export files to ``<output>/ingested_chats``."""
    tables = open_tables(spark, source, *EXPORT_TABLES)
    export_table = IncrementalExportTable(
        spark, resolve_output_folder(spark, output), tables.rules
    )
    export_table.ingest(tables.drop_folder(EXPORT_FOLDER))
    return export_table.chats()


def chat_archive_upsert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert exported chats into ``<output>/chat_archive``, keeping each chat's latest version.

    A new archive is seeded from ``chat_records``. An exported chat replaces the archived one;
    exports are deduplicated by latest file arrival, then greatest path, then highest record number.
    Updates and inserts share one commit. Rows without an engagement id are written to the
    archive's ``set_aside`` section.
    """
    tables = open_tables(spark, source, "chat_records", *EXPORT_TABLES)
    archive = StoredTable(spark, f"{resolve_output_folder(spark, output)}/chat_archive")
    rating = clean_answer("overall_experience", tables.rules)
    value_columns = ("start_utc", "visitor_id", "skill", "agent_group", rating)
    archive_defaults = {"file_path": lit(None).cast("string"), "outcome": lit("kept")}

    def read_exports() -> DataFrame:
        folder = tables.drop_folder(EXPORT_FOLDER)
        accepted = ParsedExports.from_files(folder.read(), tables.rules).accepted()
        chats = accepted.select(
            "engagement_id", *value_columns, "file_path", "record_no"
        )
        arrival_times = folder.listing.select("file_path", "modified_at")
        return materialize(skew_aware_join(chats, arrival_times, "file_path"))

    def read_archive() -> DataFrame:
        if not archive.exists():
            archive.replace(
                get_latest_chats(tables, *value_columns)
                .drop("pk_id")
                .withColumns(archive_defaults)
            )
        return archive.read().withColumns(archive_defaults)

    exported, archived = run_concurrently(spark, read_exports, read_archive)
    null_key_records = union_by_name(
        exported,
        tables["chat_records"].select("pk_id", "engagement_id", *value_columns),
    ).filter(isnull("engagement_id"))
    archive.replace(_merge_latest_chats(archived, exported), set_aside=null_key_records)
    return archive.read()


def _merge_latest_chats(archived: DataFrame, exported: DataFrame) -> DataFrame:
    """Select the latest version of each chat in a single aggregation.

    Archived rows have a null arrival time, so they sort before any exported version.
    """
    versions = union_by_name(archived, exported.dropna(subset=["engagement_id"]))
    payload = struct(
        *(c for c in archived.columns if c not in ("engagement_id", "outcome"))
    )
    outcome = (
        when(count("file_path") == 0, "kept")
        .when(count("outcome") > 0, "updated")
        .otherwise("inserted")
    )
    latest = max_by(payload, struct("modified_at", "file_path", "record_no"))
    merged = versions.groupBy("engagement_id").agg(
        latest.alias("chat"), outcome.alias("outcome")
    )
    return merged.select("engagement_id", "chat.*", "outcome")
