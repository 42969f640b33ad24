"""Drills that replay a sequence of job runs on real data and storage and return the stored result.

The result must match that of a single uninterrupted run. Use a new ``output`` folder for each drill.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from officepulse.functions.answers import ANSWER_WIDTHS
from officepulse.operators.shaping import union_by_name
from officepulse.periods import (
    FIRST_INGEST_CUTOFF,
    PREVIOUS_RUN_DAY,
    REPORTING_PERIOD,
    RUN_DAY,
)
from officepulse.plans.exports.incremental import IncrementalExportTable
from officepulse.plans.exports.parsing import (
    EXPORT_FOLDER,
    EXPORT_TABLES,
    TIME_ERROR_REASONS,
)
from officepulse.plans.joint.feeds import filter_feeds, is_loaded_by
from officepulse.plans.joint.nightly import NightlyRun, run_nightly
from officepulse.plans.joint.record import JOINT_TABLES
from officepulse.plans.joint.refresh import refresh_joint_record
from officepulse.sources.tables import Source, open_tables
from officepulse.workspace import resolve_output_folder


def chat_ingest_resume(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    first_cutoff: date = FIRST_INGEST_CUTOFF,
) -> DataFrame:
    """Ingest the exports in two runs, interrupting and restarting the second.

    The first run ingests files that arrived before ``first_cutoff``. The second is interrupted at
    the worst-case point: after writing its rows but before marking its files as processed.
    """
    tables = open_tables(spark, source, *EXPORT_TABLES)
    exports = tables.drop_folder(EXPORT_FOLDER)
    folder = resolve_output_folder(spark, output)
    IncrementalExportTable(spark, folder, tables.rules).ingest(
        exports, arrived_before=first_cutoff
    )
    next(
        IncrementalExportTable(spark, folder, tables.rules).write_batches(exports), None
    )
    restarted_table = IncrementalExportTable(spark, folder, tables.rules)
    restarted_table.ingest(exports)
    return restarted_table.chats().select(
        "file_path", "record_no", "run_no", "engagement_id", "start_utc", *ANSWER_WIDTHS
    )


def export_quarantine_replay(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    first_layouts: int = 1,
) -> DataFrame:
    """Ingest exports with a subset of timestamp formats, then retry quarantined records with all.

    Return every stored record with its ``outcome``: ``accepted`` on the first attempt,
    ``recovered`` by the retry, or still ``quarantined``.
    """
    tables = open_tables(spark, source, *EXPORT_TABLES)
    folder = resolve_output_folder(spark, output)
    rules = tables.rules
    initial_rules = replace(rules, time_layouts=rules.time_layouts[:first_layouts])
    IncrementalExportTable(spark, folder, initial_rules).ingest(
        tables.drop_folder(EXPORT_FOLDER)
    )
    export_table = IncrementalExportTable(spark, folder, rules)
    export_table.retry_quarantine()
    outcome = when(col("run_no") == 1, "accepted").otherwise("recovered")
    return union_by_name(
        export_table.chats().withColumn("outcome", outcome),
        export_table.quarantine()
        .filter("record_no > 0")
        .withColumn("outcome", lit("quarantined")),
    ).select(
        "file_path",
        "record_no",
        "outcome",
        "engagement_id",
        *TIME_ERROR_REASONS,
        *ANSWER_WIDTHS,
    )


def joint_record_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    first_run_day: date = PREVIOUS_RUN_DAY,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Store the joint record as of ``first_run_day``, then refresh it for ``run_day``."""
    tables = open_tables(spark, source, *JOINT_TABLES)
    folder = resolve_output_folder(spark, output)
    first_run_tables = filter_feeds(tables, is_loaded_by(first_run_day))
    refresh_joint_record(spark, first_run_tables, folder, first_run_day)
    return refresh_joint_record(spark, tables, folder, run_day)


def nightly_reporting_run(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_day: date = RUN_DAY,
    stop_after: int = 2,
) -> DataFrame:
    """Interrupt the nightly run after ``stop_after`` jobs, resume it, and return its manifest."""
    tables = open_tables(spark, source)
    folder = resolve_output_folder(spark, output)
    interrupted_run = NightlyRun(tables, folder, run_day, REPORTING_PERIOD.start)
    interrupted_run.run(interrupted_run.unfinished()[:stop_after])
    return run_nightly(spark, tables, folder, run_day)
