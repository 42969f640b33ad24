"""Orchestrate the four nightly jobs from a single, resumable entry point."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from officepulse.functions.dates import to_day
from officepulse.periods import ONE_DAY, REPORTING_PERIOD, RUN_DAY, Period
from officepulse.plans.directory.contacts import (
    RECONCILIATION_TABLES,
    office_reconciliation,
)
from officepulse.plans.email.service_levels import email_sla_extract
from officepulse.plans.exports.ingest import chat_export_ingest
from officepulse.plans.joint.record import JOINT_TABLES, joint_daily_record
from officepulse.sources.delimited import read_delimited
from officepulse.sources.outputs import get_published_path, publish_table
from officepulse.sources.schemas import DAY, NUMBER, TEXT, columns
from officepulse.sources.storage import StoragePath, escape_glob
from officepulse.sources.tables import Source, Tables, open_tables
from officepulse.workspace import resolve_output_folder, run_concurrently

MANIFEST_SCHEMA = columns(
    job_name=TEXT, rows_written=NUMBER, first_day=DAY, last_day=DAY
)


class NightlyJob(NamedTuple):
    """A job's entry point and the location, date column and delimiter of its main output."""

    run: Callable[[SparkSession, Source, str], DataFrame]
    main_output: str
    dated_by: str | None = None
    separator: str = ","


class NightlyRun:
    """A resumable run for one day. Each job publishes to ``<output>/<job name>``.

    A finished job writes a completion marker to ``<output>/runs/<run day>/finished`` and is skipped
    on restart. An interrupted job leaves no partially written output and is rerun.
    """

    def __init__(self, tables: Tables, output: str, run_day: date, first_day: date):
        self._tables = tables.require(*JOINT_TABLES, *RECONCILIATION_TABLES)
        self._spark = tables.spark
        self._output = output
        self._progress = StoragePath(
            self._spark.sparkContext, f"{output}/runs/{run_day}"
        )
        run_joint_record = partial(
            joint_daily_record, period=Period(first_day, run_day - ONE_DAY)
        )
        self._jobs = {
            "chat_export_ingest": NightlyJob(
                chat_export_ingest, "chats", "start_utc", "\t"
            ),
            "email_sla_extract": NightlyJob(email_sla_extract, "emails", "closed_date"),
            "joint_daily_record": NightlyJob(
                run_joint_record, "record", "answered_date"
            ),
            "office_reconciliation": NightlyJob(office_reconciliation, "findings"),
        }

    def unfinished(self) -> list[str]:
        """Return the names of jobs that have no completion marker."""
        return [name for name in self._jobs if not self._record(name).exists()]

    def run(self, names: list[str]) -> None:
        """Run the named jobs concurrently. A failure in one does not stop the others."""
        run_concurrently(self._spark, *(partial(self._run_job, name) for name in names))

    def finish(self) -> DataFrame:
        """Run the remaining jobs and return the manifest, writing it if it does not exist."""
        self.run(self.unfinished())
        manifest_dir = f"{self._progress}/manifest"
        if not StoragePath(
            self._spark.sparkContext, get_published_path(manifest_dir)
        ).exists():
            markers_df = self._spark.read.schema(MANIFEST_SCHEMA).json(
                escape_glob(self._progress / "finished"),
                multiLine=True,
                pathGlobFilter="*.json",
            )
            publish_table(markers_df, manifest_dir)
        return self._spark.read.schema(MANIFEST_SCHEMA).parquet(
            escape_glob(get_published_path(manifest_dir))
        )

    def _record(self, name: str) -> StoragePath:
        return self._progress / f"finished/{name}.json"

    def _run_job(self, name: str) -> None:
        """Run a job, read its output back to compute metrics, and write its completion marker."""
        job = self._jobs[name]
        output_dir = f"{self._output}/{name}"
        schema = job.run(self._spark, self._tables, output_dir).drop("office_id").schema
        path = get_published_path(f"{output_dir}/{job.main_output}")
        event_date = to_day(job.dated_by or lit(None))
        metrics_df = read_delimited(self._spark, path, schema, job.separator).agg(
            count("*").alias("rows_written"),
            F.min(event_date).alias("first_day"),
            F.max(event_date).alias("last_day"),
        )
        self._record(name).create_json(
            {"job_name": name, **metrics_df.first().asDict()}
        )


def run_nightly(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_day: date = RUN_DAY,
    first_day: date = REPORTING_PERIOD.start,
) -> DataFrame:
    """Run the chat ingest, email extract, joint record and reconciliation; return the manifest.

    All sources are validated before anything is written. Rerunning a completed day is a no-op.
    """
    tables = open_tables(spark, source)
    return NightlyRun(
        tables, resolve_output_folder(spark, output), run_day, first_day
    ).finish()
