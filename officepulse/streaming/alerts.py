"""Streaming alerts for emails that breach the SLA."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, when
from pyspark.sql.streaming import DataStreamWriter

from officepulse.functions.dates import on_days, to_day, working_days
from officepulse.operators.ranking import last_per_key
from officepulse.periods import RUN_DAY
from officepulse.plans.email.tasks import (
    CASE_LOOKUPS,
    TARGET_DAYS,
    TASK_COLUMNS,
    email_turnaround_days,
    filter_email_tasks,
    is_completed,
    is_waiting,
    with_assignee,
)
from officepulse.sources.stored import Notes, StoredTable
from officepulse.sources.tables import Source, Tables
from officepulse.streaming.backfill import backfill
from officepulse.streaming.job import LiveJob, Streams, make_idempotent_batch_writer
from officepulse.workspace import materialize, materialize_measured

# Any email older than this is past its SLA target, regardless of the weekday it was created on.
_MONITORING_WINDOW = timedelta(days=TARGET_DAYS + 4)


class BreachAlerts(LiveJob):
    """Appends one alert per email that was ``closed_late``, or has become ``overdue``.

    Emails that arrive within the monitoring window are stored in the ``recent`` section. Each
    later SLA check recomputes their age as of ``today()``, unless an update marked them finished.
    """

    feeds = {"tasks": TASK_COLUMNS}
    static = CASE_LOOKUPS

    def __init__(
        self, tables: Tables, output: str, today: Callable[[], date] = lambda: RUN_DAY
    ):
        super().__init__(tables, output)
        self._today = today
        self._table = StoredTable(self.spark, f"{output}/alerts")

    def writers(self, streams: Streams) -> dict[str, DataStreamWriter]:
        """Check each micro-batch, together with the stored recent emails, for SLA breaches."""
        emails = filter_email_tasks(streams["tasks"], self.tables).select(
            col("id").alias("task_id"),
            "user_id",
            to_day("created_at").alias("created_on"),
            (~is_waiting(self.tables)).alias("finished"),
            when(is_completed(self.tables), email_turnaround_days()).alias(
                "closed_age"
            ),
        )
        write_batch = make_idempotent_batch_writer(self._table, self._review)
        return {
            "alerts": emails.dropna(subset=["created_on"]).writeStream.foreachBatch(
                write_batch
            )
        }

    def catch_up(self, streams: Streams) -> None:
        """Process available data, and recheck recent emails even on days with no new rows."""
        super().catch_up(streams)
        if self._table.exists() and self._reviewed_on() < self._today():
            self._review(self._table.read("recent").limit(0), {})

    def read(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self._table.read().drop("created_on")

    def _reviewed_on(self) -> date:
        return date.fromisoformat(self._table.notes()["reviewed_on"])

    def _review(self, batch_df: DataFrame, notes: Notes) -> None:
        today = self._today()
        created_on = col("created_on")
        is_finished = col("finished")
        emails = batch_df = materialize(batch_df.distinct(), self.spark)
        if self._table.exists():
            recent = self._table.read("recent").filter(
                created_on >= self._reviewed_on() - _MONITORING_WINDOW
            )
            emails = batch_df.unionByName(recent)
        current_age = working_days(created_on, lit(today))
        breaches, metrics = materialize_measured(
            last_per_key(emails, ["task_id"], "finished", "closed_age")
            .withColumn("alert", when(is_finished, "closed_late").otherwise("overdue"))
            .withColumn(
                "age_days", when(~is_finished, current_age).otherwise(col("closed_age"))
            )
            .filter(col("age_days") > TARGET_DAYS),
            days=collect_set(created_on),
        )
        if self._table.exists():
            existing_alerts = self._table.read().filter(
                on_days(created_on, metrics["days"])
            )
            breaches = breaches.join(existing_alerts, "task_id", "left_anti")
        alerts = with_assignee(breaches, self.tables)
        self._table.append(
            alerts.select(
                "task_id", "alert", "age_days", "member_number", "created_on"
            ),
            {**notes, "reviewed_on": today},
            recent=batch_df.filter(created_on >= today - _MONITORING_WINDOW),
        )


def stream_sla_breach_alerts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Return one alert per email that was closed late, or is still open past four working days.

    Backfills the streaming job :class:`BreachAlerts`.
    """
    return backfill(BreachAlerts, spark, source, output, today=lambda: run_day)
