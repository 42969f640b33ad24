"""Streaming daily totals.

These measures are additive, so each micro-batch is aggregated with the batch report logic and added
to the stored totals for its days. Spark's state store holds only the task ids for deduplication.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Collection
from datetime import date
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit
from pyspark.sql.streaming import DataStreamWriter

from officepulse.functions.dates import to_day
from officepulse.functions.statistics import totals
from officepulse.operators.shaping import conform_to_schema, union_by_name
from officepulse.operators.validity import join_valid_on
from officepulse.plans.directory.groups import GROUP_TABLES, group_claims
from officepulse.plans.email.service_levels import closed_date, service_flags
from officepulse.plans.email.tasks import (
    CASE_LOOKUPS,
    TASK_COLUMNS,
    filter_email_tasks,
    has_valid_office_code,
    is_completed,
    with_assignee,
)
from officepulse.plans.joint.feeds import FEED_DATE_COLUMNS
from officepulse.plans.joint.record import OFFICE_DAY, office_activity
from officepulse.plans.phone.calls import (
    CALL_MEASURES,
    PHONE_COLUMNS,
    attribute_calls_to_offices,
    headline_calls,
)
from officepulse.sources.schemas import SCHEMAS
from officepulse.sources.stored import KeyedTable, Notes
from officepulse.sources.tables import Source, Tables
from officepulse.streaming.backfill import backfill
from officepulse.streaming.job import (
    LiveJob,
    Streams,
    deduplicate_stream,
    make_idempotent_batch_writer,
)
from officepulse.workspace import materialize_measured

CHAT_COLUMNS = ("chat_date", "lca", "source_view", "chats")


class DailyTotals(LiveJob):
    """Maintains totals grouped by ``keys`` in ``<output>/totals``. The first key is the date."""

    keys: ClassVar[tuple[str, ...]]

    def __init__(self, tables: Tables, output: str):
        super().__init__(tables, output)
        self._table = KeyedTable(self.spark, f"{output}/totals", self.keys)

    @abstractmethod
    def increments(self, batch: Tables, days: Collection[date]) -> DataFrame:
        """Return increments per key. The batch's feeds hold only new rows, dated on ``days``."""

    def writers(self, streams: Streams) -> dict[str, DataStreamWriter]:
        """Union the feeds into one stream, so that the table has a single writer."""
        combined = union_by_name(
            *(self._new_rows(feed, streams[feed]) for feed in self.feeds)
        )
        return {
            "totals": combined.writeStream.foreachBatch(
                make_idempotent_batch_writer(self._table, self._add)
            )
        }

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self._table.read()

    def _new_rows(self, feed: str, stream: DataFrame) -> DataFrame:
        """Tag rows with feed and day. Deduplicate tasks across batches, but not phone or chat rows."""
        valid_df = stream.dropna(subset=[FEED_DATE_COLUMNS[feed]])
        if feed == "tasks":
            emails = filter_email_tasks(valid_df, self.tables).filter(
                is_completed(self.tables)
            )
            valid_df = deduplicate_stream(emails, "id")
        return valid_df.withColumns(
            {"feed": lit(feed), "day": to_day(FEED_DATE_COLUMNS[feed])}
        )

    def _add(self, batch_df: DataFrame, notes: Notes) -> None:
        if "tasks" in self.feeds:
            # A stateful micro-batch must be evaluated only once, and its own session has AQE disabled.
            batch_df, metrics = materialize_measured(
                batch_df, self.spark, days=collect_set("day")
            )
            days = metrics["days"]
        else:
            days = [row.day for row in batch_df.select("day").distinct().collect()]
        feeds = {
            f: conform_to_schema(batch_df.filter(col("feed") == f), SCHEMAS[f])
            for f in self.feeds
        }
        self._table.add(
            self.increments(self.tables.replacing(**feeds), days), days, notes
        )


class JointActivity(DailyTotals):
    """Daily headline calls, emails and chats per office, from all three feeds."""

    feeds = {
        "phone_daily": PHONE_COLUMNS,
        "chat_daily": CHAT_COLUMNS,
        "tasks": TASK_COLUMNS,
    }
    static = ("offices", "report_rules", *CASE_LOOKUPS)
    keys = ("answered_date", "office_id")

    def increments(self, batch: Tables, days: Collection[date]) -> DataFrame:
        """Attribute the batch's activity to offices, using the joint record's rules."""
        activity = office_activity(batch)
        return activity.select(
            *OFFICE_DAY, *headline_calls(), "no_of_emails", "no_of_chats"
        )


class GroupCalls(DailyTotals):
    """The eight daily call counts per service group, using membership as of the call date."""

    feeds = {"phone_daily": PHONE_COLUMNS}
    static = GROUP_TABLES
    keys = ("answered_date", "service_group")

    def increments(self, batch: Tables, days: Collection[date]) -> DataFrame:
        """Attribute calls to offices, then roll them up to service groups."""
        calls = attribute_calls_to_offices(batch)
        groups = group_claims(batch, days)
        calls_with_group = join_valid_on(calls, groups, ["office_id"], "answered_date")
        return calls_with_group.groupBy(*self.keys).agg(*totals(CALL_MEASURES))


class EmailServiceLevels(DailyTotals):
    """Daily total and within-SLA email counts per office code, deduplicated by task."""

    feeds = {"tasks": TASK_COLUMNS}
    static = CASE_LOOKUPS
    keys = ("closed_date", "member_number")

    def increments(self, batch: Tables, days: Collection[date]) -> DataFrame:
        """Aggregate the new emails whose assignee has a valid office code."""
        per_user = (
            batch["tasks"]
            .select("user_id", closed_date(), *service_flags())
            .groupBy("user_id", "closed_date")
            .agg(
                count("*").alias("emails"),
                F.sum("responses_under_4_days").alias("in_four_days"),
                F.sum("responses_under_2_days").alias("in_two_days"),
            )
        )
        valid_df = with_assignee(per_user, batch).filter(has_valid_office_code(batch))
        return valid_df.groupBy(*self.keys).agg(
            *totals(["emails", "in_four_days", "in_two_days"])
        )


def stream_joint_activity(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return headline calls, emails and chats per office and active day, from three feeds.

    Backfills the streaming job :class:`JointActivity`.
    """
    return backfill(JointActivity, spark, source, output)


def stream_group_calls(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return the eight daily call counts per service group, using membership as of the call date.

    Backfills the streaming job :class:`GroupCalls`.
    """
    return backfill(GroupCalls, spark, source, output)


def stream_email_sla_daily(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return daily total and within-SLA email counts per office code, deduplicated by task.

    Backfills the streaming job :class:`EmailServiceLevels`.
    """
    return backfill(EmailServiceLevels, spark, source, output)
