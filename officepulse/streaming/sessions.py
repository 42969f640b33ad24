"""Streaming sessionization of each visitor's chats, so that reconnections count as one contact.

Without a watermark, Spark's session windows rewrite every session in every micro-batch. Here a late
chat can still merge two old sessions, and only the sessions near new chats are recomputed.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    date_from_unix_date,
    explode,
    floor,
    sequence,
    when,
    year,
)
from pyspark.sql.streaming import DataStreamWriter

from officepulse.functions.dates import (
    SECONDS_PER_DAY,
    on_days,
    time_slot,
    to_day,
    touches_days,
)
from officepulse.operators.joins import skew_aware_join
from officepulse.operators.sessions import with_sessions
from officepulse.sources.stored import KeyedTable, Notes, StoredTable
from officepulse.sources.tables import Source, Tables
from officepulse.streaming.backfill import backfill
from officepulse.streaming.chats import CHAT_KEY
from officepulse.streaming.job import LiveJob, Streams, make_idempotent_batch_writer
from officepulse.workspace import materialize, materialize_measured, scratch_for_block

SESSION_GAP = timedelta(minutes=30)

_SESSION = ["visitor_id", "session_start", "session_end"]

# Both tables are sorted by date, because scans can skip row groups on dates but not on timestamps.
_SESSION_KEY = ["last_day", "first_day", *_SESSION]

# Time buckets are as wide as the session gap, so a visitor's chats in one bucket share a session,
# and a new chat can only affect sessions in its own bucket and the two adjacent ones.
_BUCKET_SECONDS = int(SESSION_GAP.total_seconds())
_VISITOR_BUCKET_KEY = ["visitor_id", "slot"]


def sessionize_chats(chats: DataFrame) -> DataFrame:
    """Return one row per session, with its distinct chat and skill counts."""
    return (
        with_sessions(chats, "visitor_id", "start_utc", SESSION_GAP)
        .groupBy(*_SESSION)
        .agg(
            count_distinct("engagement_id").alias("chats"),
            count_distinct("skill").alias("skills"),
        )
    )


class VisitorSessions(LiveJob):
    """Maintains visitor sessions in ``<output>/sessions`` and stores their underlying chats."""

    feeds = {"chat_records": (*CHAT_KEY, "skill")}

    def __init__(self, tables: Tables, output: str):
        super().__init__(tables, output)
        self._seen = StoredTable(self.spark, f"{output}/seen_chats")
        self._sessions = KeyedTable(self.spark, f"{output}/sessions", _SESSION_KEY)

    def writers(self, streams: Streams) -> dict[str, DataStreamWriter]:
        """Update sessions for each micro-batch, then store its chats; both steps are idempotent."""
        chats = streams["chat_records"].dropna(subset=CHAT_KEY)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_for_block(self.spark):
                new_chats = materialize(batch_df.distinct(), self.spark)
                make_idempotent_batch_writer(self._sessions, self._regroup)(
                    new_chats, batch_id
                )
                dated_chats = new_chats.withColumn("day", to_day("start_utc"))
                sorted_chats = dated_chats.sortWithinPartitions("day")
                make_idempotent_batch_writer(self._seen, self._seen.append)(
                    sorted_chats, batch_id
                )

        return {"sessions": chats.writeStream.foreachBatch(write_batch)}

    def read(self) -> DataFrame:
        """Return one row per session, excluding sessions superseded by a merge."""
        return self._sessions.read().drop("first_day", "last_day")

    def _regroup(self, new_chats: DataFrame, notes: Notes) -> None:
        """Replace the stored sessions that the new chats may extend or merge, in one commit.

        Scans of both tables are pruned to the affected days, then filtered to the affected visitors.
        """
        if not self._seen.exists():
            self._sessions.upsert(
                _with_session_dates(sessionize_chats(new_chats)), notes
            )
            return
        bucket = _slot("start_utc")
        affected_buckets, affected_days = _explode_time_buckets(
            new_chats, bucket - 1, bucket + 1
        )
        bucket_range = _slot("session_start"), _slot("session_end")

        def filter_affected_sessions(sessions: DataFrame) -> DataFrame:
            candidates = sessions.filter(
                touches_days(col("first_day"), col("last_day"), affected_days)
            )
            bucketed_df = candidates.withColumn(
                "slot", explode(sequence(*bucket_range))
            )
            return skew_aware_join(
                bucketed_df, affected_buckets, _VISITOR_BUCKET_KEY, "left_semi"
            ).drop("slot")

        affected_sessions = materialize(
            self._sessions.read_some(filter_affected_sessions)
        )
        session_buckets, session_days = _explode_time_buckets(
            affected_sessions, *bucket_range
        )
        history = self._seen.read().filter(on_days(col("day"), session_days))
        matched = skew_aware_join(
            history.withColumn("slot", bucket),
            session_buckets,
            _VISITOR_BUCKET_KEY,
            "left_semi",
        )
        chats = matched.drop("slot", "day").unionByName(new_chats)
        self._sessions.upsert(
            _with_session_dates(sessionize_chats(chats)),
            notes,
            removed=affected_sessions,
        )


def _with_session_dates(sessions: DataFrame) -> DataFrame:
    date_columns = {
        "first_day": to_day("session_start"),
        "last_day": to_day("session_end"),
    }
    return sessions.withColumns(date_columns)


def _slot(timestamp_col: str) -> Column:
    return time_slot(col(timestamp_col), _BUCKET_SECONDS)


def _explode_time_buckets(
    rows: DataFrame, first: Column, last: Column
) -> tuple[DataFrame, Collection[date]]:
    """Return each row's visitor with every bucket from ``first`` to ``last``, and their dates."""
    buckets = rows.select("visitor_id", explode(sequence(first, last)).alias("slot"))
    epoch_day = floor(col("slot") * _BUCKET_SECONDS / SECONDS_PER_DAY).cast("int")
    day = date_from_unix_date(epoch_day)
    valid_day = when(year(day).between(date.min.year, date.max.year), day)
    materialized_df, metrics = materialize_measured(
        buckets, days=collect_set(valid_day)
    )
    return materialized_df, metrics["days"]


def stream_visitor_sessions(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Group each visitor's chats into sessions, which end after 30 minutes without a new chat.

    Backfills the streaming job :class:`VisitorSessions`.
    """
    return backfill(VisitorSessions, spark, source, output)
