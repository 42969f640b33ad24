"""Streaming views of the chat archive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from officepulse.functions.dates import time_slot
from officepulse.operators.shaping import union_by_name
from officepulse.plans.chat.staffing import queue_wait_seconds
from officepulse.sources.schemas import SCHEMAS, TEXT, TIME, columns
from officepulse.sources.stored import KeyedTable
from officepulse.sources.tables import Source, Tables
from officepulse.streaming.backfill import backfill
from officepulse.streaming.job import (
    LiveJob,
    Streams,
    deduplicate_stream,
    make_idempotent_batch_writer,
)

CHAT_KEY = ("visitor_id", "engagement_id", "start_utc")

RETURN_WINDOW = timedelta(hours=1)
RETURN_SALT_BUCKETS = 16
RETURNS_SCHEMA = columns(
    visitor_id=TEXT,
    dropped_id=TEXT,
    dropped_start=TIME,
    return_id=TEXT,
    return_start=TIME,
)


class LatestChats(LiveJob):
    """Keeps the row with the highest ``pk_id`` for each chat, regardless of arrival order."""

    feeds = {"chat_records": (*CHAT_KEY, "pk_id", "skill", "answers", "loaded_at")}

    def __init__(self, tables: Tables, output: str):
        super().__init__(tables, output)
        self._table = KeyedTable(self.spark, f"{output}/chats", ["engagement_id"])

    def writers(self, streams: Streams) -> dict[str, DataStreamWriter]:
        """Upsert the chats changed by each micro-batch, and quarantine rows without an id."""
        records = streams["chat_records"]
        has_id = col("engagement_id").isNotNull()
        answer_count = coalesce(array_size("answers"), lit(0)).alias("answer_count")
        version = struct(
            "pk_id", "start_utc", "visitor_id", "skill", "loaded_at", answer_count
        )
        latest = (
            records.filter(has_id)
            .select("engagement_id", version.alias("version"))
            .groupBy("engagement_id")
            .agg(
                F.max("version").alias("latest"),
                count("*").alias("versions"),
                F.min("version.loaded_at").alias("first_loaded_at"),
            )
            .select("engagement_id", "latest.*", "versions", "first_loaded_at")
        )
        quarantine_writer = records.filter(~has_id).writeStream.format("parquet")
        return {
            "chats": _build_upsert_writer(latest, self._table),
            "set_aside": quarantine_writer.option("path", f"{self.output}/set_aside"),
        }

    def read(self) -> DataFrame:
        """Return one row per chat, with its version count in ``versions``."""
        return self._table.read()

    def set_aside(self) -> DataFrame:
        """Return the rows quarantined for having no engagement id."""
        quarantined = self.spark.read.schema(SCHEMAS["chat_records"]).parquet(
            f"{self.output}/set_aside"
        )
        return quarantined.select(*self.feeds["chat_records"])


class SlidingWindowChatLoad(LiveJob):
    """Tracks chats started and maximum wait per skill, in 1-hour windows sliding by 15 minutes."""

    feeds = {
        "chat_records": (
            "engagement_id",
            "start_utc",
            "skill",
            "chat_requested_time_utc",
        )
    }

    def __init__(self, tables: Tables, output: str):
        super().__init__(tables, output)
        self._table = KeyedTable(
            self.spark, f"{output}/load", ["window_start", "skill"]
        )

    def writers(self, streams: Streams) -> dict[str, DataStreamWriter]:
        """Upsert the windows changed by each micro-batch, regardless of their age."""
        keys = ["window_start", "window_end", "skill"]
        windowed = (
            streams["chat_records"]
            .dropna(subset=["engagement_id", "start_utc"])
            .withColumn("window", window("start_utc", "60 minutes", "15 minutes"))
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
        )
        # Deduplicating first keeps one small state entry per chat, distributed by id, whereas a
        # set of ids per window would grow unbounded. The maximum wait still uses every row.
        distinct_chats = deduplicate_stream(windowed.select(*keys, "engagement_id"))
        waits = windowed.select(*keys, queue_wait_seconds().alias("wait"))
        chat_load = (
            union_by_name(distinct_chats, waits)
            .groupBy(*keys)
            .agg(
                count("engagement_id").alias("chats"),
                F.max("wait").alias("max_wait_seconds"),
            )
        )
        return {"load": _build_upsert_writer(chat_load, self._table)}

    def read(self) -> DataFrame:
        """Return one row per window and skill."""
        return self._table.read()


class DroppedChatReturns(LiveJob):
    """Appends each disconnected chat, paired with the same visitor's chats in the next hour.

    The stream-stream join is keyed on visitor and hour bucket, so even a shared kiosk's chats are
    compared only with those close in time. The key is also salted to limit skew in busy hours:
    each chat hashes to one salt bucket, and the few dropped chats are replicated to all buckets.
    """

    feeds = {"chat_records": (*CHAT_KEY, "chat_end_reason")}

    def writers(self, streams: Streams) -> dict[str, DataStreamWriter]:
        """Self-join the stream, deduplicating both sides first so each pair is emitted once."""
        chats = streams["chat_records"].dropna(subset=CHAT_KEY)
        hour = time_slot(col("start_utc"), int(RETURN_WINDOW.total_seconds()))
        dropped = (
            chats.filter(col("chat_end_reason") == "Connection lost")
            .select(*CHAT_KEY, explode(array(hour, hour + 1)))
            .toDF("visitor_id", "dropped_id", "dropped_start", "hour")
        )
        candidates = chats.select(*CHAT_KEY, hour)
        returns = candidates.toDF("visitor_id", "return_id", "return_start", "hour")
        delay = col("return_start") - col("dropped_start")
        salt = pmod(F.hash("return_id"), lit(RETURN_SALT_BUCKETS))
        pairs = (
            deduplicate_stream(dropped)
            .withColumn("lane", explode(sequence(lit(0), lit(RETURN_SALT_BUCKETS - 1))))
            .join(
                deduplicate_stream(returns).withColumn("lane", salt),
                ["visitor_id", "hour", "lane"],
            )
            .filter(col("dropped_id") != col("return_id"))
            .filter((delay > lit(timedelta(0))) & (delay <= lit(RETURN_WINDOW)))
        )
        sink = pairs.select(*RETURNS_SCHEMA.names).writeStream.format("parquet")
        return {"returns": sink.option("path", f"{self.output}/returns")}

    def read(self) -> DataFrame:
        """Return all pairs of dropped and return chats written so far."""
        return self.spark.read.schema(RETURNS_SCHEMA).parquet(f"{self.output}/returns")


def _build_upsert_writer(
    aggregated_df: DataFrame, table: KeyedTable
) -> DataStreamWriter:
    writer = aggregated_df.writeStream.outputMode("update")
    return writer.foreachBatch(make_idempotent_batch_writer(table, table.upsert))


def stream_chat_latest(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return the latest row per chat, deduplicated across overlapping exports.

    Backfills the streaming job :class:`LatestChats`.
    """
    return backfill(LatestChats, spark, source, output)


def stream_chat_sliding_load(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return chats started and the maximum queue wait per skill, over a 1-hour sliding window.

    Backfills the streaming job :class:`SlidingWindowChatLoad`.
    """
    return backfill(SlidingWindowChatLoad, spark, source, output)


def stream_dropped_chat_returns(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return each disconnected chat, paired with the same visitor's chats in the next hour.

    Backfills the streaming job :class:`DroppedChatReturns`.
    """
    return backfill(DroppedChatReturns, spark, source, output)
