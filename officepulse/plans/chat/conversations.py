"""Chat transcript analysis: individual messages and reply times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, posexplode

from officepulse.functions.transcripts import (
    extract_message_time,
    reply_delays,
    seconds_into_chat,
    extract_speaker,
    split_messages,
    text_of,
)
from officepulse.operators.shaping import evaluate_once
from officepulse.plans.chat.archive import repartition_archive, get_latest_chats
from officepulse.sources.tables import Source, open_tables


def transcript_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per chat message, with its speaker, sequence number and offset in seconds."""
    chats_df = get_latest_chats(open_tables(spark, source), "transcript")
    message = col("message")
    first_message_time = extract_message_time(get("messages", 0))
    return (
        chats_df.withColumn(
            "messages", evaluate_once(split_messages(col("transcript")))
        )
        .withColumn("first_clock", first_message_time)
        .select(
            "engagement_id",
            "first_clock",
            posexplode("messages").alias("at", "message"),
        )
        .select(
            "engagement_id",
            (col("at") + 1).alias("message_no"),
            extract_speaker(message).alias("speaker"),
            seconds_into_chat(extract_message_time(message), col("first_clock")).alias(
                "offset_seconds"
            ),
            text_of(message).alias("message_text"),
        )
    )


def chat_reply_times(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate reply delays per office and skill.

    A delay is measured from the visitor's first unanswered message to the adviser's reply.
    """
    delays = reply_delays(col("transcript")).alias("delays")
    return (
        get_latest_chats(
            repartition_archive(open_tables(spark, source)),
            "agent_group",
            "skill",
            delays,
        )
        .filter(col("delays.replies") > 0)
        .groupBy("agent_group", "skill")
        .agg(
            count("*").alias("chats"),
            F.sum("delays.replies").alias("replies"),
            (F.sum("delays.total") / F.sum("delays.replies")).alias(
                "mean_delay_seconds"
            ),
            F.max("delays.longest").alias("max_delay_seconds"),
        )
    )
