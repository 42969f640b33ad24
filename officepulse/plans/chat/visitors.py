"""Cross-chat visitor analysis. Skewed keys, such as shared kiosks, are split across tasks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    when,
)

from officepulse.functions.answers import clean_answer
from officepulse.functions.text import normalize_text
from officepulse.operators.components import with_component
from officepulse.operators.joins import skew_aware_join
from officepulse.operators.ordering import with_next_value
from officepulse.operators.sessions import with_sessions
from officepulse.plans.chat.archive import ARCHIVE_TABLES, get_latest_chats
from officepulse.sources.tables import Source, open_tables
from officepulse.workspace import materialize


def repeat_contact_rate(
    spark: SparkSession, source: Source, hours: int = 168
) -> DataFrame:
    """Compute the rate of repeat chats within ``hours``, by skill and ``problem_resolved`` answer."""
    tables = open_tables(spark, source, *ARCHIVE_TABLES)
    resolved_answer = clean_answer("problem_resolved", tables.rules)
    chats_df = materialize(
        get_latest_chats(tables, "visitor_id", "start_utc", "skill", resolved_answer)
        .dropna(subset=["visitor_id", "start_utc"])
        .drop("engagement_id", "pk_id")
    )
    # Sessionize with `hours` as the maximum gap: every chat but a session's last has a follow-up.
    sessionized_df = with_sessions(
        chats_df, "visitor_id", "start_utc", timedelta(hours=hours)
    )
    return (
        sessionized_df.groupBy("skill", "problem_resolved")
        .agg(
            count("*").alias("chats"),
            count_if(col("start_utc") < col("session_end")).alias("followed_up"),
        )
        .withColumn("repeat_rate", col("followed_up") / col("chats"))
    )


def visitor_skill_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count skill transitions between a visitor's chats to reveal related issues and misrouting."""
    chats_df = get_latest_chats(
        open_tables(spark, source),
        "visitor_id",
        "start_utc",
        col("skill").alias("from_skill"),
    )
    transitions_df = with_next_value(
        chats_df.dropna().drop("engagement_id"),
        key="visitor_id",
        order=["start_utc", "pk_id"],
        value="from_skill",
        name="to_skill",
    )
    counts_df = materialize(
        transitions_df.dropna(subset=["to_skill"])
        .groupBy("from_skill", "to_skill")
        .agg(
            count("*").alias("transitions"),
            count_distinct("visitor_id").alias("visitors"),
        )
    )
    outgoing_totals_df = counts_df.groupBy("from_skill").agg(
        F.sum("transitions").alias("leaving")
    )
    share = (col("transitions") / col("leaving")).alias("share")
    return skew_aware_join(counts_df, outgoing_totals_df, "from_skill").select(
        *counts_df.columns, share
    )


def visitor_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve identities across browsers by linking visitor IDs that share an email or case number.

    Each cluster is a connected component, identified by its smallest visitor ID.
    """
    records_df = open_tables(spark, source)["chat_records"].dropna(
        subset=["visitor_id"]
    )
    visitor_node = concat(lit("visitor:"), "visitor_id")
    answers_df = records_df.select(visitor_node.alias("left"), inline("answers"))
    edges_df = answers_df.select(
        "left", concat(lit("detail:"), _normalized_identifier()).alias("right")
    ).dropna()
    visitors_df = (
        records_df.select("visitor_id").distinct().withColumn("node", visitor_node)
    )
    return with_component(
        visitors_df,
        edges_df,
        cluster_id=F.min("visitor_id"),
        cluster_visitors=count("*"),
    )


def _normalized_identifier() -> Column:
    """Return the normalized answer if it is a contact email or case reference, otherwise null."""
    question = col("question")
    answer = normalize_text(col("answer"))
    is_email = question.endswith("Contact email") & answer.contains("@")
    is_case_reference = question.endswith("Case reference") & answer.startswith("cs-")
    return when(is_email | is_case_reference, answer)
