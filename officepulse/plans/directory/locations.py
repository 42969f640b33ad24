"""Traversal and rollups of the case system's location hierarchy, to any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from officepulse.operators.hierarchy import subtree_totals, walk_to_roots
from officepulse.operators.shaping import zero_fill
from officepulse.plans.email.tasks import (
    CASE_TABLES,
    deduplicate_emails,
    has_valid_office_code,
    is_completed,
)
from officepulse.sources.tables import Source, open_tables
from officepulse.workspace import materialize


def location_root_office(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each location's root office, depth and nearest valid code, flagging paths into cycles."""
    tables = open_tables(spark, source)
    nodes_df = tables["locations"].select(
        "id",
        col("office_group_id").alias("parent"),
        when(has_valid_office_code(tables), col("member_number")).alias("nearest_code"),
    )
    return walk_to_roots(nodes_df.distinct(), "nearest_code").select(
        col("id").alias("location_id"),
        col("root").alias("root_id"),
        col("depth").cast("int"),
        "nearest_code",
        "in_cycle",
    )


def location_subtree_emails(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up completed emails per subtree, including nested locations that one-level reports miss."""
    tables = open_tables(spark, source, *CASE_TABLES)
    user_counts_df = (
        deduplicate_emails(tables, is_completed(tables), "user_id")
        .groupBy("user_id")
        .count()
    )
    staff_df = tables["staff_users"].toDF("user_id", "id").distinct()
    location_counts_df = (
        user_counts_df.join(staff_df, "user_id")
        .groupBy("id")
        .agg(F.sum("count").alias("emails"))
    )
    nodes_df = (
        tables["locations"]
        .select("id", col("office_group_id").alias("parent"))
        .distinct()
        .join(location_counts_df, "id", "left")
        .withColumn("locations", lit(1).cast("bigint"))
    )
    rollup_df = subtree_totals(
        materialize(zero_fill(nodes_df, ["emails"])), ["locations", "emails"]
    )
    return rollup_df.select(
        col("id").alias("location_id"),
        "subtree_locations",
        col("emails").alias("own_emails"),
        "subtree_emails",
    )
