"""Approximate task metrics computed from fixed-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    flatten,
    inline,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from officepulse.functions.dates import elapsed_seconds, start_of
from officepulse.plans.email.tasks import deduplicate_emails, is_completed
from officepulse.sources.tables import Source, open_tables

# Hash users into this many shards so that no single Spark task merges all the partial sketches.
_SKETCH_SHARDS = 16


def approx_email_turnaround(
    spark: SparkSession, source: Source, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate percentiles of email turnaround in seconds, per month and priority.

    Each estimate is an observed turnaround with a relative rank error of at most ``rank_error``.
    """
    tables = open_tables(spark, source, "tasks", "task_lists")
    emails = deduplicate_emails(
        tables,
        is_completed(tables) & (col("closed_at") >= col("created_at")),
        "priority",
        start_of("month", "closed_at").alias("month_start"),
        elapsed_seconds(col("created_at"), col("closed_at")).alias("seconds"),
    )
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "seconds", [p / 100 for p in percentiles], int(1 / rank_error)
    )
    return (
        emails.groupBy("month_start", "priority")
        .agg(count("*").alias("emails"), quantiles.alias("quantiles"))
        .withColumns(
            {f"p{p}_seconds": col("quantiles")[i] for i, p in enumerate(percentiles)}
        )
        .drop("quantiles")
    )


def approx_heavy_assignees(
    spark: SparkSession, source: Source, share: float = 0.002
) -> DataFrame:
    """Find accounts with a disproportionate share of all task rows, such as shared triage logins.

    Accounts with at least ``share`` of the rows are always reported; those below half of it never
    are. Uses one pass with frequent-items sketches, sized by ``share`` regardless of data volume.
    """
    # With m counters, a sketch's error is under 3.5 / m of its rows: here, a quarter of the share.
    num_counters = math.ceil(14 / share)
    assigned_tasks = open_tables(spark, source)["tasks"].select("user_id").dropna()
    top_k = call_function(
        "approx_top_k", col("user_id"), lit(num_counters), lit(num_counters)
    ).alias("candidates")
    shards = assigned_tasks.groupBy(pmod(xxhash64("user_id"), _SKETCH_SHARDS)).agg(
        top_k, count("*").alias("tasks")
    )
    merged = shards.agg(
        flatten(collect_list("candidates")).alias("candidates"),
        F.sum("tasks").alias("tasks"),
    )
    return (
        merged.select("tasks", inline("candidates"))
        .filter(col("count") >= 0.75 * share * col("tasks"))
        .select(col("item").alias("user_id"), col("count").alias("estimated_tasks"))
    )
