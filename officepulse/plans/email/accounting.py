"""Audits of completed emails dropped or duplicated by the joins from task to office."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, isnull, lit, when

from officepulse.functions.dates import start_of
from officepulse.functions.statistics import total
from officepulse.operators.joins import skew_aware_join
from officepulse.plans.email.service_levels import (
    EMAIL_TABLES,
    email_location_daily,
    location_join_keys,
    office_join_keys,
)
from officepulse.plans.email.tasks import (
    CASE_TABLES,
    deduplicate_emails,
    has_valid_office_code,
    is_completed,
    with_assignee,
)
from officepulse.sources.tables import Source, open_tables


def email_task_accounting(spark: SparkSession, source: Source) -> DataFrame:
    """Count completed emails by month and first failed join or check (``extracted`` if none fails).

    ``emails`` counts tasks; ``linked_rows`` includes the join fan-out from duplicate source rows.
    """
    tables = open_tables(spark, source, *CASE_TABLES)
    month_start = start_of("month", "closed_at").alias("month_start")
    user_counts_df = (
        deduplicate_emails(tables, is_completed(tables), "user_id", month_start)
        .groupBy("user_id", "month_start")
        .agg(count("*").alias("emails"), F.sum("copies").alias("copies"))
    )
    outcome = (
        when(isnull("month_start"), "no_close_date")
        .when(isnull("link_copies"), "no_assignee")
        .when(isnull("location_id"), "no_location")
        .when(isnull("parent_id"), "no_parent")
        .when(isnull("member_number"), "no_code")
        .when(~has_valid_office_code(tables), "placeholder_code")
        .otherwise("extracted")
    )
    joined_row_count = col("copies") * coalesce("link_copies", lit(1))
    return (
        with_assignee(user_counts_df, tables)
        .groupBy("month_start", outcome.alias("outcome"))
        .agg(
            F.sum("emails").alias("emails"),
            F.sum(joined_row_count).alias("linked_rows"),
        )
    )


def email_routing_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the offices that emails are attributed to, per location name and parent code.

    ``surplus_emails`` is positive when emails are double-counted, e.g. for a subsidiary and its
    parent, and negative when they match no office.
    """
    tables = open_tables(spark, source, *EMAIL_TABLES)
    location_cols = ["location_name", "member_number"]
    location_counts_df = (
        email_location_daily(spark, tables)
        .filter(col("closed_date").isNotNull())
        .groupBy(*location_cols)
        .agg(F.sum("number_of_emails").alias("emails"))
        .withColumn("route", explode(location_join_keys(tables.rules)))
    )
    office_keys_df = tables["offices"].select(
        explode(office_join_keys(tables.rules)).alias("route")
    )
    return (
        skew_aware_join(
            location_counts_df, office_keys_df.groupBy("route").count(), "route", "left"
        )
        .groupBy(*location_cols, "emails")
        .agg(total("count").alias("matched_offices"))
        .withColumn("surplus_emails", col("emails") * (col("matched_offices") - 1))
    )
