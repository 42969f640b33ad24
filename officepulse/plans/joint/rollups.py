"""Aggregate the joint record by week, month and service group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    get,
    grouping,
    lag,
    lit,
    try_divide,
    when,
)

from officepulse.functions.dates import start_of, working_days
from officepulse.functions.literals import typed_literal
from officepulse.functions.statistics import sum_columns, totals
from officepulse.operators.shaping import densify_daily_totals, union_by_name
from officepulse.periods import ONE_DAY, REPORTING_PERIOD, Period
from officepulse.plans.joint.record import (
    ACTIVITY_TABLES,
    CHANNELS,
    JOINT_TABLES,
    channel_volumes,
    facts_of_days,
    joint_record,
    office_activity,
)
from officepulse.plans.phone.calls import (
    HEADLINE_CALLS,
    INBOUND_MEASURES,
    OUTBOUND_MEASURES,
)
from officepulse.sources.tables import Source, open_tables

_PASSTHROUGH_MEASURES = (
    "no_of_emails",
    "responded_in_four_days",
    "no_of_chats",
    "chat_surveys_answered",
    "chat_csat_total_satisfied",
)


def group_monthly_rollup(
    spark: SparkSession, source: Source, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Roll up totals by office, group, month and network, using group membership as of each day."""
    rollup_keys = ["month_start", "service_group", "office_id"]
    office_totals_df = (
        joint_record(open_tables(spark, source, *JOINT_TABLES), period)
        .withColumn("month_start", start_of("month", "answered_date"))
        .groupBy(*rollup_keys)
        .agg(
            count("*").alias("office_days"),
            F.sum(sum_columns(INBOUND_MEASURES)).alias("inbound_calls"),
            F.sum(sum_columns(OUTBOUND_MEASURES)).alias("outbound_calls"),
            *totals(_PASSTHROUGH_MEASURES),
        )
    )
    measures = office_totals_df.columns[len(rollup_keys) :]
    total_level = (
        when(grouping("month_start") == 1, "network")
        .when(grouping("service_group") == 1, "month")
        .when(grouping("office_id") == 1, "group")
        .otherwise("office")
    )
    # A rollup of empty input returns no rows, so add a row of zeros to guarantee a network total.
    zero_row_df = office_totals_df.filter("false").agg(*totals(measures))
    return (
        union_by_name(office_totals_df, zero_row_df)
        .rollup(*rollup_keys)
        .agg(total_level.alias("total_level"), *totals(measures))
        .filter((col("office_days") > 0) | (col("total_level") == "network"))
        .select("total_level", *rollup_keys, *measures)
    )


def office_weekly_channel_mix(
    spark: SparkSession, source: Source, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return each office's weekly contacts by channel, digital share and week-over-week change."""
    tables = open_tables(spark, source, *ACTIVITY_TABLES)
    activity_df = (
        office_activity(facts_of_days(tables, period))
        .groupBy("office_id", start_of("week", "answered_date").alias("week_start"))
        .agg(
            F.sum(HEADLINE_CALLS["no_of_inbound_calls"]).alias("calls"),
            F.sum("no_of_emails").alias("emails"),
            F.sum("no_of_chats").alias("chats"),
        )
    )
    week_starts = {day - day.weekday() * ONE_DAY for day in period}
    weekly_df = densify_daily_totals(
        tables["offices"].select("office_id"), activity_df, week_starts, "week_start"
    )
    digital_contacts = sum_columns(["emails", "chats"])
    contacts = col("contacts")
    previous_contacts = lag(contacts).over(
        Window.partitionBy("office_id").orderBy("week_start")
    )
    return (
        weekly_df.withColumn("contacts", col("calls") + digital_contacts)
        .withColumn("digital_share", try_divide(digital_contacts, contacts))
        .withColumn("contacts_change", contacts - previous_contacts)
    )


def office_idle_streaks(
    spark: SparkSession,
    source: Source,
    period: Period = REPORTING_PERIOD,
    min_weekdays: int = 5,
) -> DataFrame:
    """Find consecutive idle weekdays per office and channel, often a sign of a broken mapping.

    Streaks are computed as gaps between the indexes of active weekdays, so idle days need no rows.
    """
    tables = open_tables(spark, source, *ACTIVITY_TABLES)
    weekdays = [day for day in period if day.weekday() < 5]
    day_index = working_days(lit(min(weekdays, default=period.start)), "answered_date")
    active_days_df = (
        office_activity(facts_of_days(tables, weekdays))
        .select("office_id", day_index.alias("number"), channel_volumes())
        .filter(~col("idle"))
        .drop("volume", "idle")
    )
    end_sentinels_df = tables["offices"].select(
        "office_id",
        lit(len(weekdays)).alias("number"),
        explode(lit(list(CHANNELS))).alias("channel"),
    )
    channel_window = Window.partitionBy("office_id", "channel").orderBy("number")
    gap_length = col("number") - lag("number", default=-1).over(channel_window) - 1
    calendar = typed_literal(weekdays, "array<date>")
    return (
        active_days_df.unionByName(end_sentinels_df)
        .withColumn("weekdays", gap_length)
        .filter(col("weekdays") >= max(min_weekdays, 1))
        .select(
            "office_id",
            "channel",
            get(calendar, col("number") - col("weekdays")).alias("first_day"),
            get(calendar, col("number") - 1).alias("last_day"),
            col("weekdays").cast("bigint"),
            (col("number") == len(weekdays)).alias("ongoing"),
        )
    )
