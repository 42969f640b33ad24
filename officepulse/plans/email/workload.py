"""Email backlog, response time and assignee workload metrics, unaffected by duplicate source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_sub,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
)

from officepulse.functions.dates import start_of, to_day
from officepulse.operators.percentiles import build_histogram, histogram_percentile
from officepulse.operators.ranking import top_n_with_share
from officepulse.periods import ACTIVITY_PERIOD, ONE_DAY, Period
from officepulse.plans.email.tasks import (
    CASE_TABLES,
    deduplicate_emails,
    email_turnaround_days,
    has_valid_office_code,
    is_completed,
    with_assignee,
)
from officepulse.sources.tables import Source, Tables, open_tables


def email_backlog_daily(
    spark: SparkSession, source: Source, period: Period = ACTIVITY_PERIOD
) -> DataFrame:
    """Return the end-of-day open email count and oldest creation time per office code and day.

    To avoid exploding each email into one row per open day, it emits a +1 delta when it opens and
    a -1 delta when it closes. The backlog comes from a running total of these deltas per code.
    """
    deltas = _backlog_changes(open_tables(spark, source, *CASE_TABLES), period)
    # Every email has a closing delta, so the backlog is the negated sum of later deltas, and the
    # oldest open email is the oldest one that closes on a later day.
    later_days_window = (
        Window.partitionBy("member_number")
        .orderBy(desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = deltas.select(
        "member_number",
        "day",
        date_sub(F.min("day").over(later_days_window), 1).alias("last_day"),
        (-F.sum("change").over(later_days_window)).alias("open_emails"),
        F.min("oldest_leaving").over(later_days_window).alias("oldest_created"),
    )
    return intervals.filter(col("open_emails") > 0).select(
        "member_number",
        explode(sequence("day", "last_day")).alias("backlog_date"),
        "open_emails",
        "oldest_created",
    )


def _backlog_changes(tables: Tables, period: Period) -> DataFrame:
    """Return the net backlog ``change`` and the oldest closing email's creation time per code and day."""
    open_day = greatest(to_day("created_at"), lit(period.start))
    close_day = least(to_day("closed_at"), lit(period.end + ONE_DAY))
    is_open_in_period = col("created_at").isNotNull() & (open_day < close_day)
    emails = deduplicate_emails(
        tables, is_open_in_period, "user_id", "created_at", close_day.alias("gone")
    )

    def build_delta(day: Column, change: int, created_at: Column) -> Column:
        oldest_leaving = created_at.alias("oldest_leaving")
        return struct(day.alias("day"), lit(change).alias("change"), oldest_leaving)

    def aggregate_deltas(df: DataFrame, group_key: str) -> DataFrame:
        return df.groupBy(group_key, "day").agg(
            F.sum("change").alias("change"),
            F.min("oldest_leaving").alias("oldest_leaving"),
        )

    deltas = array(
        build_delta(open_day, 1, lit(None)),
        build_delta(col("gone"), -1, col("created_at")),
    )
    per_user = aggregate_deltas(emails.select("user_id", inline(deltas)), "user_id")
    return aggregate_deltas(with_assignee(per_user, tables), "member_number")


def email_age_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact percentiles of email turnaround in working days, per office code and month."""
    tables = open_tables(spark, source, *CASE_TABLES)
    emails = deduplicate_emails(
        tables,
        is_completed(tables)
        & col("created_at").isNotNull()
        & col("closed_at").isNotNull(),
        "user_id",
        start_of("month", "closed_at").alias("month_start"),
        email_turnaround_days().alias("age"),
    )
    per_user = emails.groupBy("user_id", "month_start", "age").count()
    group_keys = ["member_number", "month_start"]
    return (
        build_histogram(
            with_assignee(per_user, tables), group_keys, "age", weight="count"
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("frequency").alias("emails"),
            *(
                histogram_percentile("age", percent).alias(f"p{percent}_days")
                for percent in (50, 90, 99)
            ),
            F.max("age").alias("max_days"),
        )
    )


def assignee_workload_leaders(
    spark: SparkSession, source: Source, top: int = 3
) -> DataFrame:
    """Return the top assignees by emails closed per office code and quarter, with their share."""
    tables = open_tables(spark, source, *CASE_TABLES)
    is_closed = is_completed(tables) & col("closed_at").isNotNull()
    quarter_start = start_of("quarter", "closed_at").alias("quarter_start")
    per_user = (
        deduplicate_emails(tables, is_closed, "user_id", quarter_start)
        .groupBy("user_id", "quarter_start")
        .agg(count("*").alias("emails"))
    )
    enriched = with_assignee(per_user, tables).filter(has_valid_office_code(tables))
    group_keys = ["member_number", "quarter_start"]
    return top_n_with_share(enriched, group_keys, "user_id", "emails", top, "user_rank")
