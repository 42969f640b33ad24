"""Monitor the joint record's source feeds for late-arriving data and missing loads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, datediff, lit, median, weekday

from officepulse.functions.dates import timestamp_ntz_literal, on_days, to_day
from officepulse.operators.percentiles import build_histogram
from officepulse.operators.shaping import densify_daily_totals, union_by_name
from officepulse.periods import ACTIVITY_PERIOD, ONE_DAY, Period, start_of_day
from officepulse.sources.tables import Source, Tables, open_tables

# Event date column for each source feed of the joint record.
FEED_DATE_COLUMNS = {
    "phone_daily": "answered_date",
    "chat_daily": "chat_date",
    "tasks": "closed_at",
}


def is_loaded_by(run_day: date) -> Column:
    """Return a predicate for rows loaded by the end of ``run_day``."""
    return col("loaded_at") < timestamp_ntz_literal(start_of_day(run_day + ONE_DAY))


def filter_feeds(tables: Tables, condition: Column) -> Tables:
    """Return ``tables`` with the three feeds filtered by ``condition``."""
    return tables.replacing(
        **{feed: tables[feed].filter(condition) for feed in FEED_DATE_COLUMNS}
    )


def late_arrival_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each feed's event-to-load lag in days, to size the refresh lookback window."""
    date_columns = {**FEED_DATE_COLUMNS, "chat_records": "start_utc"}
    tables = open_tables(spark, source, *date_columns)
    lag_dfs = (
        tables[feed].select(
            lit(feed).alias("table_name"),
            datediff(to_day("loaded_at"), to_day(date_column)).alias("lag_days"),
        )
        for feed, date_column in date_columns.items()
    )
    return build_histogram(
        union_by_name(*lag_dfs).dropna(), ["table_name"], "lag_days"
    ).select(
        "table_name",
        "lag_days",
        col("frequency").alias("source_rows"),
        (col("at_most") / col("group_size")).alias("cumulative_share"),
    )


def feed_load_gaps(
    spark: SparkSession,
    source: Source,
    period: Period = ACTIVITY_PERIOD,
    min_share: float = 0.5,
) -> DataFrame:
    """Return days when a feed's row count is below ``min_share`` of its median for that weekday.

    This distinguishes missing or partial loads from idle days, which look alike in the joint record.
    """
    tables = open_tables(spark, source, *FEED_DATE_COLUMNS)
    feed_date_dfs = (
        tables[feed].select(
            lit(feed).alias("table_name"), to_day(date_column).alias("feed_date")
        )
        for feed, date_column in FEED_DATE_COLUMNS.items()
    )
    daily_counts_df = (
        union_by_name(*feed_date_dfs)
        .filter(on_days(col("feed_date"), period))
        .groupBy("table_name", "feed_date")
        .agg(count("*").alias("source_rows"))
    )
    feeds_df = spark.tvf.explode(lit(list(FEED_DATE_COLUMNS))).toDF("table_name")
    weekday_window = Window.partitionBy("table_name", weekday("feed_date"))
    return (
        densify_daily_totals(feeds_df, daily_counts_df, period, "feed_date")
        .withColumn("usual_rows", median("source_rows").over(weekday_window))
        .filter(col("source_rows") < min_share * col("usual_rows"))
    )
