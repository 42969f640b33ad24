"""Inbound call trends. Every window partition here has at most one row per calendar day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, median, weekday, when

from officepulse.functions.dates import on_days
from officepulse.functions.statistics import sum_columns
from officepulse.operators.shaping import densify_daily_totals
from officepulse.periods import ACTIVITY_PERIOD, ONE_DAY, Period
from officepulse.plans.phone.calls import (
    INBOUND_MEASURES,
    PHONE_TABLES,
    attribute_calls_to_offices,
    inbound_calls_per_code,
)
from officepulse.sources.tables import Source, open_tables


def calls_rolling_average(
    spark: SparkSession, source: Source, period: Period = ACTIVITY_PERIOD
) -> DataFrame:
    """Return each office's daily inbound calls with trailing 7-day and 28-day means.

    Days without calls count as 0. A mean is null until its full window falls within the period.
    """
    tables = open_tables(spark, source, *PHONE_TABLES)
    inbound = (
        attribute_calls_to_offices(tables)
        .filter(on_days(col("answered_date"), period))
        .select(
            "office_id",
            "answered_date",
            sum_columns(INBOUND_MEASURES).alias("inbound_calls"),
        )
    )
    daily_calls = densify_daily_totals(
        tables["offices"].select("office_id"), inbound, period, "answered_date"
    )

    def trailing_mean(days: int) -> Column:
        window = (
            Window.partitionBy("office_id")
            .orderBy("answered_date")
            .rowsBetween(1 - days, 0)
        )
        has_full_window = col("answered_date") >= period.start + (days - 1) * ONE_DAY
        return when(has_full_window, F.sum("inbound_calls").over(window) / days).alias(
            f"mean_{days}_days"
        )

    return daily_calls.select("*", trailing_mean(7), trailing_mean(28))


def call_volume_anomalies(
    spark: SparkSession, source: Source, mad_threshold: float = 6.0, min_days: int = 8
) -> DataFrame:
    """Return the days on which a code's inbound call volume is an outlier for that weekday.

    An outlier is more than ``mad_threshold`` median absolute deviations (MAD) from the median, with
    the MAD floored at one call. Both statistics are robust to the spikes and closures they detect.
    """
    daily_calls = inbound_calls_per_code(open_tables(spark, source))
    weekday_window = Window.partitionBy("member_number", "weekday")
    abs_deviation = F.abs(col("calls") - col("usual_calls"))
    return (
        daily_calls.withColumn("weekday", weekday("answered_date"))
        .select(
            "*",
            count("*").over(weekday_window).alias("observed_days"),
            median("calls").over(weekday_window).alias("usual_calls"),
        )
        .filter(col("observed_days") >= min_days)
        .withColumn("usual_deviation", median(abs_deviation).over(weekday_window))
        .filter(abs_deviation > mad_threshold * greatest("usual_deviation", lit(1.0)))
        .select(
            "member_number", "answered_date", "calls", "usual_calls", "usual_deviation"
        )
    )
