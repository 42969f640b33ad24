"""Forecast daily inbound calls per phone code for staff planning.

Weeks are indexed from the first forecast day, so training weeks have negative indexes.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    floor,
    get,
    greatest,
    lit,
    map_filter,
    map_from_entries,
    map_values,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from officepulse.functions.literals import typed_literal
from officepulse.periods import FORECAST_START
from officepulse.plans.phone.calls import inbound_calls_per_code
from officepulse.sources.outputs import publish_metrics, publish_table
from officepulse.sources.tables import Source, open_tables
from officepulse.workspace import resolve_output_folder


def call_volume_forecast(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    since: date = FORECAST_START,
    days: int = 28,
    level_weeks: int = 8,
) -> DataFrame:
    """Forecast each code's calls for ``days`` days starting at ``since``, using only earlier data.

    Each forecast is the code's median for that weekday across all earlier active weeks, scaled by
    the ratio of its median weekly total over the last ``level_weeks`` to its historical median.
    Medians are robust to spikes and closures. Publishes ``<output>/forecasts`` and ``quality``
    metrics against a seasonal naive baseline that repeats the last week.
    """
    daily_calls_df = inbound_calls_per_code(open_tables(spark, source))
    days_ahead = col("ahead")
    weekday = col("ahead") % 7
    predicted_calls = get("pattern", weekday) * col("level")
    forecasts_df = (
        _fit_forecast_model(_build_weekly_histories(daily_calls_df, since), level_weeks)
        .withColumn("ahead", explode(typed_literal(list(range(days)), "array<int>")))
        .select(
            "member_number",
            date_add(lit(since), days_ahead).alias("forecast_date"),
            _calls_on(floor(days_ahead / 7), weekday).alias("actual_calls"),
            greatest(predicted_calls, lit(0.0)).alias("forecast_calls"),
            _calls_on(lit(-1), weekday).alias("repeated_week_calls"),
        )
    )
    output_dir = resolve_output_folder(spark, output)
    published_df = publish_table(forecasts_df, f"{output_dir}/forecasts")
    publish_metrics(
        spark,
        f"{output_dir}/quality",
        **_compute_forecast_errors(published_df).first().asDict(),
    )
    return published_df.drop("repeated_week_calls")


def _build_weekly_histories(daily_calls_df: DataFrame, since: date) -> DataFrame:
    """Return one row per code with history, mapping its active ``weeks`` to seven daily counts."""
    day_offset = datediff("answered_date", lit(since))
    counts = (
        F.sum(when(pmod(day_offset, 7) == n, col("calls")).otherwise(0))
        for n in range(7)
    )
    calls_by_week = map_from_entries(collect_list(struct("week", "calls")))
    return (
        daily_calls_df.groupBy("member_number", floor(day_offset / 7).alias("week"))
        .agg(array(*counts).alias("calls"))
        .groupBy("member_number")
        .agg(F.min("week").alias("first_week"), calls_by_week.alias("weeks"))
        .filter(col("first_week") < 0)
    )


def _fit_forecast_model(histories_df: DataFrame, level_weeks: int) -> DataFrame:
    """Add each code's weekly seasonal ``pattern`` and its ``level`` scaling factor."""

    def sum_week(week: Column) -> Column:
        return zeroifnull(sum(week[day] for day in range(7)))

    training_weeks = map_values(map_filter("weeks", lambda week, _: week < 0))
    weekdays = sequence(lit(0), lit(6))
    pattern = transform(
        weekdays, lambda d: _median(transform("earlier", lambda week: week[d]))
    )
    recent_weeks = sequence(greatest("first_week", lit(-level_weeks)), lit(-1))
    recent_median = _median(
        transform(recent_weeks, lambda week: sum_week(col("weeks")[week]))
    )
    overall_median = _median(transform("earlier", sum_week))
    model_columns = {
        "pattern": pattern,
        "level": coalesce(try_divide(recent_median, overall_median), lit(1.0)),
    }
    return histories_df.withColumn("earlier", training_weeks).withColumns(model_columns)


def _calls_on(week: Column, weekday: Column) -> Column:
    return zeroifnull(get(col("weeks")[week], weekday))


def _median(values: Column) -> Column:
    ordered = sort_array(values)
    size = F.size(values)
    return (
        get(ordered, shiftright(size - 1, 1)) + get(ordered, shiftright(size, 1))
    ) / 2


def _compute_forecast_errors(forecasts_df: DataFrame) -> DataFrame:
    model_error = F.sum(F.abs(col("forecast_calls") - col("actual_calls")))
    baseline_error = F.sum(F.abs(col("repeated_week_calls") - col("actual_calls")))
    return forecasts_df.agg(
        model_error.alias("absolute_error"),
        baseline_error.alias("repeated_week_error"),
        try_divide(model_error, baseline_error).alias("error_ratio"),
    )
