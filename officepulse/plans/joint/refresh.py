"""Incrementally refresh the joint record and report restatements caused by late-arriving rows."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, count_if, lit, struct, when

from officepulse.functions.dates import timestamp_ntz_literal, on_days, to_day
from officepulse.operators.shaping import union_by_name, zero_fill
from officepulse.periods import (
    ONE_DAY,
    PREVIOUS_RUN_DAY,
    REPORTING_PERIOD,
    RUN_DAY,
    Period,
)
from officepulse.plans.joint.feeds import FEED_DATE_COLUMNS, is_loaded_by
from officepulse.plans.joint.record import (
    ACTIVITY_TABLES,
    JOINT_TABLES,
    MEASURES,
    OFFICE_DAY,
    channel_volumes,
    credited_to_offices,
    facts_of_days,
    joint_record,
)
from officepulse.sources.stored import DailyTable
from officepulse.sources.tables import Source, Tables, open_tables
from officepulse.workspace import resolve_output_folder


def refresh_joint_record(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_day: date = RUN_DAY,
    first_day: date = REPORTING_PERIOD.start,
) -> DataFrame:
    """Refresh the table ``<output>/joint_record`` through the day before ``run_day`` and return it.

    Only new days and days with newly loaded rows are computed and written, with ``refreshed_on``
    set to ``run_day``. Each feed's watermark (its latest ``loaded_at``) and the row count at that
    watermark are committed with the data. This makes reruns and restarts idempotent, and ensures
    that a previously incomplete load is reprocessed.
    """
    tables = open_tables(spark, source, *JOINT_TABLES)
    target = DailyTable(
        spark, f"{resolve_output_folder(spark, output)}/joint_record", "answered_date"
    )
    state = dict(target.notes())
    stored_days = target.days()
    watermarks = {
        feed: datetime.fromisoformat(state.get(feed, "0001-01-01"))
        for feed in FEED_DATE_COLUMNS
    }
    refresh_days = set(Period(first_day, run_day - ONE_DAY)) - stored_days
    for feed, summaries in _summarize_new_loads(tables, watermarks, stored_days):
        last_load_changed = sum(row.rows_at_mark for row in summaries) != state.get(
            f"{feed}_rows"
        )
        refresh_days.update(
            row.day
            for row in summaries
            if last_load_changed or row.loaded_at > watermarks[feed]
        )
        state[feed] = max(row.loaded_at for row in summaries)
        state[f"{feed}_rows"] = sum(
            row.rows for row in summaries if row.loaded_at == state[feed]
        )
    refresh_days.discard(None)
    if refresh_days or not target.exists():
        refreshed_df = joint_record(tables, refresh_days).withColumn(
            "refreshed_on", lit(run_day)
        )
        target.replace_days(refreshed_df, refresh_days, state)
    return target.read()


def _summarize_new_loads(
    tables: Tables, watermarks: Mapping[str, datetime], stored_days: set[date]
) -> list[Row]:
    """Summarize rows loaded at or after each feed's watermark, per stored ``day``.

    Returns one row per feed with such rows, holding a list of summaries. Each has the latest
    ``loaded_at``, the row count at that timestamp (``rows``) and the row count at the watermark
    (``rows_at_mark``). Rows outside ``stored_days`` are grouped under a null day.
    """
    incremental_dfs = (
        tables[feed]
        .filter(col("loaded_at") >= timestamp_ntz_literal(watermarks[feed]))
        .select(lit(feed).alias("feed"), to_day(date_column).alias("day"), "loaded_at")
        .withColumn(
            "at_mark", col("loaded_at") == timestamp_ntz_literal(watermarks[feed])
        )
        for feed, date_column in FEED_DATE_COLUMNS.items()
    )
    stored_day = when(on_days(col("day"), stored_days), col("day")).alias("day")
    return (
        union_by_name(*incremental_dfs)
        .groupBy("feed", stored_day, "loaded_at")
        .agg(count("*").alias("rows"), count_if("at_mark").alias("marked"))
        .groupBy("feed", "day")
        .agg(
            F.max(struct("loaded_at", "rows")).alias("last"),
            F.sum("marked").alias("rows_at_mark"),
        )
        .groupBy("feed")
        .agg(collect_list(struct("day", "last.loaded_at", "last.rows", "rows_at_mark")))
        .collect()
    )


def joint_record_restatements(
    spark: SparkSession,
    source: Source,
    published_on: date = PREVIOUS_RUN_DAY,
    first_day: date = REPORTING_PERIOD.start,
) -> DataFrame:
    """Return daily volumes per office and channel that late rows have changed since publication.

    Volumes are additive, so a single pass that flags late rows is enough to compute the difference.
    """
    period = Period(first_day, published_on - ONE_DAY)
    facts = facts_of_days(open_tables(spark, source, *ACTIVITY_TABLES), period)
    published_volume = F.sum(when(col("in_time"), col("volume")).otherwise(0))
    return (
        credited_to_offices(facts, in_time=is_loaded_by(published_on))
        .transform(zero_fill, MEASURES)
        .select(*OFFICE_DAY, "in_time", channel_volumes())
        .filter(col("volume") != 0)
        .groupBy(*OFFICE_DAY, "channel")
        .agg(published_volume.alias("published"), F.sum("volume").alias("restated"))
        .withColumn("difference", col("restated") - col("published"))
        .filter(col("difference") != 0)
    )
