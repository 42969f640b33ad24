"""Queue wait times and agent workload for chat shift planning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    hour,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    struct,
    unix_date,
    weekday,
    when,
)

from officepulse.functions.dates import (
    SECONDS_PER_DAY,
    elapsed_seconds,
    second_of_day,
    to_day,
)
from officepulse.functions.queueing import seats_needed
from officepulse.functions.statistics import total
from officepulse.operators.percentiles import build_histogram, histogram_percentile
from officepulse.plans.chat.archive import get_latest_chats
from officepulse.sources.tables import Source, open_tables
from officepulse.workspace import materialize_measured

_SHIFT_KEYS = ["skill", "weekday_no", "hour_of_day"]


def queue_wait_seconds() -> Column:
    """Return the seconds from a chat's request to its start, or null if unknown or negative."""
    return elapsed_seconds(col("chat_requested_time_utc"), col("start_utc"))


def _shift_columns() -> list[Column]:
    requested_at = col("chat_requested_time_utc")
    key_exprs = col("skill"), weekday(to_day(requested_at)) + 1, hour(requested_at)
    return [expr.alias(name) for expr, name in zip(key_exprs, _SHIFT_KEYS)]


def chat_wait_by_hour(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate queue wait times by skill, request weekday (1 is Monday) and UTC request hour."""
    waits_df = get_latest_chats(
        open_tables(spark, source),
        *_shift_columns(),
        queue_wait_seconds().alias("wait"),
    )
    wait_seconds = col("wait")
    chat_count = col("frequency")
    return (
        build_histogram(waits_df.dropna(subset=["wait"]), _SHIFT_KEYS, "wait")
        .groupBy(*_SHIFT_KEYS)
        .agg(
            F.sum(chat_count).alias("chats"),
            total(when(wait_seconds <= 60, chat_count)).alias("within_minute"),
            (F.sum(wait_seconds * chat_count) / F.sum(chat_count)).alias(
                "mean_wait_seconds"
            ),
            histogram_percentile("wait", 90).alias("p90_wait_seconds"),
        )
    )


def chat_staffing_plan(
    spark: SparkSession,
    source: Source,
    share: float = 0.8,
    within_seconds: float = 60.0,
) -> DataFrame:
    """Estimate the chat seats needed to meet a service level per skill, weekday and UTC hour.

    ``workload`` is the hours of chat requested in that hour, averaged over every occurrence of the
    weekday between the archive's first and last requests, including days with no chats. ``seats``
    is the minimum needed to answer ``share`` of the chats ``within_seconds`` under Erlang C.
    """
    epoch_day = unix_date(to_day("chat_requested_time_utc")).alias("day")
    chats_df = get_latest_chats(
        open_tables(spark, source), *_shift_columns(), epoch_day, "length_seconds"
    )
    demand_df, day_bounds = materialize_measured(
        chats_df.filter(isnotnull("day") & (col("length_seconds") > 0))
        .groupBy(*_SHIFT_KEYS)
        .agg(
            count("*").alias("chats"),
            F.sum(col("length_seconds").cast("decimal(28)"))
            .cast("double")
            .alias("seconds"),
            F.min("day").alias("first"),
            F.max("day").alias("last"),
        ),
        first=F.min("first"),
        last=F.max("last"),
    )
    weeks_before = floor((col("first") - lit(day_bounds["first"])) / 7)
    weeks_after = floor((lit(day_bounds["last"]) - col("first")) / 7)
    workload_df = demand_df.select(
        *_SHIFT_KEYS,
        "chats",
        (col("seconds") / col("chats")).alias("mean_length_seconds"),
        (col("seconds") / 3600 / (weeks_before + 1 + weeks_after)).alias("workload"),
    )
    required_seats = seats_needed(
        col("workload"), col("mean_length_seconds"), within_seconds, share
    )
    return workload_df.select("*", inline(array(required_seats)))


def agent_peak_concurrency(spark: SparkSession, source: Source) -> DataFrame:
    """Compute peak concurrent chats and busy time (at least one active chat) per agent and day.

    Each chat is attributed in full to its start date. Start and end events are netted per second,
    and all ends after midnight share one bucket. This bounds the window sort by the number of
    seconds in a day, even for a shared login.
    """
    chats_df = get_latest_chats(
        open_tables(spark, source), "agent_login_name", "start_utc", "length_seconds"
    ).dropna()
    start_second = second_of_day(col("start_utc"))
    end_second = start_second + col("length_seconds")
    events = array(
        struct(start_second.alias("second"), lit(1).alias("change")),
        struct(end_second.alias("second"), lit(-1).alias("change")),
    )
    group_keys = ["agent_login_name", "chat_date"]
    is_start = col("change") > 0
    deltas_df = (
        chats_df.filter(col("length_seconds") > 0)
        .select("*", to_day("start_utc").alias("chat_date"), inline(events))
        .groupBy(*group_keys, least("second", lit(SECONDS_PER_DAY)).alias("mark"))
        .agg(
            F.max("second").alias("second"),
            F.sum("change").alias("change"),
            count_if(is_start).alias("chats"),
            F.sum(when(is_start, col("length_seconds"))).alias("chat_seconds"),
        )
    )
    event_window = Window.partitionBy(*group_keys).orderBy("second")
    intervals_df = deltas_df.select(
        "*",
        F.sum("change").over(event_window).alias("running"),
        (lead("second").over(event_window) - col("second")).alias("lasts"),
    )
    return intervals_df.groupBy(*group_keys).agg(
        F.sum("chats").alias("chats"),
        F.sum("chat_seconds").alias("chat_seconds"),
        F.max("running").alias("peak_chats"),
        F.sum(when(col("running") > 0, col("lasts"))).alias("busy_seconds"),
    )
