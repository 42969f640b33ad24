"""Event sessionization that avoids sorting all of a key's events in a single task."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, when

from officepulse.functions.dates import time_slot
from officepulse.operators.joins import skew_aware_join

_MAX_BUCKET_DURATION = timedelta(hours=1)


def with_sessions(
    events_df: DataFrame, key: str, time_col: str, gap: timedelta
) -> DataFrame:
    """Add ``session_start`` and ``session_end``, the first and last timestamps of each session.

    A new session starts when an event is more than ``gap`` after the previous one for its key.
    Events are grouped into time buckets no longer than the gap, so a bucket never spans two
    sessions and only its first and last timestamps need sorting. Keys and timestamps must not be
    null. ``events_df`` is read twice.
    """
    bucket_seconds = int(min(gap, _MAX_BUCKET_DURATION).total_seconds())
    if bucket_seconds < 1:
        raise ValueError("the gap between sessions must be at least one second")
    bucketed_df = events_df.withColumn(
        "_slot", time_slot(col(time_col), bucket_seconds)
    )
    bounds_df = bucketed_df.groupBy(key, "_slot").agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last")
    )
    window = Window.partitionBy(key).orderBy("_slot")
    is_same_session = col("_first") - lag("_last").over(window) <= lit(gap)
    sessions_df = (
        bounds_df.withColumn(
            "_begins", when(is_same_session, None).otherwise(col("_first"))
        )
        .withColumn("session_start", F.max("_begins").over(window))
        .withColumn(
            "session_end", F.max("_last").over(Window.partitionBy(key, "session_start"))
        )
        .select(key, "_slot", "session_start", "session_end")
    )
    return skew_aware_join(bucketed_df, sessions_df, [key, "_slot"]).drop("_slot")
