"""Overlap and gap detection for closed intervals (both endpoints inclusive)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    desc,
    inline,
    lit,
    struct,
)

from officepulse.operators.joins import join_exploded_rows
from officepulse.operators.ordering import with_running_total
from officepulse.operators.shaping import explode_range


def find_overlapping_pairs(
    intervals: DataFrame, key_col: str, id_col: str, start_col: str, end_col: str
) -> DataFrame:
    """Return each pair of overlapping intervals per key as ``earlier`` and ``later`` structs.

    Intervals are numbered by key and start. An interval overlaps exactly the later ones that start
    at or before its end, and those are numbered consecutively. Pairs are therefore found with an
    equi-join on that number, and non-overlapping intervals are never compared, however many a key
    has. No interval may end before it starts.
    """
    bounds = array(
        struct(col(start_col).alias("_moment"), lit(1).alias("_starts")),
        struct(col(end_col).alias("_moment"), lit(0).alias("_starts")),
    )
    events = intervals.select("*", inline(bounds))
    sort_keys = [key_col, "_moment", desc("_starts"), id_col]
    numbered_events = with_running_total(events, sort_keys, "_starts", "_number")
    numbered_intervals = numbered_events.filter(col("_starts") == 1)
    overlap_bounds = numbered_events.filter(col("_starts") == 0).select(
        id_col, col("_number").alias("_reach")
    )
    overlaps = explode_range(
        numbered_intervals.join(overlap_bounds, id_col),
        col("_number") + 1,
        col("_reach"),
        "_partner",
    )
    interval_struct = struct(*intervals.columns)
    return join_exploded_rows(
        overlaps.select("_partner", interval_struct.alias("earlier")),
        numbered_intervals.select(
            col("_number").alias("_partner"), interval_struct.alias("later")
        ),
        "_partner",
    ).drop("_partner")


def find_date_gaps(
    intervals: DataFrame, key_col: str, start_col: str, end_col: str
) -> DataFrame:
    """Return ``gap_start`` and ``gap_end`` for each uncovered date range between a key's intervals.

    Only the longest interval per start date is kept, so a key has at most one row per calendar day.
    """
    longest_intervals = (
        intervals.filter(col(start_col) <= col(end_col))
        .groupBy(key_col, start_col)
        .agg(F.max(end_col).alias(end_col))
    )
    preceding_window = (
        Window.partitionBy(key_col)
        .orderBy(start_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = longest_intervals.select(
        key_col,
        date_add(F.max(end_col).over(preceding_window), 1).alias("gap_start"),
        date_sub(start_col, 1).alias("gap_end"),
    )
    return gaps.filter(col("gap_start") <= col("gap_end"))
