"""Tests for operators that avoid single-task sorts, against window functions and Python loops."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lead, least, rank

from officepulse.operators.intervals import find_overlapping_pairs
from officepulse.operators.ordering import (
    with_next_value,
    with_rank,
    with_running_total,
)
from officepulse.operators.sessions import with_sessions
from officepulse.operators.shaping import explode_range
from tests.support import create_df, collect_sorted_rows, settings


@pytest.fixture
def events(spark):
    """Yield events skewed towards one key, with many more shuffle partitions than keys."""
    rng = Random(4)
    rows = [
        (rng.choice("ahhhhhhz"), number, rng.choice([None, 1, 2, 3]), rng.randrange(40))
        for number in range(300)
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": "11"}):
        yield create_df(spark, "key string, number long, value long, score long", rows)


def test_running_total_accumulates_across_partitions(events):
    expected_col = F.sum("score").over(Window.orderBy("key", "number"))
    actual_df = with_running_total(events, ["key", "number"], "score", "so_far")
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        events.withColumn("so_far", expected_col)
    )


def test_rank_handles_ties_and_resets_per_group(events):
    expected_col = rank().over(Window.partitionBy("key").orderBy(desc("score")))
    actual_df = with_rank(events, ["key"], "score", "rank")
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        events.withColumn("rank", expected_col)
    )


def test_next_value_crosses_partitions_but_not_keys(events):
    expected_col = lead("value").over(Window.partitionBy("key").orderBy("number"))
    actual_df = with_next_value(events, "key", ["number"], "value", "following")
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        events.withColumn("following", expected_col)
    )


def test_overlapping_pairs_match_brute_force_with_inclusive_bounds(events):
    intervals_df = events.dropna().selectExpr(
        "number", "key", "score AS start", "score + value AS end"
    )
    pairs_df = find_overlapping_pairs(intervals_df, "key", "number", "start", "end")
    id_cols = ("earlier.number", "later.number")
    assert collect_sorted_rows(
        pairs_df.select(least(*id_cols), greatest(*id_cols))
    ) == [
        (a[0], b[0])
        for a, b in combinations(collect_sorted_rows(intervals_df), 2)
        if a[1] == b[1] and a[2] <= b[3] and b[2] <= a[3]
    ]


def test_gap_equal_to_timeout_continues_session(spark):
    times = [
        datetime(2022, 3, 27) + timedelta(seconds=s)
        for s in (0, 1800, 3600, 5400.000001)
    ]
    events_df = create_df(
        spark, "key string, time timestamp_ntz", [("a", time) for time in times]
    )
    sessions_df = with_sessions(events_df, "key", "time", timedelta(minutes=30))
    expected = [*[(times[0], times[2])] * 3, (times[3], times[3])]
    assert collect_sorted_rows(sessions_df, "session_start", "session_end") == expected


def test_explode_range_handles_long_and_empty_ranges(spark):
    ranges_df = create_df(spark, "first long, last long", [(3, 25_000), (9, 8)])
    exploded_df = explode_range(ranges_df, col("first"), col("last"), "number")
    assert collect_sorted_rows(exploded_df, "number") == [
        (number,) for number in range(3, 25_001)
    ]
