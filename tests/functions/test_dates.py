"""Tests for date and time arithmetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import col

from officepulse.functions import dates
from officepulse.periods import Period, start_of_day, merge_consecutive_days
from tests.support import evaluate

JANUARY = Period(date(2024, 1, 1), date(2024, 1, 31))


def test_working_days_match_known_values(spark):
    cases = {
        (1, 3): 2,
        (1, 5): 4,
        (1, 6): 5,
        (1, 7): 4,
        (5, 8): 1,
        (6, 7): -1,
        (8, 5): -1,
    }
    pairs = [(date(2024, 1, start), date(2024, 1, end)) for start, end in cases]
    age = dates.working_days("a", "b")
    assert evaluate(spark, age, "a date, b date", pairs) == list(cases.values())


def test_working_days_match_reference_implementation(spark):
    def reference_working_days(start: date, end: date) -> int:
        if end < start:
            return -reference_working_days(end, start)
        elapsed_days = Period(start + timedelta(days=1), end)
        return len(elapsed_days) - 2 * sum(
            day.isoweekday() == 7 for day in elapsed_days
        )

    pairs = list(product(Period(date(1969, 12, 22), date(1970, 1, 12)), repeat=2))
    actual = evaluate(spark, dates.working_days("a", "b"), "a date, b date", pairs)
    assert actual == [reference_working_days(*pair) for pair in pairs]


def test_within_target_excludes_null_age_and_includes_negative_age(spark):
    flag = dates.within_target(col("age"), 4)
    assert evaluate(spark, flag, "age int", [None, -1, 4, 5]) == [0, 1, 1, 0]


def test_elapsed_seconds_ignore_dst_transition(spark):
    start = datetime(2022, 3, 27, 0, 30)
    pairs = [
        (start, start + timedelta(seconds=seconds)) for seconds in (7200.9, 0, -0.1)
    ]
    elapsed = dates.elapsed_seconds(col("a"), col("b"))
    assert evaluate(spark, elapsed, "a timestamp_ntz, b timestamp_ntz", pairs) == [
        7200,
        0,
        None,
    ]


@pytest.mark.parametrize(
    "numbers", [[], [9], range(5, 20), [1, 2, 3, 9, 30], range(1, 32, 2)]
)
def test_day_filters_match_exactly_the_selected_days(spark, numbers):
    selected_days = [date(2024, 1, number) for number in numbers]
    timestamps = [
        start_of_day(day) - timedelta(microseconds=offset)
        for day in JANUARY
        for offset in (0, 1)
    ]
    expected = [ts.date() in selected_days for ts in timestamps]
    for predicate in (
        dates.during_days(col("t"), selected_days),
        dates.on_days(dates.to_day("t"), selected_days),
    ):
        assert evaluate(spark, predicate, "t timestamp_ntz", timestamps) == expected


def test_period_is_inclusive_and_empty_when_reversed():
    assert list(Period(JANUARY.start, JANUARY.start)) == [JANUARY.start]
    assert list(Period(JANUARY.end, JANUARY.start)) == []
    assert merge_consecutive_days(reversed(list(JANUARY))) == [JANUARY]
