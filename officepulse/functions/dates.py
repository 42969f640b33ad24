"""Date and time arithmetic, independent of the session time zone."""

from __future__ import annotations

import operator
from collections.abc import Callable, Collection
from datetime import date, datetime, time
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    col,
    date_add,
    datediff,
    floor,
    lit,
    trunc,
    unix_date,
    when,
)

from officepulse.functions.literals import typed_literal
from officepulse.periods import Period, start_of_day, merge_consecutive_days

SECONDS_PER_DAY = 86_400

_MAX_RANGES = 12
_REFERENCE_SUNDAY = date(1970, 1, 4)


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Build a timestamp literal without a time zone."""
    return lit(moment.isoformat(" ")).cast("timestamp_ntz")


def to_day(moment: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return (col(moment) if isinstance(moment, str) else moment).cast("date")


def start_of(unit: str, moment: Column | str) -> Column:
    """Return the first day of a date or timestamp's ``week`` (Monday), ``month`` or ``quarter``."""
    return trunc(to_day(moment), unit)


def on_days(day: Column, days: Collection[date]) -> Column:
    """Check whether a date is in ``days``, using range predicates to enable data skipping."""
    return _in_date_ranges(
        day, days, lambda period: day.between(period.start, period.end)
    )


def during_days(moment: Column, days: Collection[date]) -> Column:
    """Check whether a timestamp falls on one of ``days``. See :func:`on_days`."""

    def in_period(period: Period) -> Column:
        end_ts = datetime.combine(period.end, time.max)
        return moment.between(
            timestamp_ntz_literal(start_of_day(period.start)),
            timestamp_ntz_literal(end_ts),
        )

    return _in_date_ranges(to_day(moment), days, in_period)


def touches_days(start: Column, end: Column, days: Collection[date]) -> Column:
    """Check whether the date range ``[start, end]`` overlaps ``days``, using range predicates."""

    def overlaps_any(periods: list[Period]) -> Column:
        if len(periods) > 1:
            return overlaps_any(periods[::2]) | overlaps_any(periods[1::2])
        return (end >= periods[0].start) & (start <= periods[0].end)

    return overlaps_any(merge_consecutive_days(days)) if days else lit(False)


def _in_date_ranges(
    day: Column, days: Collection[date], in_period: Callable[[Period], Column]
) -> Column:
    periods = merge_consecutive_days(days)
    if len(periods) <= _MAX_RANGES:
        return reduce(operator.or_, map(in_period, periods), lit(False))
    is_listed = array_contains(typed_literal(sorted(days), "array<date>"), day)
    return in_period(Period(periods[0].start, periods[-1].end)) & is_listed


def ceil_to_date(moment: Column) -> Column:
    """Return the date of the first midnight at or after a timestamp."""
    day = to_day(moment)
    return when(moment == day.cast("timestamp_ntz"), day).otherwise(date_add(day, 1))


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the whole seconds between two timestamps, or null if ``end`` precedes ``start``."""
    return when(end >= start, (end - start).cast("bigint"))


def second_of_day(moment: Column) -> Column:
    """Return a timestamp's time of day in whole seconds since midnight."""
    return (moment - to_day(moment).cast("timestamp_ntz")).cast("bigint")


def time_slot(moment: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains a timestamp."""
    epoch_days = unix_date(to_day(moment)).cast("bigint")
    return floor(
        (epoch_days * SECONDS_PER_DAY + second_of_day(moment)) / bucket_seconds
    )


def working_days(start: Column | str, end: Column | str) -> Column:
    """Count calendar days between two dates, minus two per Saturday-to-Sunday boundary crossed.

    Holidays are not excluded. Friday to Monday is 1, and Saturday to Sunday is -1.
    """
    start_day, end_day = (
        datediff(to_day(ts), lit(_REFERENCE_SUNDAY)) for ts in (start, end)
    )
    weekends = floor(end_day / 7) - floor(start_day / 7)
    return (end_day - start_day - 2 * weekends).cast("int")


def within_target(age: Column, limit: int) -> Column:
    """Return 1 if ``age`` is non-null and at most ``limit``, otherwise 0."""
    return when(age <= limit, 1).otherwise(0)
