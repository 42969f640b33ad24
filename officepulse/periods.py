"""Date ranges and default reporting periods."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from itertools import groupby

ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class Period(Collection[date]):
    """An inclusive date range from ``start`` to ``end``; empty if ``start`` is after ``end``."""

    start: date
    end: date

    def __len__(self) -> int:
        return max((self.end - self.start).days + 1, 0)

    def __iter__(self) -> Iterator[date]:
        return (self.start + offset * ONE_DAY for offset in range(len(self)))

    def __contains__(self, day: object) -> bool:
        return isinstance(day, date) and self.start <= day <= self.end


def merge_consecutive_days(days: Iterable[date]) -> list[Period]:
    """Merge days into the fewest periods that cover them exactly, in chronological order."""
    runs = groupby(
        enumerate(sorted(set(days))), lambda entry: entry[1].toordinal() - entry[0]
    )
    return [
        Period(run[0][1], run[-1][1]) for run in (list(entries) for _, entries in runs)
    ]


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of ``day`` as a naive datetime."""
    return datetime.combine(day, time.min)


# Default reporting calendar. Every report accepts a parameter to override its dates.
RUN_DAY = date(2022, 7, 1)
REPORTING_PERIOD = Period(date(2022, 2, 14), RUN_DAY - ONE_DAY)
ACTIVITY_PERIOD = Period(date(2021, 6, 1), RUN_DAY - ONE_DAY)
BACKFILL_PERIOD = Period(date(2020, 1, 1), RUN_DAY - ONE_DAY)
ACTIVITY_TO_RUN_DAY = Period(ACTIVITY_PERIOD.start, RUN_DAY)
PREVIOUS_RUN_DAY = date(2022, 6, 1)
FIRST_INGEST_CUTOFF = date(2022, 1, 1)
HOLDOUT_START = date(2022, 4, 1)
FORECAST_START = date(2022, 6, 3)
