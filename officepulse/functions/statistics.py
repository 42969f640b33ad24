"""Aggregation and statistics helpers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, sqrt, when


def total(value: Column | str) -> Column:
    """Sum over a group, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def totals(columns: Iterable[str]) -> list[Column]:
    """Return the :func:`total` of each column, aliased to its original name."""
    return [expr(f"coalesce(sum(`{name}`), 0) AS `{name}`") for name in columns]


def sum_columns(columns: Iterable[str]) -> Column:
    """Return the row-wise sum of the given columns."""
    return expr(" + ".join(f"`{name}`" for name in columns))


def wilson_interval(
    successes: Column, trials: Column, z: float
) -> tuple[Column, Column]:
    """Return the Wilson score interval, with a bound of exactly 0 or 1 if none or all succeed."""
    n = trials.cast("double")
    centre = successes + z * z / 2
    margin = z * sqrt(successes * (n - successes) / n + z * z / 4)
    lower = when(successes == 0, 0.0).otherwise((centre - margin) / (n + z * z))
    upper = when(successes == trials, 1.0).otherwise((centre + margin) / (n + z * z))
    return lower, upper
