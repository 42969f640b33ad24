"""Exact percentiles of integer measures, such as days or seconds, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when


def build_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Compute ``frequency``, cumulative count ``at_most`` and ``group_size`` per group and value.

    Only each group's distinct values are sorted, not its individual rows. For pre-aggregated
    input, ``weight`` names the count column.
    """
    row_weight = lit(1) if weight is None else col(weight)
    counts_df = df.groupBy(*keys, value_col).agg(F.sum(row_weight).alias("frequency"))
    window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts_df.withColumns(
        {
            "at_most": F.sum("frequency").over(window),
            "group_size": F.sum("frequency").over(full_window),
        }
    )


def histogram_percentile(value_col: str, percent: int) -> Column:
    """Return the nearest-rank percentile (0-100) as an aggregate over :func:`build_histogram`."""
    return F.min(
        when(col("at_most") * 100 >= col("group_size") * percent, col(value_col))
    )
