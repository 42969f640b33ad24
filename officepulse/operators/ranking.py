"""First, last and top-N rows per group. Each task prunes its rows before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    desc,
    isnull,
    max_by,
    min_by,
    posexplode,
    sort_array,
    struct,
)

from officepulse.operators.joins import skew_aware_join
from officepulse.workspace import materialize


def first_per_key(df: DataFrame, keys: Sequence[str], *order: str) -> DataFrame:
    """Return the full row with the lowest ``order`` for each key, preserving nulls."""
    return _deduplicate_by_key(df, keys, order, min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], *order: str) -> DataFrame:
    """Return the full row with the highest ``order`` for each key, preserving nulls."""
    return _deduplicate_by_key(df, keys, order, max_by)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = struct(*(name for name in df.columns if name not in keys))
    deduped_df = df.groupBy(*keys).agg(
        agg_func(values, struct(*order)).alias("_picked")
    )
    return deduped_df.select(
        *(name if name in keys else f"_picked.{name}" for name in df.columns)
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def top_n_with_share(
    counts_df: DataFrame,
    keys: Sequence[str],
    item_col: str,
    measure_col: str,
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return each group's top items and their ``share`` of its total; ties sort by ``item_col``."""
    counts_df = materialize(counts_df)
    totals_df = counts_df.groupBy(*keys).agg(F.sum(measure_col).alias("_whole"))
    top_df = top_n_per_group(
        counts_df, keys, [desc(measure_col), item_col], limit, rank_col
    )
    share = (col(measure_col) / col("_whole")).alias("share")
    return skew_aware_join(top_df, totals_df, keys, nulls_match=True).select(
        *keys, rank_col, item_col, measure_col, share
    )


def sort_by_time(df: DataFrame, time_col: str, *tiebreakers: str) -> DataFrame:
    """Sort by ``time_col`` ascending, with nulls last."""
    return df.orderBy(asc_nulls_last(time_col), *tiebreakers)


def preview(df: DataFrame, time_col: str, tiebreaker: str, limit: int) -> DataFrame:
    """Return the first ``limit`` rows in chronological order, numbered from 1 in ``row_no``."""
    first_rows_df = sort_by_time(df, time_col, tiebreaker).limit(limit)
    sortable = struct(
        isnull(time_col), time_col, tiebreaker, struct(*df.columns).alias("row")
    )
    numbered_df = first_rows_df.agg(
        sort_array(collect_list(sortable)).alias("rows")
    ).select(posexplode("rows").alias("position", "entry"))
    return numbered_df.select((col("position") + 1).alias("row_no"), "entry.row.*")
