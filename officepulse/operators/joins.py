"""Equi-joins that handle data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

MAX_BROADCAST_BYTES = 10 * 2**20


def skew_aware_join(
    df: DataFrame,
    dimension_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df`` to ``dimension_df`` so that Spark can split skewed keys across tasks.

    Adaptive query execution (AQE) splits a skewed join only if both sides were shuffled for that
    join, which is not the case when one side was just grouped by the join key. Null-safe equality
    forces dedicated shuffles for the join. No join hint is set, so Spark broadcasts a side only
    if its measured size is small.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        nulls_match: whether null join keys match each other.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if not nulls_match:
        keys_not_null = " AND ".join(f"`{key}` IS NOT NULL" for key in join_keys)
        dimension_df = dimension_df.filter(keys_not_null)
        if how in ("inner", "left_semi"):
            df = df.filter(keys_not_null)
    aliases = {key: f"_{key}_looked_up" for key in join_keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return df.join(dimension_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_exploded_rows(
    exploded_df: DataFrame,
    dimension_df: DataFrame,
    on: str,
    dimension_bytes: int | None = None,
) -> DataFrame:
    """Inner-join heavily exploded rows to a dimension using :func:`skew_aware_join`.

    Spark estimates their size from the input to the explode, so it might broadcast billions of
    rows. A sort-merge join is therefore forced, unless the caller's measured ``dimension_bytes``
    is small enough to broadcast the dimension and broadcast joins are enabled.
    """
    threshold = exploded_df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    )
    is_small = dimension_bytes is not None and dimension_bytes <= MAX_BROADCAST_BYTES
    strategy = "broadcast" if is_small and not threshold.startswith("-") else "merge"
    return skew_aware_join(exploded_df, dimension_df.hint(strategy), on)


def null_safe_anti_join(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose key is not in ``other_df``. Null keys match, and duplicates are kept."""
    return skew_aware_join(
        df, other_df.select(key).distinct(), key, "left_anti", nulls_match=True
    )
