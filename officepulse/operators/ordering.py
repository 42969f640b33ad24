"""Running totals, ranks and lead values over groups of any size.

A plain window sorts each group in one task. These operators instead range-partition the data by
sort order, process the roughly equal partitions in parallel, and combine the results using one
summary row per partition. Partitions are materialized first, so their bounds survive executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    get,
    lag,
    lead,
    spark_partition_id,
    struct,
    when,
)

from officepulse.functions.literals import typed_literal
from officepulse.functions.statistics import total
from officepulse.operators.joins import skew_aware_join
from officepulse.operators.ranking import first_per_key
from officepulse.workspace import materialize, parallelism


def _range_partition(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    partitioned_df = df.repartitionByRange(parallelism(df.sparkSession), *order)
    return materialize(partitioned_df.withColumn("_slice", spark_partition_id()))


def with_running_total(
    df: DataFrame, order: Sequence[Column | str], count_col: str, name: str
) -> DataFrame:
    """Add the inclusive cumulative sum of ``count_col``. ``order`` must have no ties."""
    partitioned_df = _range_partition(df, order)
    subtotals = dict(partitioned_df.groupBy("_slice").agg(total(count_col)).collect())
    offsets = accumulate(
        (subtotals.get(n, 0) for n in range(max(subtotals, default=0))), initial=0
    )
    offset = get(typed_literal(list(offsets), "array<bigint>"), col("_slice"))
    window = (
        Window.partitionBy("_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.withColumn(name, offset + F.sum(count_col).over(window)).drop(
        "_slice"
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], score_col: str, name: str
) -> DataFrame:
    """Add each row's rank within its group by descending ``score_col``, with gaps after ties."""
    tie_counts_df = df.groupBy(*keys, score_col).agg(count("*").alias("_tied"))
    cumulative_df = with_running_total(
        tie_counts_df, [*keys, desc(score_col)], "_tied", "_through"
    ).withColumn("_ahead", col("_through") - col("_tied"))
    group_offsets_df = cumulative_df.groupBy(*keys).agg(
        F.min("_ahead").alias("_other_groups")
    )
    ranks_df = skew_aware_join(
        cumulative_df, group_offsets_df, keys, nulls_match=True
    ).select(*keys, score_col, (col("_ahead") - col("_other_groups") + 1).alias(name))
    return skew_aware_join(df, ranks_df, [*keys, score_col], nulls_match=True)


def with_next_value(
    df: DataFrame, key: str, order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add the ``value`` of the next row with the same non-null key; null for a key's last row."""
    partitioned_df = _range_partition(df, [key, *order])
    key_window = Window.partitionBy(key).orderBy("_slice")
    first_rows_df = first_per_key(partitioned_df, ["_slice"], key, *order).select(
        col(key).alias("_head_key"),
        lag("_slice", default=0).over(key_window).alias("_follows_from"),
        (col("_slice") - 1).alias("_follows_to"),
        col(value).alias("_head_value"),
    )
    join_condition = (col(key) == col("_head_key")) & col("_slice").between(
        col("_follows_from"), col("_follows_to")
    )
    local_lead = lead(struct(value)).over(
        Window.partitionBy("_slice", key).orderBy(*order)
    )
    next_value = when(local_lead.isNull(), col("_head_value")).otherwise(
        local_lead[value]
    )
    # Safe to broadcast: there is one row per partition, regardless of input size.
    joined_df = partitioned_df.join(broadcast(first_rows_df), join_condition, "left")
    return joined_df.select(*df.columns, next_value.alias(name))
