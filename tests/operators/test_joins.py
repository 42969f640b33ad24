"""Tests for lookup joins, anti joins and filters."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, when, xxhash64
from pyspark.sql.types import StructType

from officepulse.operators.joins import (
    MAX_BROADCAST_BYTES,
    skew_aware_join,
    null_safe_anti_join,
    join_exploded_rows,
)
from officepulse.operators.shaping import conform_to_schema, exclude_values
from tests.support import (
    LARGE_DATA_CONF,
    get_final_plan,
    create_df,
    collect_sorted_rows,
    settings,
)


def names(spark, *values):
    return create_df(spark, "name string", [(value,) for value in values])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_partition_is_split_when_joining_aggregated_dimension(spark, how):
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    fact_df = spark.range(0, 60_000, 1, 8).select(
        join_key, xxhash64("id").alias("payload")
    )
    dim_df = spark.range(50_000).groupBy(col("id").alias("key")).count()
    with settings(spark, LARGE_DATA_CONF):
        plan = get_final_plan(
            skew_aware_join(fact_df, dim_df, "key", how).groupBy("key").max()
        )
    assert "skew=true" in plan


@pytest.mark.parametrize(
    ("measured_bytes", "strategy"),
    [
        (None, "SortMergeJoin"),
        (MAX_BROADCAST_BYTES + 1, "SortMergeJoin"),
        (800, "BuildRight"),
    ],
)
def test_exploded_rows_are_never_broadcast(spark, measured_bytes, strategy):
    exploded_df = spark.range(1).select(explode(sequence("id", lit(999))).alias("id"))
    assert "BuildLeft" in get_final_plan(
        skew_aware_join(exploded_df, spark.range(100), "id")
    )
    assert strategy in get_final_plan(
        join_exploded_rows(exploded_df, spark.range(100), "id", measured_bytes)
    )


def test_null_keys_match_only_in_null_safe_mode(spark):
    fact_df = names(spark, "a", None)
    dim_df = names(spark, None).withColumn("found", lit(1))
    assert collect_sorted_rows(skew_aware_join(fact_df, dim_df, "name")) == []
    assert collect_sorted_rows(skew_aware_join(fact_df, dim_df, "name", "left")) == [
        (None, None),
        ("a", None),
    ]
    assert collect_sorted_rows(
        skew_aware_join(fact_df, dim_df, "name", nulls_match=True)
    ) == [(None, 1)]


def test_anti_join_removes_all_rows_with_matching_key(spark):
    unmatched_df = null_safe_anti_join(
        names(spark, "A", "A", "B", "B", None), names(spark, "B", None), "name"
    )
    assert collect_sorted_rows(unmatched_df) == [("A",), ("A",)]


@pytest.mark.parametrize(
    ("excluded", "kept"), [(["a"], [None, "A"]), ([], [None, "A", "a"])]
)
def test_exclude_values_preserves_nulls(spark, excluded, kept):
    filtered_df = exclude_values(names(spark, "a", "A", None), "name", excluded)
    assert collect_sorted_rows(filtered_df) == [(name,) for name in kept]


def test_conform_to_schema_adds_drops_and_casts_columns(spark):
    df = create_df(spark, "extra string, size string", [("x", "7")])
    assert collect_sorted_rows(
        conform_to_schema(df, StructType.fromDDL("size long, absent date"))
    ) == [(7, None)]
