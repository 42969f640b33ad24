"""Approximate distinct visitor counts from fixed-size, mergeable sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from officepulse.functions.dates import start_of, to_day
from officepulse.operators.joins import join_exploded_rows
from officepulse.operators.ordering import with_running_total
from officepulse.operators.shaping import explode_range
from officepulse.sources.outputs import publish_table
from officepulse.sources.tables import Source, open_tables
from officepulse.workspace import resolve_output_folder

# Log2 of the sketch sizes. Standard errors are about 0.8% and 0.4%, respectively.
HYPERLOGLOG_BITS = 14
THETA_BITS = 16


def build_daily_visitor_sketches(chat_records_df: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of visitors per ``day`` and ``skill``."""
    return (
        chat_records_df.dropna(subset=["visitor_id", "start_utc"])
        .groupBy(to_day("start_utc").alias("day"), "skill")
        .agg(hll_sketch_agg(_visitor_hash(), HYPERLOGLOG_BITS).alias("sketch"))
    )


def estimate_visitors_from_sketches(sketches_df: DataFrame) -> DataFrame:
    """Estimate daily, monthly and all-time visitors per skill by merging daily sketches."""
    period_starts = {
        "day": col("day"),
        "month": start_of("month", "day"),
        "all": lit(None).cast("date"),
    }
    periods = array(
        *(
            struct(lit(g).alias("grain"), s.alias("period_start"))
            for g, s in period_starts.items()
        )
    )
    return (
        sketches_df.select(inline(periods), "skill", "sketch")
        .groupBy("grain", "period_start", "skill")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("visitors"))
    )


def approx_distinct_visitors(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Estimate daily, monthly and all-time distinct visitors per skill.

    Daily sketches are written to ``<output>/visitor_sketches``, and all estimates derive from them.
    """
    sketches_df = build_daily_visitor_sketches(
        open_tables(spark, source)["chat_records"]
    )
    stored_df = publish_table(
        sketches_df, f"{resolve_output_folder(spark, output)}/visitor_sketches"
    )
    return estimate_visitors_from_sketches(stored_df)


def approx_skill_visitor_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the union and intersection of visitors for each pair of skills.

    The self-join uses one theta sketch per skill rather than individual visitors or chats.
    """
    sketches_df = (
        open_tables(spark, source)["chat_records"]
        .dropna(subset=["visitor_id", "skill"])
        .groupBy("skill")
        .agg(theta_sketch_agg(_visitor_hash(), THETA_BITS).alias("sketch"))
        .withColumn("one", lit(1))
    )
    numbered_df = with_running_total(sketches_df, ["skill"], "one", "number").drop(
        "one"
    )
    skill_b_df = numbered_df.toDF("skill_b", "sketch_b", "number_b")
    pairs_df = join_exploded_rows(
        explode_range(skill_b_df, lit(1), col("number_b") - 1, "number_a"),
        numbered_df.toDF("skill_a", "sketch_a", "number_a"),
        "number_a",
    )
    union_size = theta_sketch_estimate(theta_union("sketch_a", "sketch_b", THETA_BITS))
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return pairs_df.select(
        "skill_a",
        "skill_b",
        union_size.alias("either_visitors"),
        least(intersection_size, union_size).alias("both_visitors"),
    )


def _visitor_hash() -> Column:
    """Hash ``visitor_id``, because sketches ignore empty strings, which are valid IDs."""
    return xxhash64("visitor_id")
