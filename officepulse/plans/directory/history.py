"""Maintenance and validation of the office group history. Both period bounds are inclusive."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    datediff,
    equal_null,
    explode,
    greatest,
    least,
    lit,
    when,
)

from officepulse.functions.dates import ceil_to_date, timestamp_ntz_literal, to_day
from officepulse.functions.text import split_codes
from officepulse.operators.intervals import find_overlapping_pairs, find_date_gaps
from officepulse.operators.joins import skew_aware_join, null_safe_anti_join
from officepulse.operators.ranking import first_per_key
from officepulse.operators.shaping import union_by_name
from officepulse.periods import ONE_DAY, RUN_DAY, start_of_day
from officepulse.plans.directory.groups import directory_group
from officepulse.sources.stored import StoredTable
from officepulse.sources.tables import Source, open_tables
from officepulse.workspace import resolve_output_folder

OPEN_END_DATE = datetime(2099, 12, 31)


def history_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find the uncovered date ranges between each office code's history periods."""
    periods_df = open_tables(spark, source)["office_history"].select(
        col("old_membership_number").alias("member_number"),
        ceil_to_date(col("start_date")).alias("first_day"),
        to_day("end_date").alias("last_day"),
    )
    gaps_df = find_date_gaps(
        periods_df.dropna(), "member_number", "first_day", "last_day"
    )
    return gaps_df.withColumn(
        "gap_days", (datediff("gap_end", "gap_start") + 1).cast("bigint")
    )


def history_overlaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find overlapping period pairs per office code, where only source order determines the group."""
    code_col = "old_membership_number"
    periods_df = open_tables(spark, source)["office_history"].filter(
        col(code_col).isNotNull() & (col("start_date") <= col("end_date"))
    )
    overlaps_df = find_overlapping_pairs(
        periods_df.drop("old_lca_name"), code_col, "seq", "start_date", "end_date"
    )
    is_same_group = col("earlier.old_ops_group").eqNullSafe(col("later.old_ops_group"))
    return overlaps_df.select(
        least("earlier.seq", "later.seq").alias("seq_first"),
        greatest("earlier.seq", "later.seq").alias("seq_second"),
        col(f"earlier.{code_col}").alias("member_number"),
        col("later.start_date").alias("overlap_start"),
        least("earlier.end_date", "later.end_date").alias("overlap_end"),
        (~is_same_group).alias("groups_differ"),
    )


def office_history_merge(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Merge the current directory into the SCD Type 2 history in ``<output>/office_history``.

    A new table is initialized from ``office_history``. Periods are closed and opened in a single
    commit, and reapplying the same directory leaves them unchanged.
    """
    tables = open_tables(spark, source, "offices", "office_history")
    history_table = StoredTable(
        spark, f"{resolve_output_folder(spark, output)}/office_history"
    )
    if not history_table.exists():
        initial_df = tables["office_history"].withColumnRenamed("seq", "source_seq")
        history_table.replace(initial_df.withColumn("outcome", lit("kept")))
    history_table.replace(
        apply_snapshot(
            history_table.read(), build_directory_snapshot(tables["offices"]), run_day
        )
    )
    return history_table.read()


def build_directory_snapshot(offices_df: DataFrame) -> DataFrame:
    """Return each code's ``lca`` and ``service_group``, taken from its lowest ``office_id``."""
    office_codes_df = offices_df.select(
        explode(split_codes(col("member_number"))).alias("old_membership_number"),
        "office_id",
        "lca",
        directory_group().alias("service_group"),
    ).filter(col("old_membership_number") != "")
    return first_per_key(office_codes_df, ["old_membership_number"], "office_id").drop(
        "office_id"
    )


def apply_snapshot(
    history_df: DataFrame, snapshot_df: DataFrame, run_day: date
) -> DataFrame:
    """Close current periods that differ from the snapshot, and insert one where none matches."""
    code_col = "old_membership_number"
    run_day_start = timestamp_ntz_literal(start_of_day(run_day))
    joined_df = skew_aware_join(
        history_df, snapshot_df.withColumn("listed", lit(True)), code_col, "left"
    )
    is_current = col("listed") & run_day_start.between(
        col("start_date"), col("end_date")
    )
    is_unchanged = equal_null("old_lca_name", "lca") & equal_null(
        "old_ops_group", "service_group"
    )
    should_close = is_current & ~is_unchanged
    previous_day = timestamp_ntz_literal(start_of_day(run_day - ONE_DAY))
    updated_df = joined_df.withColumns(
        {
            "end_date": when(should_close, previous_day).otherwise(col("end_date")),
            "outcome": when(should_close, "closed").otherwise("kept"),
        }
    )
    inserted_df = null_safe_anti_join(
        snapshot_df, joined_df.filter(is_current & is_unchanged), code_col
    ).select(
        code_col,
        col("lca").alias("old_lca_name"),
        col("service_group").alias("old_ops_group"),
        run_day_start.alias("start_date"),
        timestamp_ntz_literal(OPEN_END_DATE).alias("end_date"),
        lit("inserted").alias("outcome"),
    )
    return union_by_name(updated_df.select(*history_df.columns), inserted_df)
