"""Reconcile office call totals with the phone system's totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, greatest, isnull, when

from officepulse.functions.dates import start_of
from officepulse.functions.literals import is_one_of
from officepulse.functions.statistics import total, totals
from officepulse.operators.joins import skew_aware_join
from officepulse.plans.phone.calls import (
    CALL_FLAGS,
    PHONE_TABLES,
    get_office_phone_codes,
)
from officepulse.sources.tables import Source, open_tables


def phone_call_accounting(spark: SparkSession, source: Source) -> DataFrame:
    """Total all phone rows by month and outcome: excluded, unmatched, null flag, shared or counted.

    ``source_calls`` sums to the phone system's total and ``reported_calls`` to the offices' total.
    """
    tables = open_tables(spark, source, *PHONE_TABLES)
    has_null_flag = greatest(*map(isnull, CALL_FLAGS))
    calls_by_code = (
        tables["phone_daily"]
        .groupBy(
            "member_number",
            start_of("month", "answered_date").alias("month_start"),
            is_one_of(col("answered_member"), tables.rules.excluded_lines).alias(
                "excluded"
            ),
            has_null_flag.alias("lacks_flag"),
        )
        .agg(
            count("*").alias("source_rows"),
            total("number_of_calls").alias("source_calls"),
        )
    )
    office_counts = (
        get_office_phone_codes(tables)
        .groupBy("member_number")
        .agg(count("*").alias("offices"))
    )
    outcome = (
        when(col("excluded"), "excluded_line")
        .when(isnull("month_start"), "no_date")
        .when(isnull("member_number"), "no_code")
        .when(isnull("offices"), "unknown_code")
        .when(col("lacks_flag"), "null_flag")
        .when(col("offices") > 1, "shared")
        .otherwise("counted")
    )
    reported_calls = when(
        col("outcome").isin("shared", "counted"), col("source_calls") * col("offices")
    )
    return (
        skew_aware_join(calls_by_code, office_counts, "member_number", "left")
        .withColumn("outcome", outcome)
        .groupBy("month_start", "outcome")
        .agg(
            *totals(["source_rows", "source_calls"]),
            total(reported_calls).alias("reported_calls"),
        )
    )
