"""Daily calls per office, by direction, office hours and duration."""

from __future__ import annotations

from collections.abc import Callable
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr

from officepulse.functions.statistics import total, totals
from officepulse.functions.text import alias_code, split_codes
from officepulse.operators.joins import skew_aware_join
from officepulse.operators.shaping import exclude_values, alias_columns
from officepulse.sources.tables import Source, Tables, open_tables

PHONE_TABLES = ("phone_daily", "offices", "report_rules")
CALL_FLAGS = ("outbound_any", "within_office_hours", "duration_greater_than_31")

# The phone table columns that reports require.
PHONE_COLUMNS = (
    "answered_date",
    "member_number",
    "answered_member",
    *CALL_FLAGS,
    "number_of_calls",
)


class Bucket(NamedTuple):
    """One combination of the three call flags."""

    outbound: bool
    within_hours: bool
    long: bool

    @property
    def column(self) -> str:
        """The name of this bucket's call count column."""
        direction = "outbound" if self.outbound else "inbound"
        hours = "within" if self.within_hours else "outside"
        duration = "long" if self.long else "short"
        return f"no_of_{direction}_{hours}_office_hours_{duration}_duration_calls"

    def calls(self) -> Column:
        """Sum the calls in this bucket. Rows with a null flag match no bucket."""
        condition = " AND ".join(
            f"{flag} = {value}" for flag, value in zip(CALL_FLAGS, self)
        )
        return expr(
            f"sum(if({condition}, coalesce(number_of_calls, 0), 0)) AS {self.column}"
        )


BUCKETS = [
    Bucket(*flags) for flags in product((False, True), (True, False), (False, True))
]


def bucket_columns(predicate: Callable[[Bucket], bool]) -> list[str]:
    """Return the call count column names of the buckets that match ``predicate``."""
    return [bucket.column for bucket in BUCKETS if predicate(bucket)]


CALL_MEASURES = [bucket.column for bucket in BUCKETS]
INBOUND_MEASURES = bucket_columns(lambda bucket: not bucket.outbound)
OUTBOUND_MEASURES = bucket_columns(lambda bucket: bucket.outbound)

# Headline metrics count only real conversations: long-duration calls within office hours.
HEADLINE_CALLS = {
    "no_of_inbound_calls": Bucket(outbound=False, within_hours=True, long=True).column,
    "no_of_outbound_calls": Bucket(outbound=True, within_hours=True, long=True).column,
}


def headline_calls() -> list[Column]:
    """Return the two headline metrics, selected from the eight call count columns."""
    return [col(bucket_col).alias(name) for name, bucket_col in HEADLINE_CALLS.items()]


def get_office_phone_codes(tables: Tables) -> DataFrame:
    """Return one row per office and ``member_number`` that identifies it in the phone system."""
    codes = split_codes(alias_code(col("member_number"), tables.rules.phone_aliases))
    return tables["offices"].select("office_id", explode(codes).alias("member_number"))


def attribute_calls_to_offices(tables: Tables, **group_cols: Column) -> DataFrame:
    """Return the eight call counts per office, day and code, without rolling up merged offices.

    Calls are pre-aggregated by code and day before the join, so a high-volume code contributes one
    row per day. ``group_cols`` adds further grouping columns.
    """
    included_calls = exclude_values(
        tables["phone_daily"], "answered_member", tables.rules.excluded_lines
    )
    calls_by_code = (
        included_calls.filter(col("answered_date").isNotNull())
        .groupBy("member_number", "answered_date", *alias_columns(group_cols))
        .agg(*(bucket.calls() for bucket in BUCKETS))
    )
    return skew_aware_join(
        calls_by_code, get_office_phone_codes(tables), "member_number"
    ).drop("member_number")


def phone_call_buckets(spark: SparkSession, source: Source) -> DataFrame:
    """Return each office's daily call counts in eight buckets, for days on which it has phone rows.

    Excluded lines are filtered out. Calls are attributed to every office that lists their code, and
    an office with a phone alias is matched on the alias only.
    """
    office_calls = attribute_calls_to_offices(open_tables(spark, source, *PHONE_TABLES))
    return office_calls.groupBy("office_id", "answered_date").agg(
        *totals(CALL_MEASURES)
    )


def inbound_calls_per_code(tables: Tables) -> DataFrame:
    """Sum inbound ``calls`` per code and day, without applying aliases or exclusions."""
    return (
        tables["phone_daily"]
        .filter(~col("outbound_any"))
        .dropna(subset=["member_number", "answered_date"])
        .groupBy("member_number", "answered_date")
        .agg(total("number_of_calls").alias("calls"))
    )
