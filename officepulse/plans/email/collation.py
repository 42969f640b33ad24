"""Audit how text collation affects the email metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from officepulse.functions.dates import start_of
from officepulse.functions.statistics import totals
from officepulse.operators.joins import skew_aware_join
from officepulse.operators.shaping import union_by_name
from officepulse.plans.email.service_levels import SERVICE_FLAGS, service_flags
from officepulse.plans.email.tasks import (
    CASE_TABLES,
    get_assignees,
    filter_email_tasks,
    has_valid_office_code,
    is_completed,
)
from officepulse.sources.tables import Source, open_tables
from officepulse.workspace import materialize

_MEASURES = ("emails", "in_four_days", "in_two_days")
_GROUP_KEYS = ("month_start", "member_number")
_COLLATED_COLUMNS = ("task_list_id", "task_status")


def email_collation_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Compare email extract totals per month and office code under exact and loose matching.

    Loose matching ignores case and trailing spaces in the task status and list title, as many
    databases do, so its matches are a superset of the exact matches. Tasks are scanned once and
    pre-aggregated per text variant, then the aggregates are filtered for each matching mode.
    """
    tables = open_tables(spark, source, *CASE_TABLES)
    tables_by_mode = {mode: tables.matching(mode) for mode in ("exact", "loose")}
    month_start = start_of("month", "closed_at").alias("month_start")
    agg_exprs = [count("*"), *map(F.sum, SERVICE_FLAGS)]
    per_user = (
        filter_email_tasks(tables["tasks"], tables_by_mode["loose"])
        .filter(is_completed(tables_by_mode["loose"]) & isnotnull("closed_at"))
        .select(*_COLLATED_COLUMNS, "user_id", month_start, *service_flags())
        .groupBy(*_COLLATED_COLUMNS, "user_id", "month_start")
        .agg(*(expr.alias(name) for expr, name in zip(agg_exprs, _MEASURES)))
    )
    per_variant = materialize(
        skew_aware_join(
            per_user,
            get_assignees(tables).filter(has_valid_office_code(tables)),
            "user_id",
        )
        .groupBy(*_COLLATED_COLUMNS, *_GROUP_KEYS)
        .agg(*(F.sum(col(name) * col("link_copies")).alias(name) for name in _MEASURES))
    )

    def select_measures(mode: str) -> DataFrame:
        emails = filter_email_tasks(per_variant, tables_by_mode[mode]).filter(
            is_completed(tables_by_mode[mode])
        )
        measures = (
            (col(name) * col("list_copies")).alias(f"{mode}_{name}")
            for name in _MEASURES
        )
        return emails.select(*_GROUP_KEYS, *measures)

    combined = union_by_name(*map(select_measures, tables_by_mode))
    return combined.groupBy(*_GROUP_KEYS).agg(
        *totals(combined.drop(*_GROUP_KEYS).columns)
    )
