"""Select email tasks from the case system's reporting tables and map them to offices.

Any of these tables may contain duplicate rows. Duplicates are counted rather than joined, so a
report can either ignore them or multiply by the count to reproduce a plain SQL join's fan-out.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    map_from_arrays,
    struct,
    when,
)

from officepulse.functions.dates import working_days
from officepulse.functions.literals import typed_literal
from officepulse.operators.joins import skew_aware_join
from officepulse.sources.tables import Tables

CASE_LOOKUPS = ("task_lists", "staff_users", "locations")
CASE_TABLES = ("tasks", *CASE_LOOKUPS)

# Task columns required for SLA metrics.
TASK_COLUMNS = (
    "id",
    "task_list_id",
    "user_id",
    "created_at",
    "closed_at",
    "task_status",
)

COMPLETED = "completed"

TARGET_DAYS = 4
FAST_TARGET_DAYS = 2


def is_completed(tables: Tables) -> Column:
    """Check whether a task is completed."""
    return tables.conventions.for_matching("task_status") == COMPLETED


def is_waiting(tables: Tables) -> Column:
    """Check whether a task is open or in progress."""
    return tables.conventions.for_matching("task_status").isin("open", "in_progress")


def email_turnaround_days() -> Column:
    """Return the number of working days from a task's creation to its close."""
    return working_days("created_at", "closed_at")


def has_valid_office_code(tables: Tables) -> Column:
    """Check that ``member_number`` is neither null nor the placeholder code."""
    return col("member_number") != tables.conventions.placeholder_code


def filter_email_tasks(tasks: DataFrame, tables: Tables) -> DataFrame:
    """Filter to tasks on an email list, keeping duplicates and adding the list's ``list_copies``.

    There are usually few lists, so their ids become a filter pushed down to the scan. A join is
    used only when there are many.
    """
    if tables.email_list_rows is None:
        email_lists = (
            tables["task_lists"]
            .filter(tables.conventions.is_email_list())
            .groupBy(col("id").alias("task_list_id"))
            .agg(count("*").alias("list_copies"))
        )
        return skew_aware_join(tasks, email_lists, "task_list_id")
    counts_by_id = Counter(tables.email_list_rows)
    ids, counts = (
        typed_literal(list(values), "array<bigint>")
        for values in (counts_by_id, counts_by_id.values())
    )
    email_tasks = tasks.filter(col("task_list_id").isin(list(counts_by_id)))
    return email_tasks.withColumn(
        "list_copies", map_from_arrays(ids, counts)[col("task_list_id")]
    )


def deduplicate_emails(
    tables: Tables, condition: Column, *columns: Column | str
) -> DataFrame:
    """Deduplicate emails matching ``condition``, returning ``id``, ``columns`` and a ``copies`` count.

    Only the requested columns are shuffled, and keying on task id keeps partitions balanced.
    """
    emails = filter_email_tasks(tables["tasks"], tables).filter(condition)
    return emails.groupBy("id", *columns).agg(F.sum("list_copies").alias("copies"))


def get_assignees(tables: Tables) -> DataFrame:
    """Return one row per ``user_id`` with the user's location and its immediate parent.

    ``location_name`` comes from the location, but ``member_number`` comes from the parent.
    ``location_id`` and ``parent_id`` are null when the join finds no match. ``link_copies`` counts
    the combinations of user, location and parent rows.
    """
    users = (
        tables["staff_users"].groupBy(col("id").alias("user_id"), "location_id").count()
    )
    locations = (
        tables["locations"]
        .groupBy("id", "name", "office_group_id", "member_number")
        .count()
    )
    parents = locations.select(
        col("id").alias("office_group_id"), struct("*").alias("parent")
    )
    location_lookup = skew_aware_join(
        locations, parents, "office_group_id", "left"
    ).select(
        col("id").alias("location_id"),
        col("name").alias("location_name"),
        col("parent.id").alias("parent_id"),
        "parent.member_number",
        (col("count") * coalesce("parent.count", lit(1))).alias("place_copies"),
    )
    return skew_aware_join(users, location_lookup, "location_id", "left").select(
        "user_id",
        when(col("place_copies").isNotNull(), col("location_id")).alias("location_id"),
        "location_name",
        "parent_id",
        "member_number",
        (col("count") * coalesce("place_copies", lit(1))).alias("link_copies"),
    )


def with_assignee(df: DataFrame, tables: Tables) -> DataFrame:
    """Add the columns from :func:`get_assignees`, all null when ``user_id`` has no match."""
    return skew_aware_join(df, get_assignees(tables), "user_id", "left")
