"""Email SLA metrics: responses within two and four working days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnotnull,
    lag,
    lit,
    sequence,
    when,
)

from officepulse.functions.dates import start_of, to_day, within_target
from officepulse.functions.literals import STRING_ARRAY_TYPE, typed_literal, map_lookup
from officepulse.functions.statistics import totals
from officepulse.functions.text import is_subsidiary, split_codes, tag_with_kind
from officepulse.operators.joins import skew_aware_join
from officepulse.operators.ordering import with_rank
from officepulse.operators.shaping import alias_columns
from officepulse.plans.email.tasks import (
    CASE_TABLES,
    FAST_TARGET_DAYS,
    TARGET_DAYS,
    get_assignees,
    deduplicate_emails,
    email_turnaround_days,
    filter_email_tasks,
    has_valid_office_code,
    is_completed,
    with_assignee,
)
from officepulse.rules import ReportRules
from officepulse.sources.outputs import publish_text
from officepulse.sources.tables import Source, Tables, open_tables
from officepulse.workspace import materialize, resolve_output_folder

EMAIL_TABLES = (*CASE_TABLES, "offices", "report_rules")

SERVICE_FLAGS = {
    "responses_under_4_days": TARGET_DAYS,
    "responses_under_2_days": FAST_TARGET_DAYS,
}

# Maps each office-level email measure to the location-level measure it sums.
EMAIL_MEASURES = {
    "no_of_emails": "number_of_emails",
    "responded_in_four_days": "responses_under_4_days",
    "responded_in_two_days": "responses_under_2_days",
}


def service_flags() -> list[Column]:
    """Return the two SLA flags: 1 if the task closed within four or two working days, respectively."""
    return [
        within_target(email_turnaround_days(), days).alias(flag)
        for flag, days in SERVICE_FLAGS.items()
    ]


def closed_date() -> Column:
    """Return the close date, used as the email's reporting date."""
    return to_day("closed_at").alias("closed_date")


def email_sla_extract(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    matching: str | None = None,
) -> DataFrame:
    """Extract completed emails with their SLA flags, close date and office code.

    Emails without a close date or a valid code are excluded. A duplicate row in any of the four
    tables duplicates the email. The extract is written as text to ``<output>/emails``.

    Status and list title use the source's matching mode, which defaults to exact. Set ``matching``
    to ``loose`` to ignore case and trailing spaces.
    """
    tables = open_tables(spark, source).matching(matching).require(*CASE_TABLES)
    closed_emails = (
        filter_email_tasks(tables["tasks"], tables)
        .filter(is_completed(tables))
        .select("user_id", "list_copies", *service_flags(), closed_date())
        .dropna()
    )
    copy_indices = sequence(lit(1), col("list_copies") * col("link_copies"))
    # Rows cannot be pre-aggregated here, so the join itself handles the skew from shared logins.
    extract = materialize(
        skew_aware_join(
            closed_emails,
            get_assignees(tables).filter(has_valid_office_code(tables)),
            "user_id",
        )
        .withColumn("copy", explode(copy_indices))
        .select(
            lit(1).alias("number_of_emails"),
            *SERVICE_FLAGS,
            "closed_date",
            "member_number",
        )
    )
    publish_text(extract, f"{resolve_output_folder(spark, output)}/emails")
    return extract


def email_location_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Count completed emails and responses within SLA per close date, location name and parent code.

    Each email counts once, but its SLA flags count once per combination of duplicate source rows.
    """
    tables = open_tables(spark, source, *CASE_TABLES)
    enriched = with_assignee(_aggregate_completed_per_user(tables), tables)
    return enriched.groupBy("closed_date", "location_name", "member_number").agg(
        *_linked_totals()
    )


def _aggregate_completed_per_user(
    tables: Tables, **extra_group_keys: Column
) -> DataFrame:
    """Pre-aggregate completed emails per user and day to reduce join skew from shared triage logins."""
    columns = (
        "user_id",
        closed_date(),
        *service_flags(),
        *alias_columns(extra_group_keys),
    )
    return (
        deduplicate_emails(tables, is_completed(tables), *columns)
        .groupBy("user_id", "closed_date", *extra_group_keys)
        .agg(
            count("*").alias("number_of_emails"),
            *(F.sum(col(flag) * col("copies")).alias(flag) for flag in SERVICE_FLAGS),
        )
    )


def _linked_totals() -> list[Column]:
    link_copies = coalesce("link_copies", lit(1))
    sla_totals = (F.sum(col(flag) * link_copies).alias(flag) for flag in SERVICE_FLAGS)
    return [F.sum("number_of_emails").alias("number_of_emails"), *sla_totals]


def office_join_keys(rules: ReportRules) -> Column:
    """Return an office's join keys: its configured name if it is a subsidiary, otherwise its codes."""
    member_number = col("member_number")
    name_keys = tag_with_kind(
        "name", array_compact(array(map_lookup(member_number, rules.email_names)))
    )
    return when(is_subsidiary(member_number), name_keys).otherwise(
        tag_with_kind("code", split_codes(member_number))
    )


def location_join_keys(rules: ReportRules) -> Column:
    """Return a location's join keys: its parent's code and any configured names its name contains."""
    names = typed_literal(
        sorted(set(rules.email_names.values()) - {None}), STRING_ARRAY_TYPE
    )
    matched_names = F.filter(names, lambda name: col("location_name").contains(name))
    return concat(
        tag_with_kind("code", array("member_number")),
        tag_with_kind("name", matched_names),
    )


def attribute_emails_to_offices(
    tables: Tables, **extra_group_keys: Column
) -> DataFrame:
    """Return email measures per office, day and join key, without rolling them up per office.

    Offices and assignees are exploded into code and name keys, then matched in a single equi-join.
    ``extra_group_keys`` adds task-level grouping columns.
    """
    location_key = explode(location_join_keys(tables.rules)).alias("route")
    if tables.email_totals is None:
        assignees = get_assignees(tables).select("user_id", "link_copies", location_key)
        keyed_totals = skew_aware_join(
            _aggregate_completed_per_user(tables, **extra_group_keys),
            assignees,
            "user_id",
        )
    else:
        keyed_totals = tables.email_totals.select(
            "*", location_key, lit(1).alias("link_copies")
        )
    per_key = (
        keyed_totals.filter(isnotnull("closed_date"))
        .groupBy("route", col("closed_date").alias("answered_date"), *extra_group_keys)
        .agg(*_linked_totals())
        .withColumnsRenamed(
            {old_name: new_name for new_name, old_name in EMAIL_MEASURES.items()}
        )
    )
    office_key = explode(office_join_keys(tables.rules)).alias("route")
    return skew_aware_join(
        per_key, tables["offices"].select("office_id", office_key), "route"
    ).drop("route")


def email_office_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Count emails and responses within SLA per office and close date.

    A subsidiary matches locations whose name contains its configured name; other offices match on
    the location's parent code. An email can therefore count for both a subsidiary and its parent.
    """
    attributed = attribute_emails_to_offices(open_tables(spark, source, *EMAIL_TABLES))
    return attributed.groupBy("office_id", "answered_date").agg(*totals(EMAIL_MEASURES))


def office_sla_league(spark: SparkSession, source: Source) -> DataFrame:
    """Rank offices by four-day SLA rate each month, and include the previous month's rank."""
    monthly = materialize(
        attribute_emails_to_offices(open_tables(spark, source, *EMAIL_TABLES))
        .groupBy("office_id", start_of("month", "answered_date").alias("month_start"))
        .agg(
            F.sum("no_of_emails").alias("emails"),
            F.sum("responded_in_four_days").alias("in_four_days"),
        )
        .withColumn("four_day_rate", col("in_four_days") / col("emails"))
    )
    office_window = Window.partitionBy("office_id").orderBy("month_start")
    is_consecutive_month = lag("month_start").over(office_window) == add_months(
        "month_start", -1
    )
    return with_rank(monthly, ["month_start"], "four_day_rate", "sla_rank").withColumn(
        "previous_rank", when(is_consecutive_month, lag("sla_rank").over(office_window))
    )
