"""Daily chat platform counts, attributed to offices by name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    size,
    sort_array,
)

from officepulse.functions.dates import on_days, start_of
from officepulse.functions.statistics import total, totals, wilson_interval
from officepulse.functions.text import name_stem
from officepulse.operators.joins import skew_aware_join
from officepulse.operators.matching import substring_join
from officepulse.operators.shaping import alias_columns, densify_daily_totals, zero_fill
from officepulse.periods import ACTIVITY_TO_RUN_DAY, Period
from officepulse.sources.outputs import publish_text
from officepulse.sources.tables import Source, Tables, open_tables
from officepulse.workspace import materialize, resolve_output_folder

CHAT_TABLES = ("chat_daily", "offices")

# Maps each office chat measure to the daily feed column it sums.
CHAT_MEASURES = {
    "no_of_chats": "chats",
    "chat_surveys_answered": "post_chat_surveys",
    "chat_csat_very_good": "csat_very_good",
    "chat_csat_fairly_good": "csat_fairly_good",
    "chat_csat_neither_good_nor_poor": "csat_neither_good_nor_poor",
    "chat_csat_fairly_poor": "csat_fairly_poor",
    "chat_csat_very_poor": "csat_very_poor",
    "chat_csat_total_satisfied": "csat_satisfied",
}


def get_chat_view(tables: Tables, view: str = "online") -> DataFrame:
    """Filter the daily feed to ``online`` or ``offline`` chat."""
    return tables["chat_daily"].filter(col("source_view") == view)


def match_offices_by_name(names_df: DataFrame, tables: Tables) -> DataFrame:
    """Match each distinct ``lca`` to every ``office_id`` whose name stem it contains."""
    stems_df = tables["offices"].select(
        "office_id", name_stem(col("lca")).alias("stem")
    )
    return substring_join(
        names_df.select("lca").distinct(), "lca", stems_df, "stem"
    ).drop("stem")


def attribute_chats_to_offices(
    tables: Tables, view: str = "online", **extra_keys: Column
) -> DataFrame:
    """Return chat measures per office, day and chat name, not yet rolled up by office.

    The feed is scanned once for both its totals and its names. ``extra_keys`` are additional
    grouping columns.
    """
    name_totals_df = materialize(
        get_chat_view(tables, view)
        .filter(col("chat_date").isNotNull())
        .groupBy(
            "lca", col("chat_date").alias("answered_date"), *alias_columns(extra_keys)
        )
        .agg(
            *(
                total(source_col).alias(measure)
                for measure, source_col in CHAT_MEASURES.items()
            )
        )
    )
    return skew_aware_join(
        name_totals_df, match_offices_by_name(name_totals_df, tables), "lca"
    ).drop("lca")


def chat_office_measures(
    spark: SparkSession, source: Source, view: str = "online"
) -> DataFrame:
    """Aggregate chats, surveys and ratings per office and day.

    A row is attributed to every office whose name, without its bracketed branch, is a substring of
    the row's name. For example, ``Oak (East)`` also gets the chats of ``Oakham``; see
    :func:`chat_name_match_audit`.
    """
    attributed_df = attribute_chats_to_offices(
        open_tables(spark, source, *CHAT_TABLES), view
    )
    return attributed_df.groupBy("office_id", "answered_date").agg(
        *totals(CHAT_MEASURES)
    )


def offline_chat_office_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate chats, surveys and ratings per office and day for offline chat only."""
    return chat_office_measures(spark, source, view="offline")


def daily_chats_by_name(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    period: Period = ACTIVITY_TO_RUN_DAY,
) -> DataFrame:
    """Count online chats for every day and distinct office name.

    Names are matched exactly to avoid double counting. The result is written as text to
    ``<output>/daily_chats``.
    """
    tables = open_tables(spark, source, *CHAT_TABLES)
    names_df = tables["offices"].select("lca").distinct()
    chats_df = (
        get_chat_view(tables)
        .filter(on_days(col("chat_date"), period))
        .groupBy("lca", col("chat_date").alias("answered_date"))
        .agg(F.sum("chats").alias("no_of_chats"))
    )
    matched_df = skew_aware_join(chats_df, names_df, "lca", "left_semi")
    daily_df = densify_daily_totals(names_df, matched_df, period, "answered_date")
    daily_df = materialize(daily_df.select("answered_date", "lca", "no_of_chats"))
    publish_text(daily_df, f"{resolve_output_folder(spark, output)}/daily_chats")
    return daily_df


def chat_active_days(
    spark: SparkSession, source: Source, period: Period = ACTIVITY_TO_RUN_DAY
) -> DataFrame:
    """Return the days in ``period`` that have online chat data, to help detect missing loads."""
    days_df = get_chat_view(open_tables(spark, source)).select("chat_date")
    return days_df.filter(on_days(col("chat_date"), period)).distinct()


def chat_name_match_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report each online chat name's matched offices and the resulting over- or undercount."""
    tables = open_tables(spark, source, *CHAT_TABLES)
    names_df = get_chat_view(tables).groupBy("lca").agg(total("chats").alias("chats"))
    matched_df = (
        match_offices_by_name(names_df, tables)
        .groupBy("lca")
        .agg(sort_array(collect_list("office_id")).alias("office_ids"))
    )
    exact_counts_df = (
        tables["offices"].groupBy("lca").agg(count("*").alias("exact_offices"))
    )
    joined_df = names_df.join(matched_df, "lca", "left").join(
        exact_counts_df, "lca", "left"
    )
    office_ids = coalesce("office_ids", array().cast("array<bigint>"))
    return zero_fill(joined_df, ["exact_offices"]).select(
        "lca",
        "chats",
        office_ids.alias("office_ids"),
        size(office_ids).cast("bigint").alias("matched_offices"),
        "exact_offices",
        (col("chats") * (size(office_ids) - 1)).alias("surplus_chats"),
    )


def office_satisfaction_intervals(
    spark: SparkSession, source: Source, z: float = 1.96
) -> DataFrame:
    """Compute each office's quarterly satisfaction rate with a confidence interval.

    The Wilson score interval is used because it stays reliable for offices with small samples.
    """
    surveys = col("surveys")
    satisfied = col("satisfied")
    lower, upper = wilson_interval(satisfied, surveys, z)
    return (
        attribute_chats_to_offices(open_tables(spark, source, *CHAT_TABLES))
        .groupBy(
            "office_id", start_of("quarter", "answered_date").alias("quarter_start")
        )
        .agg(
            F.sum("chat_surveys_answered").alias("surveys"),
            F.sum("chat_csat_total_satisfied").alias("satisfied"),
        )
        .filter((surveys > 0) & satisfied.between(0, surveys))
        .withColumns(
            {
                "satisfied_rate": satisfied / surveys,
                "lower_bound": lower,
                "upper_bound": upper,
            }
        )
    )
