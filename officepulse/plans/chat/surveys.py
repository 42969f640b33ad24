"""Chat survey completion, satisfaction ratings and response weighting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, grouping_id

from officepulse.functions.answers import RATINGS, SATISFIED_RATINGS, clean_answer
from officepulse.functions.dates import to_day
from officepulse.functions.statistics import totals
from officepulse.operators.joins import skew_aware_join
from officepulse.operators.raking import rake
from officepulse.plans.chat.archive import ARCHIVE_TABLES, chat_month, get_latest_chats
from officepulse.sources.outputs import publish_table
from officepulse.sources.tables import Source, open_tables
from officepulse.workspace import materialize, resolve_output_folder

RATING_BANDS = {
    f"csat_{rating.lower().replace(' ', '_')}": rating for rating in RATINGS
}


def chat_daily_rebuild(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Aggregate chats into daily counts and rating bands per office name.

    The result has the same measures as the platform's feed and overwrites ``<output>/chat_daily``.
    """
    tables = open_tables(spark, source, *ARCHIVE_TABLES)
    chats_df = get_latest_chats(
        tables,
        to_day("start_utc").alias("chat_date"),
        col("agent_group").alias("lca"),
        "post_chat_survey_exists",
        clean_answer("overall_experience", tables.rules),
    )
    rating_col = col("overall_experience")
    daily_df = (
        chats_df.dropna(subset=["chat_date"])
        .groupBy("chat_date", "lca")
        .agg(
            count("*").alias("chats"),
            count_if(col("post_chat_survey_exists") == "Yes").alias(
                "post_chat_surveys"
            ),
            *(
                count_if(rating_col == rating).alias(band)
                for band, rating in RATING_BANDS.items()
            ),
            count_if(rating_col.isin(*SATISFIED_RATINGS)).alias("csat_satisfied"),
        )
    )
    return publish_table(daily_df, f"{resolve_output_folder(spark, output)}/chat_daily")


def survey_completion_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Count the chats reaching each survey stage, cubed by month, skill and device.

    ``rolled_up`` is the grouping ID, a bitmask of rolled-up dimensions: month 4, skill 2, device 1.
    """
    tables = open_tables(spark, source, *ARCHIVE_TABLES)
    has_pre_chat = col("pre_chat_survey_exists") == "Yes"
    has_both_surveys = has_pre_chat & (col("post_chat_survey_exists") == "Yes")
    is_rated = has_both_surveys & (
        clean_answer("overall_experience", tables.rules) != ""
    )
    stages = {
        "pre_chat": has_pre_chat,
        "both_surveys": has_both_surveys,
        "rated": is_rated,
    }
    stage_flags = (condition.alias(stage) for stage, condition in stages.items())
    dimensions = ["month_start", "skill", "device"]
    measures = ["chats", *stages]
    base_counts_df = (
        get_latest_chats(tables, chat_month(), "skill", "device", *stage_flags)
        .groupBy(*dimensions)
        .agg(
            count("*").alias("chats"),
            *(count_if(stage).alias(stage) for stage in stages),
        )
    )
    return (
        base_counts_df.cube(*dimensions)
        .agg(grouping_id().cast("int").alias("rolled_up"), *totals(measures))
        .select("rolled_up", *dimensions, *measures)
    )


def survey_weight_raking(
    spark: SparkSession, source: Source, sweeps: int = 50
) -> DataFrame:
    """Rake respondent weights to match the marginal chat totals by skill and by device.

    Response rates vary between visitors, so weighted satisfaction corrects for nonresponse bias.
    Chats whose skill or device has no respondents cannot be represented and are excluded.
    """
    tables = open_tables(spark, source, *ARCHIVE_TABLES)
    rating_col = col("overall_experience")
    cells_df = materialize(
        get_latest_chats(
            tables, "skill", "device", clean_answer("overall_experience", tables.rules)
        )
        .dropna()
        .groupBy("skill", "device")
        .agg(
            count("*").alias("chats"),
            count_if(rating_col != "").alias("respondents"),
            count_if(rating_col.isin(*SATISFIED_RATINGS)).alias("satisfied"),
        )
    )
    target_cols = {"skill": "skill_chats", "device": "device_chats"}
    sample_df = cells_df.filter(col("respondents") > 0)
    population_df = cells_df
    for margin in target_cols:
        population_df = skew_aware_join(
            population_df, sample_df.select(margin).distinct(), margin, "left_semi"
        )
    for margin, target_col in target_cols.items():
        margin_totals_df = population_df.groupBy(margin).agg(
            F.sum("chats").alias(target_col)
        )
        sample_df = skew_aware_join(sample_df, margin_totals_df, margin)
    return rake(sample_df, "respondents", target_cols, sweeps).select(
        "skill",
        "device",
        "respondents",
        "satisfied",
        "weight",
        (col("weight") * col("satisfied")).alias("weighted_satisfied"),
    )
