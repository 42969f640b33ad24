"""Chat demand by postcode district and start page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from officepulse.functions.answers import clean_answer, postcode_district
from officepulse.functions.text import page_of
from officepulse.operators.joins import skew_aware_join
from officepulse.operators.ranking import top_n_with_share
from officepulse.plans.chat.archive import ARCHIVE_TABLES, chat_month, get_latest_chats
from officepulse.sources.tables import Source, open_tables
from officepulse.workspace import materialize_measured


def postcode_district_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Count chats and visitors per postcode district and skill.

    Malformed postcodes have no district. ``lift`` is the skill's share of the district's chats
    divided by its share of all chats; a value above 1 means it is over-represented there.
    """
    tables = open_tables(spark, source, *ARCHIVE_TABLES)
    district = postcode_district(clean_answer("postcode", tables.rules)).alias(
        "district"
    )
    demand_df, metrics = materialize_measured(
        get_latest_chats(tables, district, "skill", "visitor_id")
        .groupBy("district", "skill")
        .agg(count("*").alias("chats"), count_distinct("visitor_id").alias("visitors")),
        chats=F.sum("chats"),
    )
    joined_df = demand_df
    for margin in ("district", "skill"):
        totals_df = demand_df.groupBy(margin).agg(
            F.sum("chats").alias(f"{margin}_chats")
        )
        joined_df = skew_aware_join(joined_df, totals_df, margin, nulls_match=True)
    local_share = col("chats") / col("district_chats")
    overall_share = col("skill_chats") / lit(metrics["chats"])
    return joined_df.select(
        *demand_df.columns, (local_share / overall_share).alias("lift")
    )


def top_start_pages(spark: SparkSession, source: Source, top: int = 5) -> DataFrame:
    """Return the top start pages by chat count per month and skill, with their share of chats."""
    page_url = page_of(col("chat_start_url")).alias("page_url")
    page_counts_df = (
        get_latest_chats(open_tables(spark, source), chat_month(), "skill", page_url)
        .dropna(subset=["month_start", "page_url"])
        .groupBy("month_start", "skill", "page_url")
        .agg(count("*").alias("chats"))
    )
    return top_n_with_share(
        page_counts_df, ["month_start", "skill"], "page_url", "chats", top, "page_rank"
    )
