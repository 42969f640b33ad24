"""Office entity resolution: codes across systems, misspelled names, renames and mergers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    format_string,
    get,
    lit,
    when,
)

from officepulse.functions.statistics import totals
from officepulse.functions.text import normalize_text, split_codes, tag_with_kind
from officepulse.operators.components import with_component
from officepulse.operators.joins import skew_aware_join, null_safe_anti_join
from officepulse.operators.matching import fuzzy_join
from officepulse.operators.ranking import first_per_key
from officepulse.operators.shaping import union_by_name
from officepulse.sources.tables import Source, open_tables
from officepulse.workspace import materialize


def office_code_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count each office code's usage in the directory, phone system, case system and history.

    A code is ``unlisted`` if no office has it, ``shared`` if several do, and ``unused`` if it has
    neither phone rows nor locations.
    """
    tables = open_tables(
        spark, source, "offices", "phone_daily", "locations", "office_history"
    )
    codes_by_metric = {
        "listing_offices": tables["offices"].select(
            explode(split_codes(col("member_number")))
        ),
        "phone_rows": tables["phone_daily"].select("member_number"),
        "case_locations": tables["locations"]
        .select("member_number", "id")
        .distinct()
        .drop("id"),
        "history_rows": tables["office_history"].select("old_membership_number"),
    }
    indicator_dfs = (
        df.toDF("code").withColumn(metric, lit(1))
        for metric, df in codes_by_metric.items()
    )
    finding = (
        when(col("listing_offices") == 0, "unlisted")
        .when(col("listing_offices") > 1, "shared")
        .when(col("phone_rows") + col("case_locations") == 0, "unused")
        .otherwise("ok")
    )
    usage_df = union_by_name(*indicator_dfs).filter(col("code") != "")
    return (
        usage_df.groupBy("code")
        .agg(*totals(codes_by_metric))
        .withColumn("finding", finding)
    )


def office_name_suggestions(
    spark: SparkSession, source: Source, max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match unknown names in the routing lists and chat feed to the closest directory office.

    Case and surrounding whitespace are ignored, and ties go to the lowest ``office_id``. The
    suggestion is null if no office is within an edit distance of ``max_distance``.
    """
    tables = open_tables(spark, source, "call_origins", "chat_daily", "offices")
    names_df = (
        tables["call_origins"].select("lca").union(tables["chat_daily"].select("lca"))
    )
    unmatched_df = materialize(
        null_safe_anti_join(
            names_df.dropna().distinct(), tables["offices"], "lca"
        ).withColumn("spelling", normalize_text(col("lca")))
    )
    directory_df = tables["offices"].select(
        normalize_text(col("lca")).alias("known_spelling"),
        "office_id",
        col("lca").alias("suggested_lca"),
    )
    candidates_df = fuzzy_join(
        unmatched_df.select("spelling").distinct(),
        "spelling",
        first_per_key(directory_df, ["known_spelling"], "office_id"),
        "known_spelling",
        max_distance,
    )
    best_matches_df = first_per_key(
        candidates_df, ["spelling"], "distance", "office_id"
    )
    return skew_aware_join(unmatched_df, best_matches_df, "spelling", "left").select(
        "lca", "office_id", "suggested_lca", "distance"
    )


def office_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster rows that share a code or name to track offices through renames and mergers.

    Each directory and history row gets its cluster's size and minimum ``office_id`` and ``seq``.
    """
    tables = open_tables(spark, source, "offices", "office_history")
    members_df = union_by_name(
        tables["offices"].select(
            "office_id", _labels(split_codes(col("member_number")), col("lca"))
        ),
        tables["office_history"].select(
            "seq", _labels(array("old_membership_number"), col("old_lca_name"))
        ),
    )
    # Graph nodes are labels rather than rows, so a code shared by many rows is still a single node.
    fallback_node = format_string("row:%s:%s", "office_id", "seq")
    members_df = members_df.withColumn(
        "node", coalesce(get("labels", 0), fallback_node)
    )
    edges_df = members_df.select(
        col("node").alias("left"), explode("labels").alias("right")
    )
    return with_component(
        members_df.drop("labels"),
        edges_df.filter(col("left") != col("right")),
        first_office_id=F.min("office_id"),
        first_seq=F.min("seq"),
        cluster_members=count("*"),
    )


def _labels(codes: Column, name: Column) -> Column:
    def drop_empty(values: Column) -> Column:
        return F.filter(values, lambda value: value != "")

    labels = concat(
        tag_with_kind("code", drop_empty(codes)),
        tag_with_kind("name", drop_empty(array(name))),
    )
    return labels.alias("labels")
