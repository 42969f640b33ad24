"""Predict the probability, at arrival, that an email will breach the four-working-day SLA.

The model is a table of counts rather than an in-memory object, because it has a row for every
assignee and office and so grows with the network.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    struct,
    weekday,
    when,
)

from officepulse.functions.dates import to_day
from officepulse.functions.literals import typed_literal
from officepulse.operators.joins import skew_aware_join
from officepulse.periods import HOLDOUT_START
from officepulse.plans.email.tasks import (
    CASE_TABLES,
    TARGET_DAYS,
    deduplicate_emails,
    email_turnaround_days,
    is_completed,
    with_assignee,
)
from officepulse.plans.models.evaluation import RISK_BINS, before, publish_risk_scores
from officepulse.sources.outputs import publish_table
from officepulse.sources.tables import Source, open_tables
from officepulse.workspace import materialize, resolve_output_folder

# Smoothing weight per factor: the email count at which the observed rate and prior weigh equally.
PRIOR_EMAILS = {"priority": 20, "weekday": 50, "office": 8, "assignee": 150}

# Factors with at most this many levels are looked up in a map literal; larger ones are joined.
MAX_CONSTANT_LEVELS = 100


def sla_breach_risk(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    since: date = HOLDOUT_START,
    risk_steps: int = RISK_BINS,
) -> DataFrame:
    """Train on emails closed before ``since`` and score those created on or after it.

    Writes ``model``, ``scores`` and ``quality`` under ``output``. Quality metrics cover only emails
    with a known outcome. ROC AUC uses ``risk_steps`` bins and treats scores in one bin as ties.
    """
    tables = open_tables(spark, source, *CASE_TABLES)
    folder = resolve_output_folder(spark, output)
    is_closed = is_completed(tables) & col("closed_at").isNotNull()
    emails = deduplicate_emails(
        tables,
        col("created_at").isNotNull(),
        "user_id",
        "priority",
        weekday(to_day("created_at")).alias("weekday"),
        when(is_closed, email_turnaround_days() > TARGET_DAYS).alias("breached"),
        before("created_at", since).alias("created_before"),
        before("closed_at", since).alias("closed_before"),
    )
    emails = materialize(
        with_assignee(emails, tables).select(
            *emails.columns,
            col("user_id").alias("assignee"),
            coalesce("parent_id", "location_id").alias("office"),
        )
    )
    train_df = emails.filter(col("created_before") & col("closed_before"))
    model = publish_table(
        count_breaches(train_df.dropna(subset=["breached"])), f"{folder}/model"
    )
    scored_df = score_breaches(emails.filter(~col("created_before")), model)
    scores = scored_df.select(col("id").alias("task_id"), "breached", "risk")
    return publish_risk_scores(scores, "breached", folder, risk_steps)


def count_breaches(emails: DataFrame) -> DataFrame:
    """Count ``emails`` and ``breaches`` per ``factor`` and ``level``, with totals under ``all``."""
    factor_cols = {"all": lit(None), **{factor: col(factor) for factor in PRIOR_EMAILS}}
    factor_structs = (
        struct(lit(factor).alias("factor"), level.cast("string").alias("level"))
        for factor, level in factor_cols.items()
    )
    return (
        emails.select(inline(array(*factor_structs)), "breached")
        .groupBy("factor", "level")
        .agg(count("*").alias("emails"), count_if("breached").alias("breaches"))
    )


def score_breaches(emails: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``risk``: the assignee's breach probability, adjusted for priority and weekday.

    Assignee rates are smoothed toward the office rate, and office rates toward the global rate,
    with stronger shrinkage for smaller samples. Unseen levels fall back to their prior. Emails are
    joined once, to a lookup table with one row per assignee.
    """
    totals = model.filter(col("factor") == "all").first()
    global_rate = lit((totals.breaches + 1) / (totals.emails + 2) if totals else 0.5)

    def get_counts(factor: str) -> DataFrame:
        record = struct("emails", "breaches").alias(f"{factor}_record")
        return model.filter(col("factor") == factor).select(_level_key("level"), record)

    def join_counts(df: DataFrame, factor: str) -> DataFrame:
        keyed_df = df.select("*", _level_key(factor))
        return skew_aware_join(keyed_df, get_counts(factor), "key", "left").drop("key")

    assignee_counts = join_counts(
        join_counts(emails.select("assignee", "office").distinct(), "office"),
        "assignee",
    )
    emails = skew_aware_join(
        emails, assignee_counts, ["assignee", "office"], nulls_match=True
    )
    for factor in ("priority", "weekday"):
        level_counts = {
            key: record.asDict()
            for key, record in get_counts(factor).take(MAX_CONSTANT_LEVELS + 1)
        }
        if len(level_counts) > MAX_CONSTANT_LEVELS:
            emails = join_counts(emails, factor)
        else:
            counts_map = typed_literal(
                level_counts, "map<string,struct<emails:bigint,breaches:bigint>>"
            )
            emails = emails.withColumn(
                f"{factor}_record", counts_map[_level_key(factor)]
            )

    def smooth_rate(factor: str, prior: Column) -> Column:
        record = col(f"{factor}_record")
        weight = PRIOR_EMAILS[factor]
        smoothed = (record["breaches"] + weight * prior) / (record["emails"] + weight)
        return coalesce(smoothed, prior)

    def to_odds(probability: Column) -> Column:
        return probability / (1 - probability)

    odds = to_odds(smooth_rate("assignee", smooth_rate("office", global_rate)))
    for factor in ("priority", "weekday"):
        odds = odds * to_odds(smooth_rate(factor, global_rate)) / to_odds(global_rate)
    return emails.withColumn("risk", 1 - 1 / (1 + odds))


def _level_key(level: str) -> Column:
    """Build a non-null string join key for a level, since null levels also have counts."""
    return concat_ws(":", lit(""), col(level).cast("string")).alias("key")
