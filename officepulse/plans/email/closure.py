"""Email time-to-close analysis that accounts for emails still open."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, greatest, lit, product, when

from officepulse.functions.dates import working_days
from officepulse.functions.statistics import sum_columns, totals
from officepulse.periods import RUN_DAY
from officepulse.plans.email.tasks import (
    CASE_TABLES,
    deduplicate_emails,
    email_turnaround_days,
    is_completed,
    is_waiting,
    with_assignee,
)
from officepulse.sources.tables import Source, open_tables

_COUNT_COLUMNS = ["closed_emails", "waiting_emails"]


def email_closure_curve(
    spark: SparkSession, source: Source, run_day: date = RUN_DAY
) -> DataFrame:
    """Estimate the cumulative share of emails closed, per office code and age in working days.

    The service-level reports include only closed emails, which biases them toward offices that
    leave difficult ones open. This uses the Kaplan-Meier estimator instead: an email still open on
    ``run_day`` is right-censored and counts as ``at_risk`` up to its current age. The windows sort
    only the distinct ages for each code.
    """
    tables = open_tables(spark, source, *CASE_TABLES)
    current_age = working_days("created_at", lit(run_day))
    is_open = is_waiting(tables)
    age = when(is_completed(tables), email_turnaround_days()).when(is_open, current_age)
    email_cols = (
        "user_id",
        greatest(age, lit(0)).alias("age_days"),
        is_open.alias("waits"),
    )
    is_open = col("waits")
    user_counts_df = (
        deduplicate_emails(tables, age.isNotNull(), *email_cols)
        .groupBy("user_id", "age_days")
        .agg(
            count_if(~is_open).alias("closed_emails"),
            count_if(is_open).alias("waiting_emails"),
        )
    )
    code_window = Window.partitionBy("member_number")
    survival_factor = 1 - col("closed_emails") / col("at_risk")
    return (
        with_assignee(user_counts_df, tables)
        .groupBy("member_number", "age_days")
        .agg(*totals(_COUNT_COLUMNS))
        .withColumn(
            "at_risk",
            F.sum(sum_columns(_COUNT_COLUMNS)).over(
                code_window.orderBy(desc("age_days"))
            ),
        )
        .withColumn(
            "closed_share",
            1 - product(survival_factor).over(code_window.orderBy("age_days")),
        )
    )
