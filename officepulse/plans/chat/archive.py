"""Chat archive deduplication, cleaning, search, sampling and dumps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    least,
    length,
    lit,
    when,
    xxhash64,
)

from officepulse.functions.answers import (
    ANSWER_WIDTHS,
    get_field_answers,
    clean_answers,
    format_postcode,
)
from officepulse.functions.dates import start_of
from officepulse.functions.literals import typed_literal
from officepulse.operators.joins import skew_aware_join
from officepulse.operators.ranking import last_per_key, preview, top_n_per_group
from officepulse.operators.shaping import search
from officepulse.sources.dumps import dump_rows
from officepulse.sources.tables import Source, Tables, open_tables
from officepulse.workspace import materialize, resolve_output_folder, ensure_parallelism

ARCHIVE_TABLES = ("chat_records", "report_rules")

_CHAT_ID_COLUMNS = ("pk_id", "engagement_id", "start_utc", "skill")


def get_latest_chats(tables: Tables, *columns: Column | str) -> DataFrame:
    """Return ``engagement_id``, ``pk_id`` and ``columns`` from the latest record of each chat.

    Columns are evaluated before the shuffle, so a report that needs one metric from a transcript
    or survey never shuffles the text itself. Filter the result, not the input; otherwise an older
    record could be returned when the latest one fails the filter.
    """
    records_df = tables["chat_records"].filter(col("engagement_id").isNotNull())
    projected_df = records_df.select("engagement_id", "pk_id", *columns)
    return last_per_key(projected_df, ["engagement_id"], "pk_id")


def repartition_archive(tables: Tables) -> Tables:
    """Return ``tables`` with the archive partitioned across all cores for text-heavy reports."""
    return tables.replacing(
        chat_records=ensure_parallelism(tables["chat_records"], "pk_id")
    )


def chat_month() -> Column:
    """Return the first day of the month in which a chat started."""
    return start_of("month", "start_utc").alias("month_start")


def chat_archive_dump(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    table: str = "chat_records",
) -> DataFrame:
    """Dump the archive to ``<output>/<table>`` as text and return the data read back from it.

    Line breaks in transcripts are preserved. Each answer array is serialized as one JSON value,
    which distinguishes a null array, an empty array, a null element and an element of null fields.
    """
    df = ensure_parallelism(open_tables(spark, source)[table])
    return dump_rows(df, f"{resolve_output_folder(spark, output)}/{table}")


def chat_answer_cleanup(spark: SparkSession, source: Source) -> DataFrame:
    """Clean the eight standard answer fields of every archived row using the current rules."""
    tables = open_tables(spark, source, *ARCHIVE_TABLES)
    records_df = repartition_archive(tables)["chat_records"]
    return records_df.select("pk_id", "engagement_id", *clean_answers(tables.rules))


def chat_answer_losses(spark: SparkSession, source: Source) -> DataFrame:
    """Report the data loss caused by cleaning each standard answer field.

    ``glued`` counts rows where multiple answers, such as two postcodes, are concatenated.
    ``truncated`` counts rows cut to the field width, and ``lost_characters`` totals the excess.
    """
    tables = open_tables(spark, source, *ARCHIVE_TABLES)
    answers = (
        get_field_answers(field, tables.rules).alias(field) for field in ANSWER_WIDTHS
    )
    text = concat_ws("", "parts")
    formatted = when(col("field") == "postcode", format_postcode(text)).otherwise(text)
    width = typed_literal(ANSWER_WIDTHS, "map<string,int>")[col("field")]
    answered_df = (
        repartition_archive(tables)["chat_records"]
        .select(*answers)
        .unpivot([], list(ANSWER_WIDTHS), "field", "parts")
        .filter(array_size("parts") > 0)
        .withColumn("excess", length(formatted) - width)
    )
    return answered_df.groupBy("field").agg(
        count("*").alias("answered"),
        count_if(array_size("parts") > 1).alias("glued"),
        count_if(col("excess") > 0).alias("truncated"),
        F.sum(greatest("excess", lit(0))).alias("lost_characters"),
    )


def chat_transcript_search(
    spark: SparkSession,
    source: Source,
    pattern: str = "bailiff|(eviction|default) notice",
    table: str = "chat_records",
    column: str = "transcript",
) -> DataFrame:
    """Return rows where ``column`` matches a regex, with the first match and the match count.

    For chats, only the identifying columns are kept; other tables keep all their columns.
    """
    tables = open_tables(spark, source)
    if table != "chat_records":
        return search(tables[table], column, pattern)
    matched_df = search(repartition_archive(tables)[table], column, pattern)
    return matched_df.select(*_CHAT_ID_COLUMNS, "first_match", "matches")


def chat_earliest_preview(
    spark: SparkSession, source: Source, rows: int = 5
) -> DataFrame:
    """Return the earliest rows of the archive in chronological order."""
    archive_df = open_tables(spark, source)["chat_records"].select(
        *_CHAT_ID_COLUMNS, "agent_group"
    )
    return preview(archive_df, "start_utc", "pk_id", rows)


def chat_review_sample(
    spark: SparkSession, source: Source, size: int = 5, seed: int = 0
) -> DataFrame:
    """Draw a stratified random sample of ``size`` chats per office and month, with sample weights.

    Chats are selected by a seeded hash of their ID, so the sample is deterministic regardless of
    row order, partitioning or task retries.
    """
    latest_df = get_latest_chats(
        open_tables(spark, source), "agent_group", chat_month()
    )
    chats_df = materialize(latest_df.drop("pk_id"))
    stratum_keys = ["agent_group", "month_start"]
    hash_order = [xxhash64(lit(seed).cast("bigint"), "engagement_id"), "engagement_id"]
    sample_df = top_n_per_group(chats_df, stratum_keys, hash_order, size, "draw").drop(
        "draw"
    )
    stratum_sizes_df = chats_df.groupBy(*stratum_keys).agg(
        count("*").alias("stratum_chats")
    )
    return skew_aware_join(
        sample_df, stratum_sizes_df, stratum_keys, nulls_match=True
    ).withColumn("weight", col("stratum_chats") / least("stratum_chats", lit(size)))
