"""Chat archive maintenance: file compaction and PII erasure for visitors who refused consent."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    exists,
    isnotnull,
    lit,
    pmod,
    when,
)

from officepulse.functions.dates import to_day
from officepulse.functions.literals import typed_literal
from officepulse.operators.joins import skew_aware_join
from officepulse.plans.chat.archive import chat_month
from officepulse.sources.outputs import publish_metrics
from officepulse.sources.stored import Commit, PartitionedTable
from officepulse.sources.tables import Source, open_tables
from officepulse.workspace import materialize, resolve_output_folder

TARGET_FILE_BYTES = 256 * 2**20

# The consent question's suffix, the columns erased on a "No", and the prefix of questions to retain.
CONSENT_QUESTION = "May we keep sensitive details, e.g. about health?"
PII_COLUMNS = ("visitor_id", "visitor_name", "ip_address", "transcript")
NON_PII_QUESTION_PREFIX = "Exit Survey - "


class IncompleteErasureError(RuntimeError):
    """Raised when superseded files from earlier runs may still contain PII that must be erased."""


class ChatArchive(PartitionedTable):
    """Chat records with an ``erased`` flag, in partitions named ``load-<day>`` or ``month-<day>``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, "piece")

    def load(self, records: DataFrame, by_month: bool = False) -> None:
        """Append records as new files, partitioned by load date, or by month if ``by_month``."""
        load_partition = concat(lit("load-"), to_day("loaded_at").cast("string"))
        partition = _month_partition() if by_month else load_partition
        batch_df = records.withColumns({"erased": lit(False), "piece": partition})
        self.commit(self._swap(self._head(), batch_df.hint("rebalance", "piece"), ()))

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Merge load partitions into monthly ones in one commit, using the fewest target-size files.

        Months with no new rows and no excess files are not rewritten. Rows compress better once
        merged, so each month's size is checked again after it is written.
        """
        head = staged = self._head()
        while months_to_compact := self._untidy_months(staged, target_file_bytes):
            partitions = {
                partition for row in months_to_compact for partition in row.pieces
            }
            file_counts = {
                row.month: math.ceil(row.bytes / target_file_bytes)
                for row in months_to_compact
            }
            records_df = self._scan(staged).filter(col("piece").isin(partitions))
            monthly_df = _repartition_by_file_count(
                records_df.withColumn("piece", _month_partition()), file_counts
            )
            staged = self._swap(staged, monthly_df, partitions)
        if staged is not head:
            self.commit(replace(staged, number=head.number + 1))

    def erase_refused(self) -> None:
        """Erase PII from every version of each chat whose visitor refused consent, in one commit.

        Only partitions with rows pending erasure are rewritten. A previously erased chat still
        counts as refused, so versions loaded later are also erased.
        """
        head = self._head()
        records_df = self._scan(head)
        refused_df = materialize(
            records_df.filter(_is_consent_refused()).select("engagement_id").distinct()
        )
        flagged_df = skew_aware_join(
            records_df,
            refused_df.withColumn("refused", lit(True)),
            "engagement_id",
            "left",
        )
        should_erase = _is_consent_refused() | isnotnull("refused")
        pending_partitions_df = (
            flagged_df.filter(should_erase & ~col("erased")).select("piece").distinct()
        )
        partitions = {row.piece for row in pending_partitions_df.collect()}
        if not partitions:
            return
        retained_answers = F.filter(
            "answers", lambda a: a["question"].startswith(NON_PII_QUESTION_PREFIX)
        )
        erased_df = flagged_df.filter(col("piece").isin(partitions)).withColumns(
            {
                **{name: when(~should_erase, col(name)) for name in PII_COLUMNS},
                "answers": when(should_erase, retained_answers).otherwise(
                    col("answers")
                ),
                "erased": should_erase,
            }
        )
        self.commit(
            self._swap(
                head, erased_df.drop("refused").hint("rebalance", "piece"), partitions
            )
        )

    def _untidy_months(self, commit: Commit, target_file_bytes: int) -> list[Row]:
        """Return the partitions and size of each month with uncompacted loads or too many files."""
        metadata_cols = ("_metadata.file_path", "_metadata.file_size")
        row_fraction = col("count") / F.sum("count").over(
            Window.partitionBy("file_path")
        )
        has_load_partitions = col("pieces") != array("month")
        return (
            self._scan(commit)
            .select("piece", _month_partition().alias("month"), *metadata_cols)
            .groupBy("piece", "month", "file_path", "file_size")
            .count()
            .withColumn("bytes", row_fraction * col("file_size"))
            .groupBy("month")
            .agg(
                collect_set("piece").alias("pieces"),
                F.sum("bytes").alias("bytes"),
                count("*").alias("files"),
            )
            .filter(
                has_load_partitions
                | (col("files") > ceil(col("bytes") / target_file_bytes))
            )
            .collect()
        )


def _month_partition() -> Column:
    return concat(lit("month-"), coalesce(chat_month().cast("string"), lit("undated")))


def _repartition_by_file_count(
    df: DataFrame, file_counts: Mapping[str, int]
) -> DataFrame:
    """Repartition so that each table partition gets one dedicated task per output file."""
    offsets = dict(zip(file_counts, accumulate(file_counts.values(), initial=0)))
    offset, num_files = (
        typed_literal(lookup, "map<string,int>")[col("piece")]
        for lookup in (offsets, file_counts)
    )
    return df.repartitionById(
        sum(file_counts.values()), offset + pmod(F.hash("pk_id"), num_files)
    )


def _is_consent_refused() -> Column:
    def is_refusal(response: Column) -> Column:
        return response["question"].endswith(CONSENT_QUESTION) & (
            response["answer"] == "No"
        )

    return col("erased") | coalesce(exists("answers", is_refusal), lit(False))


def _open_archive(
    spark: SparkSession, source: Source, folder: str, by_month: bool
) -> ChatArchive:
    archive = ChatArchive(spark, f"{folder}/chat_records")
    if not archive.exists():
        archive.load(open_tables(spark, source)["chat_records"], by_month)
    return archive


def chat_archive_compaction(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the nightly loads in ``<output>/chat_records`` by month without changing the data.

    A new archive is initialized from the source table, with one partition per load date. File and
    row counts before and after are written to ``<output>/compaction``. Superseded files from this
    run are deleted; those from earlier runs are listed in the metrics as ``left_to_remove``.
    """
    folder = resolve_output_folder(spark, output)
    archive = _open_archive(spark, source, folder, by_month=False)

    def collect_stats(df: DataFrame) -> dict[str, int]:
        return {"files": len(df.inputFiles()), "rows": df.count()}

    stats_before = collect_stats(archive.read())
    archive.compact(target_file_bytes)
    compacted_df = archive.read()
    stale_paths = archive.free_own_parts()
    metrics = {
        "before": stats_before,
        "after": collect_stats(compacted_df),
        "left_to_remove": stale_paths,
    }
    publish_metrics(spark, f"{folder}/compaction", **metrics)
    chat_cols = ("engagement_id", "start_utc", "visitor_id", "skill", "agent_group")
    return compacted_df.select(
        "pk_id", chat_month(), *chat_cols, "transcript", "answers", "loaded_at"
    )


def chat_consent_erasure(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Erase PII in ``<output>/chat_records`` where the visitor refused consent.

    Rows are retained for counting, along with their exit survey answers. A new archive is
    initialized from the source table. Superseded files from this run are deleted. Those from
    earlier runs are listed in ``<output>/erasure`` as ``left_to_remove``, and every run raises
    ``IncompleteErasureError`` until their owner deletes them.
    """
    folder = resolve_output_folder(spark, output)
    archive = _open_archive(spark, source, folder, by_month=True)
    archive.erase_refused()
    stale_paths = archive.free_own_parts()
    publish_metrics(spark, f"{folder}/erasure", left_to_remove=stale_paths)
    if stale_paths:
        raise IncompleteErasureError(
            f"the erasure is not complete until these are removed: {stale_paths}"
        )
    chat_cols = ("pk_id", "engagement_id", "start_utc", "skill", "agent_group")
    return archive.read().select(*chat_cols, *PII_COLUMNS, "answers", "erased")
