"""Contact sheet parsing, and reconciliation of the sheets, directory and routing lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from officepulse.functions.text import clean_name
from officepulse.operators.joins import null_safe_anti_join
from officepulse.operators.shaping import rows_before_marker, union_by_name
from officepulse.sources.outputs import publish_table, publish_text
from officepulse.sources.records import cell_at, position_of, read_records
from officepulse.sources.tables import Source, open_tables
from officepulse.workspace import materialize, resolve_output_folder

CONTACT_FOLDER = "contacts"
CONTACT_TABLES = ("landing_files", "report_rules")
RECONCILIATION_TABLES = ("offices", "call_origins", *CONTACT_TABLES)

# Sheet layout: a title line, the header, office names, a spacer row, then the end marker.
NAME_HEADER = "RD Name"
END_MARKER = "Consortia"


def contact_sheet_read(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Read the offices from the tab-separated contact sheets, with raw and cleaned names.

    A sheet missing the name column or end marker yields no rows, because its offices cannot be
    distinguished from trailing content. Such sheets are listed in ``<output>/rejected_sheets``.
    """
    tables = open_tables(spark, source, *CONTACT_TABLES)
    records_df = materialize(
        read_records(
            tables.drop_folder(CONTACT_FOLDER).read(), "\t", skip_lines=1
        ).select(
            "file_path",
            col("record_no").alias("row_no"),
            cell_at(position_of(NAME_HEADER), tables.rules.null_tokens).alias(
                "raw_name"
            ),
        )
    )
    publish_table(
        _find_rejected_sheets(records_df),
        f"{resolve_output_folder(spark, output)}/rejected_sheets",
    )
    raw_name = col("raw_name")
    offices_df = rows_before_marker(
        records_df, ["file_path"], "row_no", raw_name == END_MARKER
    )
    return (
        offices_df.filter(col("row_no") > 0)
        .dropna()
        .withColumn("lca", clean_name(raw_name))
    )


def _find_rejected_sheets(records_df: DataFrame) -> DataFrame:
    reason = when(count("raw_name") == 0, "no_name_column").when(
        count_if(col("raw_name") == END_MARKER) == 0, "no_end_marker"
    )
    return records_df.groupBy("file_path").agg(reason.alias("reason")).dropna()


def office_reconciliation(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Reconcile office names across sources and write the mismatches to ``<output>/findings``.

    ``not_in_contacts`` and ``not_in_offices`` are reported once per unmatched row, and
    ``unmapped_origin`` once per distinct call routing name missing from the directory.
    """
    tables = open_tables(spark, source, *RECONCILIATION_TABLES)
    folder = resolve_output_folder(spark, output)
    offices_df = tables["offices"]
    contacts_df = contact_sheet_read(spark, tables, folder)
    comparisons = {
        "not_in_contacts": (offices_df, contacts_df),
        "not_in_offices": (contacts_df, offices_df),
        "unmapped_origin": (
            tables["call_origins"].select("lca").distinct(),
            offices_df,
        ),
    }
    unmatched_dfs = (
        null_safe_anti_join(left_df, right_df, "lca").select(
            lit(finding).alias("finding"), "lca"
        )
        for finding, (left_df, right_df) in comparisons.items()
    )
    findings_df = materialize(union_by_name(*unmatched_dfs))
    publish_text(findings_df, f"{folder}/findings")
    return findings_df
