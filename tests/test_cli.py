"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq

from officepulse.catalog import reports
from officepulse.cli import build_parser, main
from officepulse.sources.database import SETTINGS_PREFIX, in_process_database
from tests.support import (
    make_arrow_table,
    read_delivered_records,
    collect_sorted_rows,
    settings,
    make_tables,
)


def run(spark, source, output, *args):
    main([*args, "--source", str(source), "--output", str(output)], spark)


def test_every_report_is_a_command():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in reports())


def test_job_filters_by_date_range_and_overwrites_previous_output(
    spark, awkward, tmp_path
):
    for day in ("2022-02-13", "2022-02-14"):
        run(
            spark,
            awkward,
            tmp_path,
            "daily_chats_by_name",
            f"--start={day}",
            f"--end={day}",
        )
    records = read_delivered_records(tmp_path / "daily_chats")
    assert {record["answered_date"] for record in records} == {"2022-02-14"}


def test_report_reads_from_database(spark, awkward, tmp_path):
    task_lists_df = make_tables(
        spark, task_lists=[{"id": 1, "title": "a1 b22"}, {"id": 2}]
    )["task_lists"]
    search_args = [
        "chat_transcript_search",
        "--table=task_lists",
        "--column=title",
        r"--pattern=\d+",
    ]
    with in_process_database(spark) as database:
        database.create_table(task_lists_df, "lists")
        with settings(spark, {f"{SETTINGS_PREFIX}.cases.url": database.options["url"]}):
            run(
                spark,
                awkward,
                tmp_path,
                *search_args,
                "--from-database=task_lists=cases:lists:id",
            )
    matches = pq.read_table(tmp_path / "chat_transcript_search/current")
    assert collect_sorted_rows(matches) == [(1, "a1 b22", "1", 2)]


def test_streaming_job_processes_available_input(spark, tmp_path):
    (tmp_path / "chat_records.parquet").mkdir()
    chats = make_arrow_table("chat_records", [{"pk_id": 1}])
    pq.write_table(chats, tmp_path / "chat_records.parquet/first.parquet")
    run(spark, tmp_path, tmp_path / "out", "follow", "LatestChats")
    assert collect_sorted_rows(pq.read_table(tmp_path / "out/set_aside"), "pk_id") == [
        (1,)
    ]


def test_copies_table_between_databases_directly_or_via_dump(spark, tmp_path):
    with in_process_database(spark) as source_db, in_process_database(
        spark
    ) as target_db:
        source_db.create_table(spark.range(20), "live.numbers")
        urls = {"one": source_db.options["url"], "other": target_db.options["url"]}
        with settings(
            spark, {f"{SETTINGS_PREFIX}.{name}.url": url for name, url in urls.items()}
        ):
            main(
                [
                    "copy_table",
                    "one:live.numbers",
                    "other:kept.numbers",
                    "--split-by=id",
                ],
                spark,
            )
            main(["dump_table", "one:live.numbers", str(tmp_path)], spark)
            main(["restore_table", str(tmp_path), "other:restored"], spark)
        for table in ("kept.numbers", "restored"):
            assert collect_sorted_rows(
                target_db.read_table(table)
            ) == collect_sorted_rows(spark.range(20))


def test_email_extract_loose_matching_is_opt_in(spark, samples, tmp_path):
    def count_extracted_emails(*options):
        run(spark, samples / "sf0.001", tmp_path, "email_sla_extract", *options)
        return len(read_delivered_records(tmp_path / "emails"))

    assert (
        count_extracted_emails()
        == count_extracted_emails("--matching=exact")
        < count_extracted_emails("--matching=loose")
    )
