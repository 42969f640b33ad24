"""Tests for delimited text, using Python's CSV reader and writer as the reference."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from random import Random

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count_distinct, size, transform

from officepulse.functions.delimited import deduplicate_header_names, unquoted
from officepulse.plans.exports.staging import stage
from officepulse.sources.drop_folder import DropFolder
from officepulse.sources.dumps import dump_rows
from officepulse.sources.outputs import publish_text
from officepulse.sources.records import Layout, TextFiles, read_records
from tests.support import (
    to_delimited_text,
    evaluate,
    create_df,
    collect_sorted_rows,
    make_tables,
)

RECORDS = st.lists(
    st.lists(st.text('a,\t"\n\\ 😟', max_size=6), min_size=1), min_size=8
)


def files(spark, *texts):
    rows = [("f", text) for text in texts]
    return TextFiles(create_df(spark, "file_path string, file_text string", rows))


def make_drop_folder(spark, root, *texts):
    (root / "in").mkdir(parents=True)
    for index, text in enumerate(texts):
        (root / "in" / str(index)).write_bytes(text.encode())
    return DropFolder.open(spark, str(root), "in")


@hypothesis_settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    records=RECORDS,
    separator=st.sampled_from(",\t"),
    line_end=st.sampled_from(["\n", "\r\n"]),
)
def test_arbitrary_records_round_trip(spark, records, separator, line_end):
    text = 'an odd " in the title\n' + to_delimited_text(records, separator, line_end)
    records_df = read_records(files(spark, text), separator, skip_lines=1)
    cells_df = records_df.select("record_no", transform("cells", unquoted))
    assert collect_sorted_rows(cells_df) == list(enumerate(records))


@pytest.mark.parametrize(("block_bytes", "skip_lines"), [(61, 1), (1000, 1), (1000, 0)])
def test_chunked_read_matches_whole_file_read(spark, tmp_path, block_bytes, skip_lines):
    rng = Random(5)
    cells = ["", "a", '"', "b,c", "\n", "d\n\n😟", "line\n" * 40]
    records = [rng.choices(cells, k=rng.randrange(4)) for _ in range(120)]
    preamble = "\ufeff" + 'an odd " in the title\r\n' * skip_lines
    texts = {
        "small": "x\ny",
        "unix + more": preamble
        + to_delimited_text(records, line_end="\n").rstrip("\n"),
        "windows": preamble + to_delimited_text([[], ["Q", "Q"], *records]),
        "no records": preamble + "\n" * 200,
    }
    (tmp_path / "in").mkdir()
    for name, text in texts.items():
        (tmp_path / "in" / name).write_bytes(text.encode())
    folder = DropFolder.open(spark, str(tmp_path), "in")
    expected = collect_sorted_rows(read_records(folder.read(), ",", skip_lines))
    chunked_files = replace(
        folder, whole_file_bytes=100, range_bytes=block_bytes
    ).read()
    assert (
        chunked_files.whole.count() == 1 and chunked_files.large.chunks().count() > 10
    )
    assert collect_sorted_rows(read_records(chunked_files, ",", skip_lines)) == expected


@pytest.mark.parametrize("anchor", [None, "a"])
@pytest.mark.parametrize("range_bytes", [1, 7, 40])
def test_malformed_quotes_parse_consistently_across_chunk_sizes(
    spark, tmp_path, range_bytes, anchor
):
    rng = Random(range_bytes)
    tokens = ['"', '"', ',"', '"\n', '\n"', ",", "a", "😟", "\n", "\n", "\r\n", "\r"]
    texts = [
        "t\n" + "".join(rng.choices(tokens, k=rng.randrange(90))) for _ in range(60)
    ]
    folder = make_drop_folder(spark, tmp_path, *texts)
    expected = collect_sorted_rows(read_records(folder.read(), ",", 1, anchor))
    chunked_files = replace(folder, whole_file_bytes=0, range_bytes=range_bytes).read()
    assert collect_sorted_rows(read_records(chunked_files, ",", 1, anchor)) == expected


def test_unescaped_quote_in_large_file_does_not_drop_records(spark, tmp_path):
    lines = [f"{row_id},{'x' * 1000}" for row_id in range(34_000)]
    lines[3_800] = lines[33_800] = '0,27" screen'
    (tmp_path / "plain.bz2").write_text("\n".join(["id,text", *lines]))
    text_files = DropFolder.open(spark, str(tmp_path)).read()
    assert text_files.whole.isEmpty()
    counts_df = (
        read_records(text_files, ",")
        .groupBy(size("cells"))
        .agg(count_distinct("record_no"))
    )
    assert collect_sorted_rows(counts_df) == [(2, 1 + 34_000)]


def test_header_deduplication_resolves_suffix_collisions(spark):
    def deduplicate_sequentially(names):
        seen = Counter()
        for name in names:
            while occurrences := seen[name]:
                seen[name] += 1
                name = f"{name}.{occurrences}"
            seen[name] += 1
            yield name

    rng = Random(1)
    names = ["Q", "Q", "Q.1", "Q.2", "Q.1.1", "", ".1"]
    headers = [
        ["Q", "Q", "Q.1"],
        *(rng.choices(names, k=rng.randrange(12)) for _ in range(300)),
    ]
    actual = evaluate(
        spark, deduplicate_header_names(col("names")), "names array<string>", headers
    )
    assert actual[0] == ["Q", "Q.1", "Q.1.1"]
    assert actual == [list(deduplicate_sequentially(header)) for header in headers]


def test_long_file_names_round_trip(spark):
    paths = ["in/" + "я" * 125, "in/" + "я" * 124 + "ю", "in/+short"]
    tables = make_tables(
        spark, landing_files=[{"file_path": p, "file_text": p} for p in paths]
    )
    for whole_file_bytes in (0, 1000):
        folder = replace(tables.drop_folder("in"), whole_file_bytes=whole_file_bytes)
        actual = collect_sorted_rows(
            read_records(folder.read(), ","), "file_path", "cells"
        )
        assert actual == [(path, [path]) for path in sorted(paths)]


def test_duplicate_headers_get_numeric_suffixes(spark):
    records_df = read_records(files(spark, '\ufeffQ,"a\r\nb",Q,"a\nb",Q'), ",")
    assert collect_sorted_rows(records_df, "header") == [
        (["Q", "a\nb", "Q.1", "a\nb.1", "Q.2"],)
    ]


def test_long_and_wide_records_are_not_truncated(spark):
    record = ['say "x"\n' * 200_000, *["y"] * 20_000]
    records_df = read_records(
        files(spark, to_delimited_text([["H"], record])), ","
    ).filter("record_no = 1")
    assert collect_sorted_rows(records_df.select(transform("cells", unquoted))) == [
        (record,)
    ]


def test_quote_or_lone_carriage_return_in_unquoted_cell_is_literal(spark):
    records_df = read_records(files(spark, 'a"b,c\rd\ne",f'), ",")
    cells_df = records_df.select(transform("cells", unquoted))
    assert collect_sorted_rows(cells_df) == [(['a"b', "c\rd"],), (['e"', "f"],)]


def test_staging_aligns_columns_by_name_or_position(spark, tmp_path):
    def stage_and_collect(root, layout, *texts):
        stage(make_drop_folder(spark, root, *texts), layout, ["NA"], str(root / "out"))
        return collect_sorted_rows(
            pq.read_table(root / "out/in/current"), "name", "size"
        )

    by_name = Layout(skip_lines=1, types={"size": "int"})
    schema_drift_texts = (
        "title\nsize,name\n\n1,a\nNA,b",
        "title\nother,name,file_path\nx,c,y",
        "",
    )
    assert stage_and_collect(tmp_path / "a", by_name, *schema_drift_texts) == [
        ("a", 1),
        ("b", None),
        ("c", None),
    ]
    by_position = Layout(
        "\t", header=False, names=["name", "size"], types={"size": "bigint"}
    )
    assert stage_and_collect(tmp_path / "b", by_position, "a\t1\tsurplus\nb", "") == [
        ("a", 1),
        ("b", None),
    ]


def test_publish_text_preserves_whitespace_and_escapes_quotes(spark, tmp_path):
    schema = "a string, b string, c string, d string, e timestamp_ntz"
    df = create_df(
        spark, schema, [("", " ", None, 'x"y', datetime(2022, 3, 27, 1, 30))]
    )
    publish_text(df, str(tmp_path))
    [part_file] = (tmp_path / "current").glob("part-*")
    assert part_file.read_text() == 'a,b,c,d,e\n, ,,"x""y",2022-03-27 01:30:00\n'


@pytest.mark.parametrize("header", [True, False])
def test_dump_round_trip_is_lossless(spark, tmp_path, header):
    texts = [
        *(
            "a\ufeff",
            "",
            None,
            " ",
            " a ",
            "a,b",
            '"',
            '""',
            '"a"',
            "\\",
            '\\"',
            "a\\",
            "#a",
        ),
        *("a\nb", "\n", "a\r\nb", "\r", "null", " NULL", "é😟", "\t", "a\0b", "\0"),
    ]
    timestamps = [datetime(2022, 3, 27, 1, 30), datetime.min, datetime.max, None]
    dates = [date(1, 1, 1), date(9999, 12, 31), None]
    rows = [
        (text, timestamps[n % 4], dates[n % 3], n % 2 == 0, text)
        for n, text in enumerate(texts)
    ]
    df = create_df(
        spark, "a string, b timestamp_ntz, c date, d boolean, e string", rows * 2
    )
    assert collect_sorted_rows(
        dump_rows(df, str(tmp_path), header)
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize(("header", "read_back"), [(True, "\ufeffa"), (False, "a")])
def test_byte_order_mark_is_stripped_only_at_start_of_dump(
    spark, tmp_path, header, read_back
):
    df = create_df(spark, "a string", [("\ufeffa",)])
    assert collect_sorted_rows(dump_rows(df, str(tmp_path), header)) == [(read_back,)]
