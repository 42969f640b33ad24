"""Tests that drop folder files are parsed by content, regardless of name, size or preamble."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, transform

from officepulse.functions.delimited import unquoted
from officepulse.sources.drop_folder import DropFolder
from officepulse.sources.records import read_records
from tests.support import collect_sorted_rows, make_tables

SIZE_OPTIONS = {"whole": {}, "in ranges": {"whole_file_bytes": 5, "range_bytes": 16}}


def make_drop_folder(spark, root, texts, with_subfolders=False):
    """Create the ``in`` drop folder under ``root``, or from ``landing_files`` if ``root`` is None."""
    if root is None:
        rows = [
            {"file_path": f"in/{name}", "file_text": text}
            for name, text in texts.items()
        ]
        return make_tables(spark, landing_files=rows).drop_folder("in", with_subfolders)
    for name, text in texts.items():
        (root / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (root / "in" / name).write_bytes(text.encode())
    return DropFolder.open(spark, str(root), "in", with_subfolders)


@pytest.mark.parametrize("size", SIZE_OPTIONS)
@pytest.mark.parametrize("is_real", [True, False])
def test_reads_plain_text_regardless_of_extension(spark, tmp_path, is_real, size):
    names = [
        "a.gz",
        "a.bz2",
        "a.deflate",
        "a.zst",
        "a.snappy",
        "a.lz4",
        "a",
        "b=1/c d%41+[e].gz",
    ]
    texts = dict.fromkeys(
        names, "id,text\n" + "".join(f'{n},"x\ny"\n' for n in range(1, 30))
    )
    folder = make_drop_folder(
        spark, tmp_path / "a b" if is_real else None, texts, with_subfolders=True
    )
    records_df = read_records(replace(folder, **SIZE_OPTIONS[size]).read(), ",").filter(
        "record_no > 0"
    )
    assert collect_sorted_rows(records_df, "file_path", "record_no", "cells") == [
        (f"in/{name}", n, [str(n), '"x\ny"'])
        for name in sorted(names)
        for n in range(1, 30)
    ]


@pytest.mark.parametrize("size", SIZE_OPTIONS)
def test_header_is_first_record_with_cell_equal_to_anchor(spark, tmp_path, size):
    csv_text = '"a long\r\nname\r\nof lines","Key",Key\r\n1,2,3\r\n\r\nKey\r\n'
    near_matches = '\n"two\nKey\nlines, Key",Key \n\nkey,"x,Key",Keys\n27" screen\n'
    texts = {
        "00": "\ufeff" + csv_text,
        "07": near_matches + csv_text,
        "12": "a title that is longer than a range\r\n" * 11 + "\r\n" + csv_text,
    }
    folder = make_drop_folder(
        spark, tmp_path, {**texts, "none": near_matches, "nothing": ""}
    )
    records_df = read_records(
        replace(folder, **SIZE_OPTIONS[size]).read(), ",", anchor="Key"
    )
    header = ["a long\nname\nof lines", "Key", "Key.1"]
    expected = [
        (f"in/{name}", header, int(name), record_no, cells)
        for name in texts
        for record_no, cells in enumerate(
            [[*header[:2], "Key"], ["1", "2", "3"], ["Key"]]
        )
    ]
    expected_headerless = [
        (f"in/{name}", None, None, 0, None) for name in ("none", "nothing")
    ]
    actual = collect_sorted_rows(
        records_df.withColumn("cells", transform("cells", unquoted))
    )
    assert actual == expected + expected_headerless


def test_skipped_preamble_can_exceed_chunk_or_file_length(spark, tmp_path):
    texts = {
        "long": 'an odd " in a long title\n' * 9 + "H\n1",
        "short": "only\na title",
    }
    files = replace(
        make_drop_folder(spark, tmp_path, texts), **SIZE_OPTIONS["in ranges"]
    ).read()
    assert collect_sorted_rows(
        read_records(files, ",", skip_lines=9), "file_path", "record_no", "cells"
    ) == [
        ("in/long", 0, ["H"]),
        ("in/long", 1, ["1"]),
        ("in/short", 0, None),
    ]


def test_reads_only_selected_files_regardless_of_size(spark, tmp_path):
    contents = {"empty": "", "small": "H", "large": "H,long enough"}
    texts = {
        f"{kind} {suffix}.gz": text
        for kind, text in contents.items()
        for suffix in "ab"
    }
    folder = replace(
        make_drop_folder(spark, tmp_path, texts), **SIZE_OPTIONS["in ranges"]
    )
    selected_df = folder.listing.filter(col("file_path").endswith("a.gz"))
    records_df = read_records(folder.read_only(selected_df.collect()), ",")
    assert collect_sorted_rows(records_df, "file_path") == collect_sorted_rows(
        selected_df, "file_path"
    )


def test_raises_if_large_file_grows_after_listing(spark, tmp_path):
    folder = replace(
        make_drop_folder(spark, tmp_path, {"a": "H\n1\n2\n"}),
        **SIZE_OPTIONS["in ranges"],
    )
    (tmp_path / "in/a").write_text("H\n1\n2\n3\n")
    with pytest.raises(Exception, match="has changed since it was listed"):
        read_records(folder.read(), ",")
