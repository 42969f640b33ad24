"""Tests for fuzzy line deduplication against an all-pairs reference."""

from __future__ import annotations

from random import Random
from string import ascii_lowercase

import pyarrow as pa
import pytest

from officepulse.llm.line_dedup import (
    LINE_MINHASH,
    dedup_lines,
    drop_duplicate_lines,
    find_duplicate_lines,
)
from tests.llm.support import documents, prose, reference_components, windows
from tests.support import collect_sorted_rows

BOILERPLATE_TEMPLATE = "Subscribe to our weekly newsletter for all the latest stories from the region, issue {}"


def test_keeps_first_line_of_each_connected_component(spark):
    rng = Random(1)
    common_lines = [prose(rng, num_words) for num_words in (1, 8, 12, 25, 60)]

    def make_line() -> str:
        text = rng.choice([*common_lines, prose(rng, 10), "", " "])
        for _ in range(rng.choice([0, 0, 1, 1, 2, 5]) if len(text) > 10 else 0):
            position = rng.randrange(len(text))
            text = f"{text[:position]}{rng.choice('Éé😟')}{text[position + 1 :]}"
        return text

    doc_lines = [[make_line() for _ in range(rng.randrange(1, 9))] for _ in range(200)]
    doc_lines += [[long_line := prose(rng, 20_000)], ["start", f"{long_line} and more"]]
    lines_by_key = {
        (n, line_no): text
        for n, lines in enumerate(doc_lines)
        for line_no, text in enumerate(lines)
    }
    canonical_keys = reference_components(
        {key: windows(t.strip().lower(), 7) for key, t in lines_by_key.items()}, 80
    )
    expected = []
    for n, lines in enumerate(doc_lines):
        retained = [
            text
            for line_no, text in enumerate(lines)
            if canonical_keys[n, line_no] == (n, line_no)
        ]
        expected.append(
            (n, "\n".join(retained), len(lines), len(lines) - len(retained))
        )
    docs = documents(spark, enumerate(map("\n".join, doc_lines))).repartition(3)
    assert collect_sorted_rows(dedup_lines(docs)) == expected


EDGE_CASE_ROWS = [
    (None, f"{BOILERPLATE_TEMPLATE.format(1)}\nno id"),
    *[(3, f"own\r\n\n{BOILERPLATE_TEMPLATE.format(2)}\r\n\nOWN")] * 2,
    (4, BOILERPLATE_TEMPLATE.format(3)),
    (5, None),
    (6, ""),
]


def test_dedup_lines_handles_edge_case_rows(spark):
    assert collect_sorted_rows(dedup_lines(documents(spark, EDGE_CASE_ROWS))) == [
        (None, "no id", 2, 1),
        *[(3, f"own\r\n\n{BOILERPLATE_TEMPLATE.format(2)}\r\n", 5, 1)] * 2,
        (4, "", 1, 1),
        (5, None, 0, 0),
        (6, "", 1, 0),
    ]


def test_each_duplicate_references_its_canonical_line(spark):
    duplicates_df = (
        find_duplicate_lines(documents(spark, EDGE_CASE_ROWS)).drop("key").distinct()
    )
    assert collect_sorted_rows(duplicates_df) == [
        (None, 0, 3, 2),
        (3, 4, 3, 0),
        (4, 0, 3, 2),
    ]


def test_drops_only_documents_emptied_by_deduplication(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    deduped_df = drop_duplicate_lines(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id") == [
        (None,),
        (3,),
        (3,),
        (5,),
        (6,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("shingles", [20, 100, 500])
def test_lsh_bands_have_high_recall_at_similarity_threshold(shingles):
    rng, num_pairs = Random(2), 3_000
    full_lines = [
        "".join(rng.choices(ascii_lowercase, k=shingles + 6)) for _ in range(num_pairs)
    ]
    lines = pa.array(full_lines + [line[: -shingles // 5] for line in full_lines])
    band_keys = LINE_MINHASH.band_keys(LINE_MINHASH.minima(lines))
    assert (band_keys[:num_pairs] == band_keys[num_pairs:]).any(axis=1).mean() >= 0.995
