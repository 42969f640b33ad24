"""Tests comparing word-table BPE with the reference tokenizer run on full texts."""

from __future__ import annotations

import os
from hashlib import sha256
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from officepulse.llm import bpe
from officepulse.llm.queries import standard_vocabulary, token_round_trip
from tests.llm.support import documents, prose
from tests.support import create_df, collect_sorted_rows, settings, settings

TEXT_FRAGMENTS = [
    *(
        "a",
        "Zoë",
        "'s",
        "'S",
        "'ll",
        "'",
        "42",
        "½",
        "!",
        "<",
        "|",
        "😟",
        "中文",
        "é",
        "\0",
    ),
    *(" ", " ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", "\xa0", "᠎", " ", "　"),
    *(
        "<|endoftext|>",
        "<|endoftext",
        "\ufeff",
        "\U00011f04",
        "\U0001e4f0",
        "\U0010ffff",
    ),
]


@pytest.fixture(scope="module")
def vocabulary():
    return standard_vocabulary()


def get_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("block_words", [50, bpe.BLOCK_WORDS])
def test_edge_case_texts_match_reference_ids_and_round_trip(
    spark, vocabulary, block_words
):
    rng, tokenizer = Random(1), vocabulary.tokenizer()
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(600)
    ]
    texts += [None, "", "x" * 20_000, " " * 5_000, "!" * 20_000, prose(rng, 30_000)]
    rows = [*enumerate(texts), (7, "again"), (7, "again"), (None, "no id")]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "64"}):
        encoded_df = bpe.encode(documents(spark, rows), vocabulary, block_words)
        actual = collect_sorted_rows(bpe.decode(encoded_df, vocabulary))
    expected = [
        (doc_id, get_token_ids(tokenizer, text), text or "") for doc_id, text in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_corpus_without_words_or_rows(spark, vocabulary, rows):
    decoded_df = bpe.decode(bpe.encode(documents(spark, rows), vocabulary), vocabulary)
    assert collect_sorted_rows(decoded_df) == [(doc_id, [], "") for doc_id, _ in rows]


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, vocabulary):
    rng, tokenizer = Random(2), vocabulary.tokenizer()
    sequences = [rng.choices([*range(300), 50_256, 99_999], k=20) for _ in range(100)]
    sequences.append(list(range(50_257)))
    rows = [(-2, None), (-1, [None]), *enumerate(sequences)]
    decoded_df = bpe.decode(
        create_df(spark, "doc_id long, ids array<int>, text int", rows), vocabulary
    )
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in sequences]
    assert [text for _, text in collect_sorted_rows(decoded_df, "doc_id", "text")] == [
        "",
        "",
        *expected,
    ]


def test_word_table_deduplicates_words(spark, vocabulary):
    words_df = create_df(spark, "word string", [(" the",)] * 50 + [("Hello",)])
    assert collect_sorted_rows(bpe.build_word_table(words_df, vocabulary)) == [
        (" the", [262]),
        ("Hello", [15496]),
    ]


def test_incompatible_pre_tokenizer_is_rejected():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.from_file(
            Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"
        )


def test_block_ids_hash_evenly_across_shuffle_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        blocks_df = bpe._assign_round_robin_block_ids(
            spark.range(0, 24, numPartitions=12)
        )
        counts_df = blocks_df.groupBy(pmod(F.hash("block"), lit(12))).count()
        assert collect_sorted_rows(counts_df) == [
            (partition_id, 2) for partition_id in range(12)
        ]


def test_sample_corpus_digests_match_reference_tokenizer(spark, samples, vocabulary):
    data_dir = samples / "sf0.001"
    tokenizer = vocabulary.tokenizer()
    expected = []
    for doc_id, text in collect_sorted_rows(
        pq.read_table(data_dir / "documents.parquet"), "doc_id", "text"
    ):
        ids = get_token_ids(tokenizer, text)
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(token_round_trip(spark, data_dir)) == expected
