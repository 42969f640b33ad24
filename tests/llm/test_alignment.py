"""Tests comparing token alignment with both tokenizer libraries run on full texts."""

from __future__ import annotations

import os
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate, pairwise
from random import Random

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from officepulse.llm.alignment import align_tokens
from officepulse.llm.queries import (
    PIECE_MODEL_FILE,
    TOKENIZER_FILE,
    standard_encoders,
    tokenizer_alignment,
)
from tests.llm.support import documents, prose
from tests.support import collect_sorted_rows

# Synthetic texts that are edge cases for at least one of the tokenizers.
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "  ",
        "a",
        "a ",
        " a",
        "a  b   ",
        "\n",
        "a \n b\t\tc\r\n",
        "\0 \x1c \x7f x",
    ),
    *("<|endoftext|> <s> </s> <unk> <0x41>", "it's 's  'll", "a▁b", "▁", "x ▁ y"),
    *(
        "naïve café à été 😟😟 漢字 ы р",
        "a\xa0 b\x85  c\u2003  d\u3000 \u3000 e",
        "1234567 3.14",
    ),
]


@cache
def tokenizers():
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(tokenizer_dir, TOKENIZER_FILE))
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(
        model_file=os.path.join(tokenizer_dir, PIECE_MODEL_FILE)
    )


def reference_tokens(text):
    """Return each tokenizer's tokens as (token ID, start byte, end byte) tuples."""
    if not text:
        return [], []
    a, b = tokenizers()
    a_tokens = a.encode(" " + text, add_special_tokens=False)
    b_ids = b.encode(text)
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, b.id_to_piece(b_ids))
    ]
    if b"".join(b_bytes) != f" {text}".encode():
        return [], []

    def add_byte_spans(ids, pieces):
        offsets = accumulate(map(len, pieces), initial=0)
        return [(token_id, *span) for token_id, span in zip(ids, pairwise(offsets))]

    return add_byte_spans(a_tokens.ids, a_tokens.tokens), add_byte_spans(b_ids, b_bytes)


def reference_groups(text):
    tokenizations = reference_tokens(text)
    shared_boundaries = {end for *_, end in tokenizations[0]} & {
        end for *_, end in tokenizations[1]
    }

    def group_tokens(tokens):
        group = []
        for token_id, _, end in tokens:
            group.append(token_id)
            if end in shared_boundaries:
                yield group
                group = []

    return list(zip(*map(group_tokens, tokenizations), strict=True))


def reference_summary(rows):
    doc_groups = [(doc_id, reference_groups(text)) for doc_id, text in rows]
    counts = Counter((a[-1], b[-1]) for _, groups in doc_groups for a, b in groups)
    max_counts = {b: count for (_, b), count in reversed(counts.most_common())}
    for doc_id, groups in doc_groups:
        links = [(counts[a[-1], b[-1]], max_counts[b[-1]]) for a, b in groups]
        yield (
            doc_id,
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(links),
            sum(count == max_count for count, max_count in links),
            sum(count for count, _ in links),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
        )


@pytest.fixture(scope="module")
def encoders():
    return standard_encoders()


@pytest.mark.parametrize("block_bytes", [2000, 1 << 20])
def test_edge_case_alignment_matches_full_text_reference(spark, encoders, block_bytes):
    rng = Random(1)
    fragments = [*" \n\ta'.1é\xa0\u2003\u3000漢", " ", " ", "s", "the", "ing"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, prose(rng, 40_000), "x" * 20_000]
    rows = [*enumerate(texts), (3, "twice"), (3, "twice"), (None, "no id")]
    summary_df = align_tokens(documents(spark, rows), *encoders, block_bytes).summary()
    assert Counter(collect_sorted_rows(summary_df)) == Counter(reference_summary(rows))


def test_overlaps_returns_all_token_pairs_sharing_a_byte(spark, encoders):
    rows = list(enumerate([*EDGE_CASE_TEXTS, prose(Random(2), 60)]))
    expected = []
    for doc_id, text in rows:
        a_tokens, b_tokens = reference_tokens(text)
        group = 0
        for a_index, (a_id, a_start, a_end) in enumerate(a_tokens):
            for b_index, (b_id, b_start, b_end) in enumerate(b_tokens):
                if a_start < b_end and b_start < a_end:
                    expected.append(
                        (doc_id, group, a_index, b_index, a_id, b_id, a_end == b_end)
                    )
                    group += a_end == b_end
    assert (
        collect_sorted_rows(align_tokens(documents(spark, rows), *encoders).overlaps())
        == expected
    )


def test_links_tied_for_max_count_are_all_marked_best(spark, encoders):
    alignment = align_tokens(documents(spark, [(1, prose(Random(3), 3000))]), *encoders)
    links = alignment.link_counts().toPandas()
    max_counts = links.groupby("b_id")["count"].transform("max")
    assert (links["is_best"] == (links["count"] == max_counts)).all()
    assert (
        links.groupby("b_id")["is_best"].sum().max() > 1 and not links["is_best"].all()
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "a▁b")]])
def test_corpus_without_tokens_has_zero_counts(spark, encoders, rows):
    summary_df = align_tokens(documents(spark, rows), *encoders).summary()
    assert collect_sorted_rows(summary_df) == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows
    ]


def test_sample_corpus_digests_match_reference_alignment(spark, samples):
    rows = collect_sorted_rows(
        pq.read_table(samples / "sf0.001/documents.parquet"), "doc_id", "text"
    )
    expected = [
        (*stats, groups and sha256(groups.encode()).hexdigest())
        for *stats, groups in reference_summary(rows)
    ]
    assert (
        collect_sorted_rows(tokenizer_alignment(spark, samples / "sf0.001")) == expected
    )
