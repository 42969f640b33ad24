"""Token alignment between two tokenizers, A and B, applied to the same texts.

An as-of join by document matches each token to the other side's token that covers its first byte.
When two tokens overlap, one starts inside the other, so the union of both join directions is exactly
the set of overlaps. A link is an overlap whose tokens end at the same offset. Each link closes a
group: the shortest runs of A and B tokens that cover the same bytes, as needed for distillation
between two models.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from officepulse.llm.arrays import (
    byte_strings,
    group_slices,
    offsets,
    parent_indices,
    raw_bytes,
    slices,
    sums_per_text,
)
from officepulse.llm.corpus import stored, select_texts, schema_with_doc_id
from officepulse.llm.word_encoders import (
    WordEncoder,
    encode_words,
    split_space_prefixed_words,
)

BLOCK_BYTES = 32 << 20

# Bit flags indicating which side's token ends at the end of an overlap.
_A_ENDS, _B_ENDS = 1, 2
_BOTH_END = _A_ENDS | _B_ENDS

# Delimiter after an id in formatted groups: within a side, end of A, end of B, end of text.
_DELIMITERS = (",", "|", ";", "")


class _Tokens(NamedTuple):
    """One tokenizer's output for a batch: token ids, byte lengths and token counts per text."""

    ids: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray


class _AlignmentPath(NamedTuple):
    """An unpacked alignment batch: flat token ids and the indices of each overlap's two tokens."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_counts: np.ndarray
    b_counts: np.ndarray
    a_at: np.ndarray
    b_at: np.ndarray
    is_link: np.ndarray
    overlap_counts: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, id_type: np.dtype) -> _AlignmentPath:
        (a_data, a_offsets), (b_data, b_offsets), (steps, step_offsets) = (
            raw_bytes(batch[name]) for name in ("a_ids", "b_ids", "steps")
        )
        counts = (np.diff(side) // id_type.itemsize for side in (a_offsets, b_offsets))
        indices = (offsets(steps & flag > 0)[:-1] for flag in (_A_ENDS, _B_ENDS))
        ids = a_data.view(id_type), b_data.view(id_type)
        return cls(*ids, *counts, *indices, steps == _BOTH_END, np.diff(step_offsets))

    def linked_pairs(self) -> np.ndarray:
        """Return each link's two token ids packed into one 64-bit integer."""
        return _pack_id_pairs(
            self.a_ids[self.a_at[self.is_link]], self.b_ids[self.b_at[self.is_link]]
        )


@dataclass(frozen=True)
class Alignment:
    """The materialized token alignment of a corpus.

    Attributes:
        rows: each ``doc_id`` with its packed ``a_ids`` and ``b_ids``, and one byte of ``steps`` per
            overlap, indicating which side's token ends there.
        vocabulary_size: the size of the larger of the two vocabularies.
    """

    rows: DataFrame
    vocabulary_size: int

    def overlaps(self) -> DataFrame:
        """Return one row per overlapping token pair, with ``doc_id``, ``group`` and ``is_link``.

        The tokens are ``a_id`` and ``b_id``, at ``a_position`` and ``b_position``. Groups and
        positions are zero-based within each text.
        """
        id_type = _id_type(self.vocabulary_size)

        def explode_overlaps(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "steps"):
                path = _AlignmentPath.of(batch, id_type)
                text_indices = parent_indices(path.overlap_counts)
                starts = offsets(path.overlap_counts)[text_indices]
                groups = offsets(path.is_link)[:-1]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(text_indices),
                        "group": groups - groups[starts],
                        "a_position": path.a_at - path.a_at[starts],
                        "b_position": path.b_at - path.b_at[starts],
                        "a_id": path.a_ids[path.a_at].astype(np.int32),
                        "b_id": path.b_ids[path.b_at].astype(np.int32),
                        "is_link": path.is_link,
                    }
                )

        token_fields = "a_position long, b_position long, a_id int, b_id int"
        schema = schema_with_doc_id(
            self.rows, f"group long, {token_fields}, is_link boolean"
        )
        return self.rows.mapInArrow(explode_overlaps, schema)

    def link_counts(self) -> DataFrame:
        """Count links by ``a_id`` and ``b_id``; ``is_best`` marks the top ``count`` per B token.

        When two tokens end at the same offset, one is a suffix of the other. The row count is
        therefore bounded by the lengths of the vocabulary entries, regardless of corpus size.
        """
        id_type = _id_type(self.vocabulary_size)

        def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "steps", 1 << 20):
                pair_counts = pc.value_counts(
                    _AlignmentPath.of(batch, id_type).linked_pairs()
                )
                yield pa.record_batch(pair_counts.flatten(), names=["pair", "count"])

        totals_df = (
            self.rows.mapInArrow(count_links, "pair long, count long")
            .groupBy("pair")
            .agg(F.sum("count").alias("count"))
            .selectExpr(
                "int(pair >> 32) AS a_id", f"int(pair % {1 << 32}) AS b_id", "count"
            )
        )
        max_count = F.max("count").over(Window.partitionBy("b_id"))
        return totals_df.withColumn("is_best", F.col("count") == max_count)

    def summary(self) -> DataFrame:
        """Return token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links`` and ``groups`` per text.

        Groups are formatted as ``a1,a2|b1;a3|b2,b3``. Based on the corpus-wide :meth:`link_counts`,
        ``n_best`` is the number of links that are the most frequent for their B token, and
        ``count_sum`` is the sum of the corpus counts of all links in the text.
        """
        broadcast_counts = self.rows.sparkSession.sparkContext.broadcast(
            self.link_counts().toArrow()
        )
        vocab_size = self.vocabulary_size
        id_type = _id_type(self.vocabulary_size)

        def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            a_ids, b_ids, counts, is_best = (
                col.to_numpy() for col in broadcast_counts.value.columns
            )
            pair_index = pd.Index(_pack_id_pairs(a_ids, b_ids))
            id_strings = _build_id_strings(vocab_size)
            for batch in slices(batches, "steps"):
                path = _AlignmentPath.of(batch, id_type)
                links_per_text = sums_per_text(path.is_link, path.overlap_counts)
                match_indices = pair_index.get_indexer(path.linked_pairs())
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_a": path.a_counts,
                        "n_b": path.b_counts,
                        "n_groups": links_per_text,
                        "n_links": links_per_text,
                        "n_best": sums_per_text(is_best[match_indices], links_per_text),
                        "count_sum": sums_per_text(
                            counts[match_indices], links_per_text
                        ),
                        "groups": _format_groups(path, id_strings),
                    }
                )

        metric_fields = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long"
        schema = schema_with_doc_id(self.rows, f"{metric_fields}, groups string")
        return self.rows.mapInArrow(summarize, schema)


def align_tokens(
    docs: DataFrame, a: WordEncoder, b: WordEncoder, block_bytes: int = BLOCK_BYTES
) -> Alignment:
    """Align the tokens of each full ``text``, prefixed with a space, without a shuffle.

    A text has no tokens on either side if it is null or empty, or if either tokenizer does not
    round-trip it byte for byte. Duplicate rows and null ids are all counted, links tied for the
    highest count are all marked best, and empty input returns no rows. A task holds about
    ``block_bytes`` of text, or one longer text, and encodes each distinct word in that block once.
    """
    vocab_size = max(len(a.token_bytes), len(b.token_bytes))
    schema = schema_with_doc_id(docs, "a_ids binary, b_ids binary, steps binary")
    align = partial(_align_block, (a, b), _id_type(vocab_size))

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in group_slices(batches, block_bytes):
            yield from align(parts)

    return Alignment(
        stored(select_texts(docs, "doc_id").mapInArrow(align_partition, schema)),
        vocab_size,
    )


def _id_type(vocabulary_size: int) -> np.dtype:
    return np.min_scalar_type(vocabulary_size).newbyteorder("<")


def _pack_id_pairs(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    return a_ids.astype(np.int64) << 32 | b_ids


def _align_block(
    encoders: tuple[WordEncoder, WordEncoder],
    id_type: np.dtype,
    parts: list[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    words, word_counts = zip(
        *(split_space_prefixed_words(batch["text"]) for batch in parts)
    )
    batch_ends = np.cumsum([len(batch_words) for batch_words in words])
    words = pa.concat_arrays(words).dictionary_encode()
    a_words, b_words = (encode_words(words.dictionary, encoder) for encoder in encoders)
    a_sizes, b_sizes = (
        pc.binary_length(encoder.token_bytes).to_numpy() for encoder in encoders
    )
    is_lossy = ~(a_words.faithful & b_words.faithful)
    for batch, indices, counts in zip(
        parts, np.split(words.indices.to_numpy(), batch_ends), word_counts
    ):
        is_lossless = sums_per_text(is_lossy[indices], counts) == 0
        indices = indices[np.repeat(is_lossless, counts)]
        counts = counts * is_lossless
        a = _build_tokens(a_words.ids.take(indices), a_sizes, counts)
        b = _build_tokens(b_words.ids.take(indices), b_sizes, counts)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "a_ids": byte_strings(a.ids.astype(id_type), a.counts),
                "b_ids": byte_strings(b.ids.astype(id_type), b.counts),
                "steps": _compute_alignment_steps(a, b),
            }
        )


def _build_tokens(
    words: pa.ListArray, token_sizes: np.ndarray, word_counts: np.ndarray
) -> _Tokens:
    ids = words.values.to_numpy()
    word_offsets = words.offsets.to_numpy()
    return _Tokens(ids, token_sizes[ids], np.diff(word_offsets[offsets(word_counts)]))


def _compute_alignment_steps(a: _Tokens, b: _Tokens) -> pa.Array:
    """Return each text's overlaps in order, as flags for the side or sides whose token ends there."""
    # The texts are concatenated, so the offsets are already sorted as merge_asof requires.
    a_offsets = offsets(a.sizes)
    b_offsets = offsets(b.sizes)
    a_pdf = _to_pandas_frame("a", a_offsets, a.counts)
    b_pdf = _to_pandas_frame("b", b_offsets, b.counts)
    # Each overlap advances on at least one side, so the sum of its two token indices is both a
    # unique key and a sort key.
    a_by_sum = np.full(len(a.ids) + len(b.ids), -1)
    for left_pdf, right_pdf in ((a_pdf, b_pdf), (b_pdf, a_pdf)):
        joined_pdf = pd.merge_asof(left_pdf, right_pdf, on="start", by="document")
        a_indices = joined_pdf["a"].to_numpy()
        b_indices = joined_pdf["b"].to_numpy()
        a_by_sum[a_indices + b_indices] = a_indices
    index_sums = np.flatnonzero(a_by_sum >= 0)
    a_indices = a_by_sum[index_sums]
    a_ends = a_offsets[1:][a_indices]
    b_ends = b_offsets[1:][index_sums - a_indices]
    steps = (a_ends <= b_ends) * np.uint8(_A_ENDS) | (b_ends <= a_ends) * np.uint8(
        _B_ENDS
    )
    return byte_strings(steps, np.diff(np.searchsorted(a_indices, offsets(a.counts))))


def _to_pandas_frame(side: str, bounds: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
    columns = {
        "document": parent_indices(counts),
        "start": bounds[:-1],
        side: np.arange(len(bounds) - 1),
    }
    return pd.DataFrame(columns, copy=False)


def _build_id_strings(vocabulary_size: int) -> pa.Array:
    """Build a lookup array of every decimal token id combined with each delimiter."""
    ids = pa.array(np.repeat(np.arange(vocabulary_size), len(_DELIMITERS))).cast(
        pa.string()
    )
    delimiters = pa.array(_DELIMITERS).take(
        np.tile(np.arange(len(_DELIMITERS)), vocabulary_size)
    )
    return pc.binary_join_element_wise(ids, delimiters, "")


def _format_groups(path: _AlignmentPath, id_strings: pa.Array) -> pa.Array:
    a_link_idx = path.a_at[path.is_link]
    b_link_idx = path.b_at[path.is_link]
    a_codes, b_codes = (
        ids.astype(np.int32) * len(_DELIMITERS) for ids in (path.a_ids, path.b_ids)
    )
    a_codes[a_link_idx] += 1
    b_codes[b_link_idx] += 2
    b_codes[np.cumsum(path.b_counts)[path.b_counts > 0] - 1] += 1
    # Each B token is preceded by all A tokens up to the end of its group.
    b_positions = np.arange(len(b_codes)) + np.repeat(
        a_link_idx + 1, np.diff(b_link_idx, prepend=-1)
    )
    codes = np.full(len(a_codes) + len(b_codes), -1, np.int32)
    codes[b_positions] = b_codes
    codes[codes < 0] = a_codes
    data, bounds = raw_bytes(id_strings.take(codes))
    sizes = np.diff(bounds[offsets(path.a_counts + path.b_counts)])
    return byte_strings(data, sizes).view(pa.string())
