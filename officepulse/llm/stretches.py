"""Text segmentation for co-locating identical word windows without emitting a row per window.

A window's anchor is the minimum hash of its shorter word n-grams (winnowing; Schleimer et al.,
2003), so identical windows have the same anchor. Adjacent windows usually share an anchor, and such
a run of windows forms a segment. Each segment is a narrow row: its :data:`DOCUMENT_KEY_COLUMNS`,
first ``word`` index, byte ``offset``, length in ``bytes``, ``anchor``, and a ``content`` hash of its
windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnull, lit, struct, when

from officepulse.llm.arrays import (
    byte_strings,
    is_in_word,
    offsets,
    parent_indices,
    concat_ranges,
    raw_bytes,
    run_starts,
    slices,
    span_hashes,
    spans,
    window_hashes,
)
from officepulse.llm.corpus import (
    shuffle_hash_join,
    prefilter_by_hash,
    stored,
    materialize_with_count,
)
from officepulse.workspace import release

# A document's position in the corpus, and a hash that distinguishes rows with the same position.
DOCUMENT_KEY_COLUMNS = ["doc_no", "fingerprint"]

_SEGMENT_COLUMNS = [
    *DOCUMENT_KEY_COLUMNS,
    "word",
    "offset",
    "bytes",
    "anchor",
    "content",
]


def find_shared_segments(
    texts: DataFrame, window_words: int, anchor_words: int, max_variants: int
) -> DataFrame:
    """Return materialized segments whose anchor occurs in more than one document.

    Every window duplicated from an earlier document shares an anchor with an earlier copy, and no
    anchor has more than ``max_variants`` distinct content hashes. For skewed anchors that would
    exceed this, such as very common phrases, segments are re-keyed by content hash, and the first
    occurrence of each is also split into single windows, each anchored by its own hash.
    """
    full_texts = texts.withColumns(
        {name: lit(0).cast("long") for name in ("word", "offset")}
    )
    shared = _filter_cross_document_segments(
        _split_into_segments(full_texts, window_words, anchor_words)
    )
    variants = shared.groupBy("anchor", "content").agg(F.min("doc_no").alias("first"))
    skewed_anchors = (
        variants.groupBy("anchor").count().filter(col("count") > max_variants)
    )
    skewed_variants, num_skewed = materialize_with_count(
        shuffle_hash_join(variants, skewed_anchors, "anchor", "left_semi")
    )
    if num_skewed:
        flagged = shuffle_hash_join(
            shared, skewed_variants, ["anchor", "content"], "left"
        )
        previous_shared = shared
        first_occurrences = stored(
            flagged.filter("doc_no = first").select(*_SEGMENT_COLUMNS)
        )
        windows = _split_into_segments(
            with_text(first_occurrences, texts), window_words, window_words
        )
        anchor = when(isnull("first"), col("anchor")).otherwise(col("content"))
        rekeyed = flagged.withColumn("anchor", anchor).drop("first")
        shared = _filter_cross_document_segments(rekeyed.unionByName(windows))
        release(previous_shared, first_occurrences)
    release(skewed_variants)
    return shared


def with_text(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each materialized segment's bytes as ``text``, shuffling each document only once."""

    def extract_segment_text(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            segment_batch = pa.RecordBatch.from_struct_array(
                batch["stretches"].flatten()
            )
            data, text_offsets = raw_bytes(batch["text"])
            doc_starts = np.repeat(
                text_offsets[:-1], batch["stretches"].value_lengths().to_numpy()
            )
            sizes = segment_batch["bytes"].to_numpy()
            segment_bytes = data[
                concat_ranges(doc_starts + segment_batch["offset"].to_numpy(), sizes)
            ]
            yield segment_batch.append_column(
                "text", byte_strings(segment_bytes, sizes)
            )

    segments_by_doc = segments.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        collect_set(struct("*")).alias("stretches")
    )
    joined = shuffle_hash_join(
        prefilter_by_hash(texts, segments, "fingerprint"),
        segments_by_doc,
        DOCUMENT_KEY_COLUMNS,
    )
    schema = segments.withColumn("text", lit(b"")).schema
    return joined.select("text", "stretches").mapInArrow(extract_segment_text, schema)


def _filter_cross_document_segments(segments: DataFrame) -> DataFrame:
    segments = stored(segments)
    anchors = segments.groupBy("anchor").agg(
        (F.min("doc_no") < F.max("doc_no")).alias("several")
    )
    shared = stored(
        shuffle_hash_join(segments, anchors.filter("several"), "anchor", "left_semi")
    )
    release(segments)
    return shared


def _split_into_segments(
    texts: DataFrame, window_words: int, anchor_words: int
) -> DataFrame:
    """Split texts into segments. ``word`` and ``offset`` give each text's start in its document."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, text_offsets = raw_bytes(batch["text"])
            starts, lengths, word_counts = spans(is_in_word(data), text_offsets)
            if word_counts.max() < window_words:
                continue
            segments = _compute_segments(
                span_hashes(data, starts, lengths),
                word_counts,
                window_words,
                anchor_words,
            )
            rows, first_words, last_words, anchors, content_hashes = segments
            metadata = batch.drop_columns("text").take(rows)
            columns = [
                *(metadata[name] for name in DOCUMENT_KEY_COLUMNS),
                metadata["word"].to_numpy() + first_words - offsets(word_counts)[rows],
                metadata["offset"].to_numpy()
                + starts[first_words]
                - text_offsets[rows],
                starts[last_words] + lengths[last_words] - starts[first_words],
                anchors.view(np.int64),
                content_hashes.view(np.int64),
            ]
            yield pa.record_batch(columns, names=_SEGMENT_COLUMNS)

    projected = texts.select(*DOCUMENT_KEY_COLUMNS, "word", "offset", "text")
    return projected.mapInArrow(
        split_batches, ", ".join(f"{name} long" for name in _SEGMENT_COLUMNS)
    )


def _compute_segments(
    word_hashes: np.ndarray,
    word_counts: np.ndarray,
    window_words: int,
    anchor_words: int,
) -> tuple[np.ndarray, ...]:
    """Return each segment's text index, first and last word indices, anchor and content hash."""
    window_counts = np.maximum(word_counts - window_words + 1, 0)
    total_words = np.array([len(word_hashes)])
    rows = parent_indices(window_counts)
    window_starts = concat_ranges(offsets(word_counts)[:-1], window_counts)
    ngrams_per_window = window_words - anchor_words + 1
    anchors = _sliding_minima(
        window_hashes(word_hashes, total_words, anchor_words)[0], ngrams_per_window
    )[window_starts]
    windows = window_hashes(word_hashes, total_words, window_words)[0][window_starts]
    boundaries = np.flatnonzero(run_starts(anchors) | run_starts(rows))
    # Cap the segment length, since repetitive text can keep the same anchor indefinitely.
    first_idx = np.flatnonzero(
        concat_ranges(0, np.diff(boundaries, append=len(rows))) % ngrams_per_window == 0
    )
    last_words = (
        window_starts[np.append(first_idx[1:], len(rows)) - 1] + window_words - 1
    )
    return (
        rows[first_idx],
        window_starts[first_idx],
        last_words,
        anchors[first_idx],
        np.add.reduceat(windows, first_idx),
    )


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
