"""Substring deduplication with suffix automata: remove long passages seen in earlier documents.

First occurrences are partitioned into small reference shards. A suffix automaton is built for each
shard, and later documents are streamed through the automata to compute their matching statistics.
Maximal matches of at least the threshold length are removed.

Streaming every document through every shard would be quadratic, so both sides are split into
segments, and each segment is matched only against its anchor's shard. The most frequent anchors
form one size-limited shard that is broadcast. All other references are shuffled only to the tasks
that need them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from officepulse.llm.arrays import (
    byte_strings,
    is_in_word,
    list_array,
    offsets,
    parent_indices,
    concat_ranges,
    raw_bytes,
    slices,
    spans,
    sums_per_text,
)
from officepulse.llm.corpus import (
    shuffle_hash_join,
    stored,
    materialize_with_metrics,
    select_texts,
    schema_with_doc_id,
)
from officepulse.llm.stretches import (
    DOCUMENT_KEY_COLUMNS,
    find_shared_segments,
    with_text,
)
from officepulse.llm.suffix_automaton import SuffixAutomaton
from officepulse.workspace import parallelism, release

_MAX_POSITION = 2**63 - 1
_MATCHES_SCHEMA = "doc_no long, fingerprint long, start long, end long"
_SHARDS_PER_TASK = 8


@dataclass(frozen=True)
class ShardingConfig:
    """Settings that control how the work is partitioned. None of them affects the result.

    Attributes:
        anchor_words: anchor length in words. Longer anchors are shared less often but change more
            often along a text.
        max_variants: maximum number of reference segments that one anchor adds to a shard.
        lane_stretches: an anchor with more segments than this is salted, and its references are
            replicated across several shards.
        shard_bytes: approximate text size of a shard, including the segments streamed through it.
        broadcast_anchors, broadcast_bytes: size limits for the broadcast shard.
    """

    anchor_words: int = 16
    max_variants: int = 32
    lane_stretches: int = 128
    shard_bytes: int = 256 << 10
    broadcast_anchors: int = 1024
    broadcast_bytes: int = 512 << 10


def dedup_substrings(
    docs: DataFrame, min_words: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove each sequence of at least ``min_words`` words found in a document with a smaller id.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed``
    and the removed ``spans`` as zero-based ``start`` and ``end`` word offsets. Matching runs on the
    original input and ignores whitespace differences. A span's trailing whitespace is also removed.

    Ids must be integers, and a null id sorts last. Rows with the same id, whether duplicates or
    not, are not deduplicated against each other, and neither are repeats within one text. Null
    texts are treated as empty, long texts are not truncated, and empty input returns no rows.
    """
    doc_no = coalesce(col("doc_id").cast("long"), lit(_MAX_POSITION)).alias("doc_no")
    texts = select_texts(
        docs, "doc_id", doc_no, xxhash64("doc_id", "text").alias("fingerprint")
    )
    matched = shuffle_hash_join(
        texts, _find_matches(texts, min_words, sharding), DOCUMENT_KEY_COLUMNS, "left"
    )
    output_ddl = "text string, n_words long, n_removed long, spans array<struct<start:long,end:long>>"
    return matched.drop(*DOCUMENT_KEY_COLUMNS).mapInArrow(
        _remove_matches, schema_with_doc_id(docs, output_ddl)
    )


def _find_matches(
    texts: DataFrame, min_words: int, sharding: ShardingConfig
) -> DataFrame:
    """Materialize the ``matches`` of each document that has any. Matches may overlap."""
    anchor_words = min(sharding.anchor_words, min_words)
    shared_segments = find_shared_segments(
        texts, min_words, anchor_words, sharding.max_variants
    )
    segment_roles, metrics = materialize_with_metrics(
        _with_roles(shared_segments, sharding), bytes=F.sum("bytes")
    )
    segments = stored(with_text(segment_roles, texts))
    release(shared_segments, segment_roles)
    min_shards = math.ceil((metrics["bytes"] or 0) / sharding.shard_bytes)
    num_shards = max(min_shards, _SHARDS_PER_TASK * parallelism(texts.sparkSession))
    match_spans = _match_by_broadcast(segments.filter("is_broadcast"), min_words).union(
        _match_by_cogroup(segments.filter("NOT is_broadcast"), min_words, num_shards)
    )
    matches_agg = collect_set(struct("start", "end")).alias("matches")
    matches = stored(match_spans.groupBy(*DOCUMENT_KEY_COLUMNS).agg(matches_agg))
    release(segments)
    return matches


def _with_roles(segments: DataFrame, sharding: ShardingConfig) -> DataFrame:
    """Add ``is_reference``, ``is_streamed``, ``is_broadcast`` and the salt bucket count ``lanes``.

    The first segment with a given content is a reference if a later document shares its anchor.
    A segment is streamed if an earlier document shares its anchor.
    """
    segment_key = struct(*DOCUMENT_KEY_COLUMNS, "word", "bytes")
    anchor_window = Window.partitionBy("anchor")
    variants = (
        segments.groupBy("anchor", "content")
        .agg(
            F.min(segment_key).alias("first"),
            F.max("doc_no").alias("last"),
            count("*").alias("uses"),
        )
        .withColumn("earliest", F.min("first.doc_no").over(anchor_window))
        .withColumn("latest", F.max("last").over(anchor_window))
        .withColumn("demand", F.sum("uses").over(anchor_window))
    )
    frequency_order = desc("demand"), "anchor"
    hot_anchors = (
        variants.groupBy("anchor", "demand")
        .agg(F.sum("first.bytes").alias("bytes"))
        .orderBy(*frequency_order)
        .limit(sharding.broadcast_anchors)
        .withColumn("so_far", F.sum("bytes").over(Window.orderBy(*frequency_order)))
        .select("anchor", (col("so_far") <= sharding.broadcast_bytes).alias("fits"))
    )
    flagged_variants = variants.join(broadcast(hot_anchors), "anchor", "left")
    roles = shuffle_hash_join(segments, flagged_variants, ["anchor", "content"]).select(
        *segments.drop("content").columns,
        ((segment_key == col("first")) & (col("doc_no") < col("latest"))).alias(
            "is_reference"
        ),
        (col("doc_no") > col("earliest")).alias("is_streamed"),
        coalesce("fits", lit(False)).alias("is_broadcast"),
        ceil(col("demand") / sharding.lane_stretches).alias("lanes"),
    )
    return roles.filter("is_reference OR is_streamed")


def _get_distinct_references(segments: DataFrame) -> DataFrame:
    """Return the reference segments with duplicate rows removed."""
    return (
        segments.filter("is_reference")
        .select("anchor", "lanes", "doc_no", "text")
        .distinct()
    )


def _match_by_broadcast(segments: DataFrame, min_words: int) -> DataFrame:
    automaton = _build_automaton(_get_distinct_references(segments).toArrow())
    broadcast_tables = segments.sparkSession.sparkContext.broadcast(tuple(automaton))

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _match_segments(
                SuffixAutomaton(*broadcast_tables.value), batch, min_words
            )

    streamed = segments.filter("is_streamed").select(
        *DOCUMENT_KEY_COLUMNS, "word", "text"
    )
    return streamed.mapInArrow(match_batches, _MATCHES_SCHEMA)


def _match_by_cogroup(
    segments: DataFrame, min_words: int, num_shards: int
) -> DataFrame:
    def assign_shard(salt: Column) -> Column:
        return pmod(xxhash64("anchor", salt), lit(num_shards)).alias("shard")

    all_salts = explode(sequence(lit(0), col("lanes") - 1))
    row_salt = pmod(xxhash64(spark_partition_id(), "fingerprint", "word"), "lanes")
    replicated = _get_distinct_references(segments).withColumn("lane", all_salts)
    references = replicated.select(assign_shard(col("lane")), "doc_no", "text")
    streamed = segments.filter("is_streamed").select(
        assign_shard(row_salt), *DOCUMENT_KEY_COLUMNS, "word", "text"
    )
    cogrouped = references.groupBy("shard").cogroup(streamed.groupBy("shard"))
    return cogrouped.applyInArrow(partial(_match_shard, min_words), _MATCHES_SCHEMA)


def _match_shard(min_words: int, references: pa.Table, streamed: pa.Table) -> pa.Table:
    return pa.table(_match_segments(_build_automaton(references), streamed, min_words))


def _build_automaton(references: pa.Table) -> SuffixAutomaton:
    words = map(bytes.split, references["text"].to_pylist())
    return SuffixAutomaton.of(zip(references["doc_no"].to_pylist(), words))


def _match_segments(
    automaton: SuffixAutomaton, segments: pa.Table | pa.RecordBatch, min_words: int
) -> pa.RecordBatch:
    columns = (
        np.asarray(segments[name]).tolist()
        for name in (*DOCUMENT_KEY_COLUMNS, "word", "text")
    )
    matches = [
        (doc_no, fingerprint, word_offset + start, word_offset + end)
        for doc_no, fingerprint, word_offset, text in zip(*columns)
        for start, end in automaton.maximal_matches(text.split(), doc_no, min_words)
    ]
    matrix = np.array(matches, np.int64).reshape(-1, 4)
    return pa.record_batch(
        list(matrix.T), names=[*DOCUMENT_KEY_COLUMNS, "start", "end"]
    )


def _remove_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, bounds = raw_bytes(batch["text"])
        word_starts, _, word_counts = spans(is_in_word(data), bounds)
        word_bounds = offsets(word_counts)
        starts, lengths, counts = spans(
            _is_covered(batch["matches"], word_bounds), word_bounds
        )
        rows = parent_indices(counts)
        ends = starts + lengths
        byte_ends = np.minimum(
            np.append(word_starts, len(data))[ends], bounds[rows + 1]
        )
        byte_lengths = byte_ends - word_starts[starts]
        keep_mask = np.ones(len(data), bool)
        keep_mask[concat_ranges(word_starts[starts], byte_lengths)] = False
        deduped_texts = byte_strings(
            data[keep_mask], np.diff(bounds) - sums_per_text(byte_lengths, counts)
        )
        removed_spans = {
            "start": starts - word_bounds[rows],
            "end": ends - word_bounds[rows],
        }
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": deduped_texts.view(pa.string()),
                "n_words": word_counts,
                "n_removed": sums_per_text(lengths, counts),
                "spans": list_array(
                    pa.record_batch(removed_spans).to_struct_array(), counts
                ),
            }
        )


def _is_covered(matches: pa.ListArray, word_bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the words in a batch that fall within one of their text's matches."""
    text_offsets = np.repeat(
        word_bounds[:-1], matches.value_lengths().fill_null(0).to_numpy()
    )
    start_counts, end_counts = (
        np.bincount(text_offsets + endpoints.to_numpy(), minlength=word_bounds[-1] + 1)
        for endpoints in matches.flatten().flatten()
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0
