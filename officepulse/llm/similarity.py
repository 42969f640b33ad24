"""Connected components of similar texts via MinHash LSH, signature filtering and exact verification.

1. One pass finds the texts that share an LSH band with another text. Only short band keys are
   shuffled, each with a truncated text hash (``marker``); a collision in either only adds a
   false-positive candidate.
2. The candidate texts are fetched, and identical ones are deduplicated into a single node.
3. If packed signatures are enabled, they merge the potentially similar nodes of each band bucket
   into candidate clusters. This suits long texts, which then have one group instead of one per band.
4. Pairs are verified on their full shingle sets within each candidate cluster, or within each
   bucket if step 3 is skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    monotonically_increasing_id,
    sha2,
    shiftrightunsigned,
    unhex,
    xxhash64,
)
from pyspark.sql.types import StructType

from officepulse.llm.arrays import binary_rows, list_array, run_starts, slices
from officepulse.llm.corpus import join_with_prefilter, shuffle_hash_join, stored
from officepulse.llm.families import narrow_groups
from officepulse.llm.linking import TILE_BYTES, link_groups
from officepulse.llm.minhash import MinHash, PairTest
from officepulse.workspace import parallelism, release

KEYS_PER_SHARD = 250_000
_SORTING_BANDS = 8
_RUNS_SCHEMA = "shard long, entries binary"


def cluster_similar_texts(
    items: DataFrame,
    estimated_rows: int,
    minhash: MinHash,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Replace each item's ``text`` with the id of its connected ``component`` of similar texts.

    Every text must have at least one shingle, and the other columns identify the item. Items with
    no match may be omitted. ``estimated_rows`` is an upper estimate of the number of items, used
    only to size the first pass.
    """
    id_columns = [name for name in items.columns if name != "text"]
    marker_bytes = min(estimated_rows.bit_length() // 8 + 2, 8)
    marker = shiftrightunsigned(xxhash64("text"), 64 - 8 * marker_bytes)
    hashed_items = items.withColumn("marker", marker)
    num_shards = max(
        parallelism(items.sparkSession),
        estimated_rows * minhash.bands // KEYS_PER_SHARD,
    )
    codec = _RunCodec(num_shards, marker_bytes)
    candidate_markers = stored(
        _find_band_collisions(hashed_items.select("marker", "text"), minhash, codec)
    )
    candidates = stored(
        join_with_prefilter(hashed_items, candidate_markers, "marker").select(
            *id_columns,
            "text",
            unhex(sha2("text", 256)).alias("digest"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    distinct_texts = candidates.groupBy("digest", "text").agg(
        F.min("serial").alias("node")
    )
    nodes = stored(_with_signatures(distinct_texts, minhash))
    grouped_nodes = nodes.withColumn("traits", F.slice("groups", 1, _SORTING_BANDS))
    refine_groups = partial(narrow_groups, nodes, minhash)

    def find_components(
        df: DataFrame, payload_col: str, make_pair_test: Callable[[pa.Array], PairTest]
    ) -> DataFrame:
        with_payload = df.withColumnRenamed(payload_col, "payload")
        return link_groups(
            with_payload, make_pair_test, refine_groups, tile_bytes, "traits"
        )

    if minhash.bits:
        candidate_clusters = find_components(
            grouped_nodes, "signature", minhash.may_be_similar
        )
        clustered = shuffle_hash_join(
            grouped_nodes.select("node", "text", "traits"), candidate_clusters, "node"
        )
        grouped_nodes = stored(
            clustered.withColumn("groups", array("component")).drop("component")
        )
        release(candidate_clusters)
    verified = find_components(grouped_nodes, "text", minhash.are_similar)
    components = nodes.join(verified, "node", "left").select(
        "digest", coalesce("component", "node").alias("component")
    )
    result = stored(
        shuffle_hash_join(candidates, components, "digest").select(
            *id_columns, "component"
        )
    )
    release(candidate_markers, candidates, nodes, grouped_nodes, verified)
    return result


def _with_signatures(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Add each text's band keys as ``groups``, and its packed ``signature`` if enabled."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            minima = minhash.minima(batch["text"])
            keys = list_array(
                minhash.band_keys(minima).ravel(), np.full(len(batch), minhash.bands)
            )
            if minhash.bits:
                batch = batch.append_column(
                    "signature", binary_rows(minhash.packed(minima))
                )
            yield batch.append_column("groups", keys)

    added_fields = StructType.fromDDL(
        "signature binary, " * bool(minhash.bits) + "groups array<long>"
    )
    return texts.mapInArrow(
        compute_signatures, StructType([*texts.schema, *added_fields])
    )


def _find_band_collisions(
    texts: DataFrame, minhash: MinHash, codec: _RunCodec
) -> DataFrame:
    """Return the markers of all texts with a duplicate band key. Keys are packed for the shuffle."""

    def partition_band_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_buffered = [], 0
        for batch in slices(batches):
            keys = minhash.band_keys(minhash.minima(batch["text"])).ravel()
            markers = np.repeat(batch["marker"].to_numpy(), minhash.bands)
            buffer.append(np.column_stack([keys, markers]))
            num_buffered += len(keys)
            if num_buffered >= KEYS_PER_SHARD:
                yield codec.pack(_deduplicate_band_keys(np.concatenate(buffer)))
                buffer, num_buffered = [], 0
        if num_buffered:
            yield codec.pack(_deduplicate_band_keys(np.concatenate(buffer)))

    def find_candidate_markers(packed: pa.Table) -> pa.Table:
        entries = codec.unpack(packed)
        markers = np.unique(entries[_is_duplicate(entries[:, 0]), 1])
        return pa.table(codec.pack(np.column_stack([markers, markers])))

    def deduplicate_markers(packed: pa.Table) -> pa.Table:
        return pa.table({"marker": np.unique(codec.unpack(packed)[:, 1])})

    by_key = texts.mapInArrow(partition_band_keys, _RUNS_SCHEMA).groupBy("shard")
    by_marker = by_key.applyInArrow(find_candidate_markers, _RUNS_SCHEMA).groupBy(
        "shard"
    )
    return by_marker.applyInArrow(deduplicate_markers, "marker long")


def _deduplicate_band_keys(entries: np.ndarray) -> np.ndarray:
    """Deduplicate (key, marker) pairs by key on the map side to avoid skew from hot buckets.

    Texts whose key repeats within this batch are already known candidates. Each emits its own
    marker twice as a key instead, which spreads the bucket's members across all shards.
    """
    is_duplicate = _is_duplicate(entries[:, 0])
    duplicates = entries[is_duplicate]
    candidate_entries = np.repeat(np.unique(duplicates[:, 1]), 4).reshape(-1, 2)
    one_per_key = duplicates[np.unique(duplicates[:, 0], return_index=True)[1]]
    return np.concatenate([entries[~is_duplicate], one_per_key, candidate_entries])


class _RunCodec(NamedTuple):
    """Serialises (key, marker) pairs into one binary value per shard for the shuffle.

    The full key determines the shard; within a shard, its upper four bytes suffice to identify it.
    """

    shards: int
    marker_bytes: int

    def pack(self, entries: np.ndarray) -> pa.RecordBatch:
        shard_ids = (entries[:, 0] % self.shards).astype(
            np.min_scalar_type(self.shards)
        )
        order = np.argsort(shard_ids, kind="stable")
        starts = np.flatnonzero(run_starts(shard_ids[order]))
        encoded = self._sent_bytes(entries.take(order, axis=0))
        byte_offsets = (np.append(starts, len(order)) * encoded.shape[1]).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(encoded.tobytes())]
        payloads = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
        return pa.record_batch(
            {"shard": shard_ids[order[starts]].astype(np.int64), "entries": payloads}
        )

    def unpack(self, packed: pa.Table) -> np.ndarray:
        encoded = np.frombuffer(b"".join(packed["entries"].to_pylist()), np.uint8)
        encoded = encoded.reshape(-1, 4 + self.marker_bytes)
        entries = np.zeros((len(encoded), 2), "<i8")
        self._sent_bytes(entries)[:] = encoded
        return entries

    def _sent_bytes(self, entries: np.ndarray) -> np.ndarray:
        return entries.astype("<i8", copy=False).view(np.uint8)[
            :, 4 : 8 + self.marker_bytes
        ]


def _is_duplicate(keys: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(keys)
    duplicate_keys = pa.array(sorted_keys[~run_starts(sorted_keys)])
    return pc.is_in(pa.array(keys), duplicate_keys).to_numpy(zero_copy_only=False)
