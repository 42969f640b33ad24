"""Compressed posting lists for one index shard, with Block-Max MaxScore search.

A posting list identifies a term's documents by their ascending positions in the shard. It is split
into blocks, each storing its first and last position, its maximum impact and its compressed bytes.
Search uses MaxScore (Turtle and Flood, 1995) with block maxima (Chakrabarti et al., 2011).
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from officepulse.llm.arrays import (
    byte_strings,
    list_array,
    offsets,
    parent_indices,
    concat_ranges,
    raw_bytes,
)

BLOCK_POSTINGS = 32
BLOCKS = "array<struct<first: int, last: int, size: int, maximum: long, data: binary>>"

# Maps document positions and term frequencies to the term's score contribution per unit weight.
Impacts = Callable[[np.ndarray, np.ndarray], np.ndarray]

_FIRST_WINDOW = 512
_WINDOW_CELLS = 1 << 20


def encode_varbytes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Variable-byte encode integers, returning the bytes and the encoded size of each value.

    Each byte holds seven bits, least significant first. The high bit marks a value's last byte.
    """
    sizes = 1 + np.searchsorted(1 << np.arange(7, 63, 7), values, "right")
    data = (np.repeat(values, sizes) >> 7 * concat_ranges(0, sizes) & 0x7F).astype(
        np.uint8
    )
    data[np.cumsum(sizes) - 1] |= 0x80
    return data, sizes


def decode_varbytes(data: np.ndarray) -> np.ndarray:
    """Decode the integers encoded by :func:`encode_varbytes`."""
    is_last = data >= 0x80
    starts = np.flatnonzero(np.concatenate([is_last[-1:], is_last[:-1]]))
    byte_indices = np.arange(len(data)) - starts[np.cumsum(is_last) - is_last]
    return np.add.reduceat((data & 0x7F) << 7 * byte_indices, starts)


def compress_lists(
    lengths: np.ndarray,
    positions: np.ndarray,
    frequencies: np.ndarray,
    impact_fn: Impacts,
) -> pa.ListArray:
    """Compress concatenated posting lists into the :data:`BLOCKS` schema."""
    starts = np.flatnonzero(concat_ranges(0, lengths) % BLOCK_POSTINGS == 0)
    sizes = np.diff(starts, append=len(positions))
    gaps = np.diff(positions, prepend=0)
    gaps[starts] = positions[starts]
    data, encoded_sizes = encode_varbytes(np.column_stack([gaps, frequencies]).ravel())
    blocks = {
        "first": positions[starts].astype(np.int32),
        "last": positions[starts + sizes - 1].astype(np.int32),
        "size": sizes.astype(np.int32),
        "maximum": np.maximum.reduceat(impact_fn(positions, frequencies), starts),
        "data": byte_strings(data, np.add.reduceat(encoded_sizes, 2 * starts)),
    }
    return list_array(
        pa.record_batch(blocks).to_struct_array(), -(-lengths // BLOCK_POSTINGS)
    )


class PostingLists:
    """Posting lists from a shard of size ``documents``, decompressed lazily by block.

    Attributes:
        postings_read: the number of postings decompressed so far.
    """

    def __init__(self, lists: pa.ListArray, documents: int, impact_fn: Impacts):
        self.postings_read = 0
        self._documents = documents
        self._impacts = impact_fn
        blocks = lists.flatten()
        first_positions, last_positions, self._sizes, self._maxima = (
            blocks.field(name).to_numpy()
            for name in ("first", "last", "size", "maximum")
        )
        # Give each list a disjoint key range so that one binary search can cover many lists.
        key_offsets = parent_indices(lists.value_lengths().to_numpy()) * documents
        self._first_keys = key_offsets + first_positions
        self._last_keys = key_offsets + last_positions
        self._data, self._bounds = raw_bytes(blocks.field("data"))

    def best(
        self,
        lists: np.ndarray,
        weights: np.ndarray,
        upper_bounds: np.ndarray,
        top_k: int,
        score_cutoff: int = 0,
    ) -> list[tuple[int, int]]:
        """Return the position and score of the ``top_k`` documents; ties go to earlier positions.

        Documents are scanned in growing windows. Before each window, the lists with the lowest
        upper bounds, whose sum cannot exceed the lowest score on the heap, become non-essential.

        Args:
            lists, weights: the indices of the query's posting lists and their impact multipliers.
            upper_bounds: an upper bound on the impacts in each of these lists.
            score_cutoff: only scores above this are returned. If set, small windows are skipped.
        """
        order = np.argsort(weights * upper_bounds, kind="stable")
        lists, weights, cumulative_bounds = (
            lists[order],
            weights[order],
            np.cumsum((weights * upper_bounds)[order]),
        )
        heap: list[tuple[int, int]] = []
        for start, end in self._windows(
            len(lists), self._documents if score_cutoff else _FIRST_WINDOW
        ):
            threshold = heap[0][0] if len(heap) == top_k else score_cutoff
            pivot = np.searchsorted(cumulative_bounds, threshold, "right")
            candidates = self._candidates(lists[pivot:], weights[pivot:], start, end)
            positions, scores = self._completed(
                *candidates, lists[:pivot], weights[:pivot], threshold
            )
            for entry in zip(scores.tolist(), (-positions).tolist()):
                (heapq.heappush if len(heap) < top_k else heapq.heappushpop)(
                    heap, entry
                )
        return [(-position, score) for score, position in sorted(heap, reverse=True)]

    def _windows(self, lists: int, initial_size: int) -> Iterator[tuple[int, int]]:
        start = 0
        max_size = max(_WINDOW_CELLS // lists, 1)
        while start < self._documents:
            end = min(start + min(3 * start + initial_size, max_size), self._documents)
            yield start, end
            start = end

    def _candidates(
        self, lists: np.ndarray, weights: np.ndarray, start: int, end: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and partial scores of a window's documents in the essential lists."""
        first_blocks = np.searchsorted(self._last_keys, lists * self._documents + start)
        block_counts = (
            np.searchsorted(self._first_keys, lists * self._documents + end)
            - first_blocks
        )
        blocks = concat_ranges(first_blocks, block_counts)
        positions, impacts = self._decompressed(blocks)
        contributions = (
            np.repeat(np.repeat(weights, block_counts), self._sizes[blocks]) * impacts
        )
        in_window = (positions >= start) & (positions < end)
        scores = np.zeros(end - start, np.int64)
        np.add.at(scores, positions[in_window] - start, contributions[in_window])
        return start + np.flatnonzero(scores), scores[scores > 0]

    def _completed(
        self,
        positions: np.ndarray,
        scores: np.ndarray,
        lists: np.ndarray,
        weights: np.ndarray,
        threshold: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Add the non-essential lists' scores and return the candidates above the threshold.

        A candidate is pruned as soon as the maxima of the remaining blocks that may contain it
        cannot raise it above the threshold. Only blocks for unpruned candidates are decompressed.
        """
        keys = lists[:, None] * self._documents + positions
        blocks = np.searchsorted(self._last_keys[:-1], keys)
        in_block_range = (self._first_keys[blocks] <= keys) & (
            keys <= self._last_keys[blocks]
        )
        cumulative_bounds = np.cumsum(
            weights[:, None] * self._maxima[blocks] * in_block_range, axis=0
        )
        active = np.arange(len(positions))
        for list_index in reversed(range(len(lists))):
            active = active[
                scores[active] + cumulative_bounds[list_index, active] > threshold
            ]
            to_probe = active[in_block_range[list_index, active]]
            if len(to_probe):
                decoded_positions, impacts = self._decompressed(
                    np.unique(blocks[list_index, to_probe])
                )
                indices = np.searchsorted(decoded_positions, positions[to_probe])
                scores[to_probe] += (
                    weights[list_index]
                    * impacts[indices]
                    * (decoded_positions[indices] == positions[to_probe])
                )
        return positions[scores > threshold], scores[scores > threshold]

    def _decompressed(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decompress the given blocks and return the position and impact of each posting."""
        starts = self._bounds[blocks]
        sizes = self._sizes[blocks]
        values = decode_varbytes(
            self._data[concat_ranges(starts, self._bounds[blocks + 1] - starts)]
        )
        prefix_sums = offsets(values[::2])
        positions = prefix_sums[1:] - np.repeat(prefix_sums[offsets(sizes)[:-1]], sizes)
        self.postings_read += len(positions)
        return positions, self._impacts(positions, values[1::2])
