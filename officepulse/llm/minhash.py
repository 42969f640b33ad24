"""MinHash signatures of shingle sets, with task-local approximate and exact similarity tests."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from officepulse.llm.arrays import (
    deterministic_random,
    mix_hash64,
    offsets,
    parent_indices,
    concat_ranges,
    raw_bytes,
    run_starts,
)

# Maps texts to their 64-bit shingle hashes and the number of shingles per text.
Shingler = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
# Maps two equal-length arrays of row indices to a boolean mask of the similar pairs.
PairTest = Callable[[np.ndarray, np.ndarray], np.ndarray]

_EMPTY_SENTINEL = np.iinfo(np.uint64).max
_HALF_HASH_BITS = np.uint64(32)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for finding sets whose Jaccard similarity is at least ``percent``.

    Attributes:
        bands, rows: sets become candidates if all ``rows`` MinHash values of any band match.
        bits: number of low bits of each value kept in a packed signature; 0 disables the estimate.
        margin: a candidate is pruned if its estimate is this many standard errors too low.
    """

    shingles: Shingler
    percent: int
    bands: int
    rows: int
    bits: int = 2
    margin: float = 6.0

    @property
    def size(self) -> int:
        """The number of MinHash values in a signature."""
        return self.bands * self.rows

    @property
    def miss_chance(self) -> float:
        """The probability that a pair exactly at the threshold shares no band (false negative)."""
        return (1 - (self.percent / 100) ** self.rows) ** self.bands

    def minima(self, texts: pa.Array) -> np.ndarray:
        """Compute a MinHash signature per text. Every text must have at least one shingle.

        Uses one-permutation hashing with densification: each shingle is hashed once into a bin, and
        each empty bin copies the first non-empty bin in its own fixed random probe order.
        """
        hashes, counts = self.shingles(texts)
        bins = hashes >> _HALF_HASH_BITS
        bins *= np.uint64(self.size)
        bins >>= _HALF_HASH_BITS
        bins += np.repeat(
            np.arange(len(counts), dtype=np.uint64) * np.uint64(self.size), counts
        )
        minima = np.full(len(counts) * self.size, _EMPTY_SENTINEL, np.uint64)
        np.minimum.at(minima, bins.view(np.int64), hashes)
        empty_bins = np.flatnonzero(minima == _EMPTY_SENTINEL)
        doubled_minima = np.tile(minima.reshape(-1, self.size), 2).ravel()
        probe_starts = empty_bins + empty_bins // self.size * self.size
        for step in np.argsort(deterministic_random(self.size)):
            if not len(empty_bins):
                break
            minima[empty_bins] = fill_values = doubled_minima[step:][probe_starts]
            still_empty = np.flatnonzero(fill_values == _EMPTY_SENTINEL)
            empty_bins = empty_bins[still_empty]
            probe_starts = probe_starts[still_empty]
        return minima.reshape(-1, self.size)

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Return a 64-bit LSH bucket key for each band of each signature."""
        weighted = minima * (deterministic_random(self.size) | np.uint64(1))
        return mix_hash64(weighted.reshape(-1, self.bands, self.rows).sum(axis=2)).view(
            np.int64
        )

    def packed(self, minima: np.ndarray) -> np.ndarray:
        """Pack each signature's low bits into bytes, padding each bit plane to 64-bit words."""
        low_bytes = np.pad(minima.astype(np.uint8), ((0, 0), (0, -self.size % 64)))
        return np.hstack(
            [np.packbits(low_bytes >> bit & 1, axis=1) for bit in range(self.bits)]
        )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from packed signatures, correcting for low-bit collisions."""
        diff_bits = (left ^ right).view(np.uint64).reshape(len(left), self.bits, -1)
        mismatches = np.bitwise_count(np.bitwise_or.reduce(diff_bits, axis=1)).sum(
            axis=1
        )
        return 1 - mismatches / self.size / (1 - 0.5**self.bits)

    def may_be_similar(self, signatures: pa.Array) -> PairTest:
        """Build a test that prunes pairs whose estimated similarity is too low."""
        packed = raw_bytes(signatures)[0].reshape(len(signatures), -1)
        no_collision_prob = 1 - 0.5**self.bits
        mismatch_prob = (1 - self.percent / 100) * no_collision_prob
        std_error = (
            np.sqrt(mismatch_prob * (1 - mismatch_prob) / self.size) / no_collision_prob
        )
        min_estimate = self.percent / 100 - self.margin * std_error
        return (
            lambda left, right: self.estimate(packed[left], packed[right])
            >= min_estimate
        )

    def are_similar(self, texts: pa.Array) -> PairTest:
        """Build an exact Jaccard similarity test over the full shingle sets.

        A shingle unique to one text cannot be in any intersection. This gives an upper bound that
        rejects most dissimilar pairs without computing their intersection.
        """
        hashes, counts = self.shingles(texts)
        row_bits = len(texts).bit_length()
        entries = np.sort(hashes.view(np.int64) << row_bits | parent_indices(counts))
        entries = entries[run_starts(entries)]
        rows = entries & ((1 << row_bits) - 1)
        is_new_shingle = run_starts(entries >> row_bits)
        is_shared = ~(is_new_shingle & np.append(is_new_shingle[1:], True))
        shared_keys = np.sort(
            rows[is_shared] << 32 | np.cumsum(is_new_shingle[is_shared])
        )
        starts = np.searchsorted(shared_keys, np.arange(len(texts) + 1) << 32)
        set_sizes = np.bincount(rows)
        shared_counts = np.diff(starts)

        def meets_threshold(
            overlap: np.ndarray, left: np.ndarray, right: np.ndarray
        ) -> np.ndarray:
            return 100 * overlap >= self.percent * (
                set_sizes[left] + set_sizes[right] - overlap
            )

        def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            mask = meets_threshold(
                np.minimum(shared_counts[left], shared_counts[right]), left, right
            )
            left, right = left[mask], right[mask]
            probe_keys = shared_keys[concat_ranges(starts[right], shared_counts[right])]
            probe_keys += np.repeat((left - right) << 32, shared_counts[right])
            found = (
                shared_keys.take(np.searchsorted(shared_keys, probe_keys), mode="clip")
                == probe_keys
            )
            overlap = np.add.reduceat(
                found, offsets(shared_counts[right])[:-1], dtype=np.int64
            )
            mask[mask] = meets_threshold(overlap, left, right)
            return mask

        return is_similar
