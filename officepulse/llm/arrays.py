"""NumPy views of the texts in an Arrow batch, for work inside tasks.

The units of many texts, such as characters or words, are held as one flat array together with the
number of units in each text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 17
_ROW_BYTES = 64
_IS_TERM_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``size`` bytes of text, to bound memory."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[column]).to_numpy() + _ROW_BYTES)
        for start, end in pairwise(
            [*np.flatnonzero(run_starts(ends // size)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def group_slices(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[list[pa.RecordBatch]]:
    """Consecutive :func:`slices` in lists of about ``size`` bytes, for work that texts share."""
    parts, filled = [], 0
    for part in slices(batches, size=min(size, SLICE_BYTES)):
        parts.append(part)
        filled += part.nbytes
        if filled >= size:
            yield parts
            parts, filled = [], 0
    if parts:
        yield parts


def run_starts(values: np.ndarray) -> np.ndarray:
    """True wherever a value differs from the one before it."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def offsets(counts: np.ndarray) -> np.ndarray:
    """Where each text's units start, followed by where the last one's end."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """The number of the text that each unit belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive numbers from each ``starts[i]``, end to end."""
    bounds = offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """An Arrow list per text."""
    return pa.ListArray.from_arrays(pa.array(offsets(counts), pa.int32()), values)


def byte_strings(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Consecutive stretches of ``sizes`` elements of an array, each as its bytes."""
    bounds = offsets(sizes) * data.itemsize
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def sums_per_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of each text's whole numbers; 0 for a text without any."""
    return np.diff(offsets(values)[offsets(counts)])


def binary_rows(matrix: np.ndarray) -> pa.Array:
    """The bytes of each row of a matrix."""
    kind = pa.binary(matrix.shape[1] * matrix.itemsize)
    buffers = [None, pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(kind, len(matrix), buffers).cast(pa.binary())


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings or binaries, and their :func:`offsets`."""
    values = values.cast(pa.large_binary())
    _, bounds, data = values.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The characters of the texts as numbers, and how many each text has."""
    wide = str(raw_bytes(texts)[0].data, "utf-8").encode("utf-32-le")
    return np.frombuffer(wide, "<u4"), pc.utf8_length(texts).to_numpy().astype(np.int64)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, so that every bit depends on every other."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def deterministic_random(count: int) -> np.ndarray:
    """Random-looking 64-bit numbers that are the same on every machine."""
    return mix_hash64(np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN_RATIO_64)


def spans(
    inside: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of ``inside`` units within texts, and the runs per text."""
    continues = np.zeros(len(inside) + 1, bool)
    np.logical_and(inside[1:], inside[:-1], out=continues[1:-1])
    continues[bounds] = False
    starts = np.flatnonzero(inside & ~continues[:-1])
    lengths = np.flatnonzero(inside & ~continues[1:]) + 1 - starts
    return starts, lengths, np.diff(np.searchsorted(starts, bounds))


def is_in_word(units: np.ndarray) -> np.ndarray:
    """False for the bytes or characters that separate words: space, and tab to carriage return."""
    return (units != 0x20) & ((units < 0x09) | (units > 0x0D))


def is_in_term(data: np.ndarray) -> np.ndarray:
    """True for the bytes of ASCII letters and digits, and of all characters beyond ASCII."""
    return _IS_TERM_BYTE[data]


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """A 64-bit hash of all bytes of each non-empty span, read eight at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight_from = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    chunks = (lengths + 7) >> 3
    skipped = concat_ranges(0, chunks) << 3
    left = (np.repeat(lengths, chunks) - skipped).astype(np.uint64)
    surplus_bits = (np.uint64(8) - np.minimum(left, np.uint64(8))) << np.uint64(3)
    contents = mix_hash64(
        eight_from[np.repeat(starts, chunks) + skipped] << surplus_bits
    )
    return np.add.reduceat(
        mix_hash64(contents + left * _GOLDEN_RATIO_64), offsets(chunks)[:-1]
    )


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and the number of words in each text."""
    data, bounds = raw_bytes(texts)
    starts, lengths, counts = spans(is_in_word(data), bounds)
    return span_hashes(data, starts, lengths), counts


def window_hashes(
    units: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every ``width`` consecutive units of a text, and the number per text.

    A shorter text is a single window, and an empty text has none.
    """
    padding = np.where(counts > 0, np.maximum(width - counts, 0), 0)
    if padding.any():
        units = np.insert(
            units, np.repeat(np.cumsum(counts), padding), np.iinfo(units.dtype).max
        )
        counts = counts + padding
    # Each step joins two windows into one of up to twice their width.
    hashes, covered = units.astype(np.uint64), 1
    for multiplier in deterministic_random((width - 1).bit_length()) | np.uint64(1):
        step = min(covered, width - covered)
        wider = hashes[:-step] * multiplier
        wider += hashes[step:]
        hashes, covered = wider, covered + step
    in_one_text = np.ones(len(units), bool)
    in_one_text[np.cumsum(counts)[counts > 0, None] - np.arange(1, width)] = False
    return mix_hash64(hashes[in_one_text[: len(hashes)]]), np.maximum(
        counts - width + 1, 0
    )


def count_features(
    hashed: Iterable[tuple[np.ndarray, np.ndarray]], bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count hashed units in ``2 ** bits`` features: the text, feature and count of each entry."""
    keys = []
    for hashes, counts in hashed:
        kind = np.min_scalar_type(len(counts) << bits)
        text_keys = np.repeat((np.arange(len(counts)) << bits).astype(kind), counts)
        keys.append(text_keys | (hashes >> np.uint64(64 - bits)).astype(kind))
    keys = np.sort(np.concatenate(keys))
    firsts = np.flatnonzero(run_starts(keys))
    found = keys[firsts].astype(np.int64)
    return found >> bits, found & ((1 << bits) - 1), np.diff(firsts, append=len(keys))


def distinct_counts(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The number of different hashes in each text."""
    texts = (hashes[start:end] for start, end in pairwise(offsets(counts).tolist()))
    return np.array(
        [np.count_nonzero(run_starts(np.sort(text))) for text in texts], np.int64
    )


def distinct_units(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The different hashes of each text, and their number."""
    texts = parent_indices(counts)
    hashes = hashes[np.lexsort([hashes, texts])]
    firsts = run_starts(hashes) | run_starts(texts)
    return hashes[firsts], np.bincount(texts[firsts], minlength=len(counts))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """The logistic function, without overflow."""
    return np.exp(-np.logaddexp(0, -logits))
