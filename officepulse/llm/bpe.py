"""Byte-level BPE using a lookup table of distinct words.

Encoding splits texts into words, encodes each distinct word in the corpus once, and joins the token
ids back to the word's occurrences. One row per occurrence would shuffle many times the corpus size,
so documents are first packed into dictionary-encoded blocks: each block lists its distinct words
once and stores its documents as indices into that list. Only these dictionaries are joined to the
word table, which limits skew because even the most frequent word appears at most once per block.
The ids are then shuffled to their block's bucket, so the corpus itself is never shuffled.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    concat,
    flatten,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from officepulse.llm.arrays import (
    list_array,
    offsets,
    concat_ranges,
    raw_bytes,
    run_starts,
)
from officepulse.llm.corpus import stored, materialize_bucketed, select_texts
from officepulse.workspace import parallelism

if TYPE_CHECKING:
    from tokenizers import Tokenizer

BLOCK_WORDS = 8_000_000
MAX_PIECES = 1_000_000
_EXPANSION_CHUNK_SIZE = 100_000
_RUN_IDS = 12

# The pre-tokenization regex of byte-level tokenizers, using the Unicode definition of whitespace.
_PRETOKENIZE_PATTERN = (
    r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Bytes that map to themselves in a vocabulary; the rest map to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass
class Vocabulary:
    """A byte-level BPE tokenizer, backed by a JSON ``definition`` from the tokenizers library."""

    definition: str

    def __post_init__(self) -> None:
        config = json.loads(self.definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added = config["added_tokens"]
        if (
            (config["model"]["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(
                token[flag]
                for token in added
                for flag in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        if len(config["model"]["vocab"]) + len(added) > MAX_PIECES:
            raise ValueError(f"a vocabulary may have at most {MAX_PIECES} pieces")
        self.added_tokens = {token["content"]: token["id"] for token in added}

    @classmethod
    def from_file(cls, path: str | os.PathLike[str]) -> Vocabulary:
        """Load a tokenizer file. Executors do not need access to it."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def tokenizer(self) -> Tokenizer:
        """Build the tokenizer that applies BPE merges. Only this needs the tokenizers library."""
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def words(self, text: Column) -> Column:
        """Pre-tokenize a text into words that concatenate back to the original.

        An added token such as ``<|endoftext|>`` is a separate word. A segment containing a character
        newer than Java's Unicode tables is left intact for the tokenizer itself to split.
        """

        def pretokenize(segment: Column) -> Column:
            skip_split = segment.isin(list(self.added_tokens)) | segment.rlike(
                r"\p{Cn}"
            )
            matches = regexp_extract_all(segment, lit(_PRETOKENIZE_PATTERN), 0)
            return when(skip_split, array(segment)).otherwise(matches)

        if not self.added_tokens:
            return pretokenize(text)
        token_pattern = "|".join(rf"\Q{token}\E" for token in self.added_tokens)
        has_token = greatest(lit(False), *map(text.contains, self.added_tokens))
        segments = split(text, f"(?={token_pattern})|(?<={token_pattern})")
        return when(has_token, flatten(transform(segments, pretokenize))).otherwise(
            pretokenize(text)
        )

    def pieces(self) -> pa.Table:
        """Return each token ``id`` with its ``piece`` bytes, in at most :data:`MAX_PIECES` rows."""
        non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        byte_decoder = dict(enumerate(non_printable, start=0x100))
        pieces = {
            token_id: piece.translate(byte_decoder).encode("latin-1")
            for piece, token_id in json.loads(self.definition)["model"]["vocab"].items()
            if piece not in self.added_tokens
        }
        pieces.update(
            {token_id: token.encode() for token, token_id in self.added_tokens.items()}
        )
        return pa.table(
            {"id": pa.array(pieces, pa.int32()), "piece": [*pieces.values()]}
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, without adding special tokens or truncating.

    Null and empty texts produce no ids. Duplicate rows and null document ids are preserved, and
    empty input returns no rows. A task holds one block at a time: about ``block_words`` words, or
    one longer text.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    words = vocabulary.words(F.col("text")).alias("words")
    words_df = select_texts(docs, "doc_id").select("doc_id", words)
    page_type = (
        f"struct<doc_ids: array<{id_type}>, word_counts: binary, positions: binary>"
    )
    packed_df = words_df.mapInArrow(
        partial(_pack_blocks, block_words),
        f"pages array<{page_type}>, words array<string>",
    )
    blocks_df = materialize_bucketed(_assign_round_robin_block_ids(packed_df), "block")
    positions_df = blocks_df.select(
        "block", posexplode("words").alias("position", "word")
    )
    lookup_df = materialize_bucketed(build_word_table(positions_df, vocabulary), "word")
    token_ids_df = (
        positions_df.join(lookup_df.hint("merge"), "word")
        .select("block", "position", "ids")
        .sortWithinPartitions("block", "position")
        .mapInArrow(_pack_ids, "block long, steps binary, id_counts binary, ids binary")
    )
    cogrouped = (
        blocks_df.drop("words").groupBy("block").cogroup(token_ids_df.groupBy("block"))
    )
    return cogrouped.applyInArrow(
        _expand_block_tokens, f"doc_id {id_type}, ids array<int>"
    )


def _assign_round_robin_block_ids(blocks_df: DataFrame) -> DataFrame:
    """Assign ``block`` ids that Spark hashes to buckets in round-robin order.

    Blocks are few and large, so random assignment would leave many buckets empty and skew others.
    """
    num_buckets = lit(parallelism(blocks_df.sparkSession))
    target_bucket = pmod(
        shiftright("serial", 33) + pmod("serial", lit(1 << 33)), num_buckets
    )
    candidates = transform(
        sequence(lit(0), 8 * num_buckets), lambda n: xxhash64("serial", n)
    )
    matches = F.filter(
        candidates, lambda x: pmod(F.hash(x), num_buckets) == target_bucket
    )
    block_id = coalesce(get(matches, 0), "serial")
    indexed_df = blocks_df.withColumn("serial", monotonically_increasing_id())
    return indexed_df.withColumn("block", block_id).drop("serial")


def build_word_table(words_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Build a lookup table from each distinct ``word`` to its token ``ids``."""
    broadcast_tokenizer = words_df.sparkSession.sparkContext.broadcast(
        vocabulary.tokenizer()
    )

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in batches:
            encodings = broadcast_tokenizer.value.encode_batch_fast(
                batch["word"].to_pylist(), add_special_tokens=False
            )
            ids = pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.int32())
            )
            yield batch.append_column("ids", ids)

    return (
        words_df.select("word")
        .distinct()
        .mapInArrow(encode_words, "word string, ids array<int>")
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's ``doc_id`` and ``ids`` with the decoded ``text``.

    Token ids are joined to the vocabulary table, which is bounded in size and therefore broadcast.
    Exploding to one row per id would cost more than the join, so ids are split into short runs, with
    one join per position in a run. A text's runs stay in one task and are merged as they stream by.

    Null ``ids`` are treated as empty and decode to an empty text, null and unknown token ids are
    skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    id_type = encoded_df.schema["doc_id"].dataType.simpleString()
    pieces_df = broadcast(
        stored(encoded_df.sparkSession.createDataFrame(vocabulary.pieces()))
    )
    ids = coalesce("ids", array())
    starts = sequence(lit(1), greatest(size(ids), lit(1)), lit(_RUN_IDS))
    id_runs = transform(starts, lambda start: F.slice(ids, start, _RUN_IDS))
    runs_df = encoded_df.select("doc_id", posexplode(id_runs).alias("run", "ids"))
    for pos in range(_RUN_IDS):
        keyed_df = runs_df.withColumn("id", get("ids", pos))
        runs_df = keyed_df.join(pieces_df.toDF("id", f"piece{pos}"), "id", "left")
    run_bytes = concat(*(coalesce(f"piece{pos}", lit(b"")) for pos in range(_RUN_IDS)))
    return runs_df.select("doc_id", "run", "ids", run_bytes.alias("bytes")).mapInArrow(
        _merge_run_batches, f"doc_id {id_type}, ids array<int>, text string"
    )


def _merge_run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        starts = np.flatnonzero(batch["run"].to_numpy() == 0)
        if len(starts) and (pending or starts[-1]):
            yield _merge_runs(pa.concat_batches([*pending, batch[: starts[-1]]]))
            pending, batch = [], batch[starts[-1] :]
        pending.append(batch)
    if pending:
        yield _merge_runs(pa.concat_batches(pending))


def _merge_runs(runs: pa.RecordBatch) -> pa.RecordBatch:
    run_indices = runs["run"].to_numpy()
    starts = np.flatnonzero(run_indices == 0)
    counts = np.diff(starts, append=len(runs))
    if not np.array_equal(run_indices, concat_ranges(0, counts)):
        raise RuntimeError("the runs of a text did not arrive in order")
    data, bounds = raw_bytes(runs["bytes"])
    byte_ranges = pairwise(bounds[offsets(counts)])
    id_counts = np.add.reduceat(runs["ids"].value_lengths().to_numpy(), starts)
    return pa.record_batch(
        {
            "doc_id": runs["doc_id"].take(starts),
            "ids": list_array(runs["ids"].flatten(), id_counts),
            "text": [
                str(data[start:end], "utf-8", "replace") for start, end in byte_ranges
            ],
        }
    )


def _chunk_ranges(counts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return half-open row ranges with few enough units to expand in memory at once."""
    starts = np.flatnonzero(run_starts(np.cumsum(counts) // _EXPANSION_CHUNK_SIZE))
    return pairwise([*starts, len(counts)])


def _pack(values: np.ndarray) -> bytes:
    """Compress 32-bit integers by byte plane, which works well when most values are small."""
    planes = values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(planes).to_bytes(8) + pa.compress(planes, "zstd", asbytes=True)


def _unpack(packed: pa.BinaryScalar) -> np.ndarray:
    data = packed.as_py()
    planes = pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd")
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()


def _pack_blocks(
    block_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block = _Block()
    for batch in batches:
        for start, end in _chunk_ranges(batch["words"].value_lengths().to_numpy()):
            block.add(batch[start:end])
            if block.size >= block_words:
                yield block.as_row()
                block = _Block()
    if block.size:
        yield block.as_row()
    # Python workers are reused across tasks and would otherwise hold the block's memory while idle.
    del block
    pa.default_memory_pool().release_unused()


class _Block:
    """Documents packed into one row: a word dictionary and ``pages`` of encoded documents."""

    def __init__(self) -> None:
        self.size = 0
        self._documents: list[pa.RecordBatch] = []
        self._words: list[pa.DictionaryArray] = []

    def add(self, docs: pa.RecordBatch) -> None:
        word_counts = _pack(docs["words"].value_lengths().to_numpy())
        doc_ids = list_array(docs["doc_id"].take(np.arange(len(docs))), [len(docs)])
        self._documents.append(
            pa.record_batch({"doc_ids": doc_ids, "word_counts": [word_counts]})
        )
        self._words.append(docs["words"].flatten().dictionary_encode())
        self.size += len(docs) + len(self._words[-1])

    def as_row(self) -> pa.RecordBatch:
        """Serialize to one row, sorting words by descending frequency, then value, for compression."""
        unified = pa.chunked_array(self._words).unify_dictionaries().chunks
        words = unified[0].dictionary
        codes = [page.indices.to_numpy() for page in unified]
        frequencies = sum(np.bincount(page, minlength=len(words)) for page in codes)
        word_stats = pa.table({"word": words, "uses": frequencies})
        order = pc.sort_indices(
            word_stats, [("uses", "descending"), ("word", "ascending")]
        ).to_numpy()
        positions = np.argsort(order)
        packed = pa.array([_pack(positions[page]) for page in codes])
        pages = pa.concat_batches(self._documents).append_column("positions", packed)
        columns = {"pages": pages.to_struct_array(), "words": words.take(order)}
        return pa.record_batch(
            {name: list_array(col, [len(col)]) for name, col in columns.items()}
        )


def _pack_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each run of encoded words from one block into a row, with delta-encoded positions."""
    for batch in batches:
        starts = np.flatnonzero(run_starts(batch["block"].to_numpy()))
        runs = [
            batch.slice(start, end - start)
            for start, end in pairwise([*starts, len(batch)])
        ]
        yield pa.record_batch(
            {
                "block": batch["block"].take(starts),
                "steps": [_pack(np.diff(run["position"], prepend=0)) for run in runs],
                "id_counts": [
                    _pack(run["ids"].value_lengths().to_numpy()) for run in runs
                ],
                "ids": [_pack(run["ids"].flatten().to_numpy()) for run in runs],
            }
        )


def _expand_block_tokens(block: pa.Table, found: pa.Table) -> pa.Table:
    """Replace each dictionary index in a block's documents with that word's token ids."""

    def concat_runs(runs: Iterable[np.ndarray]) -> np.ndarray:
        return np.concatenate([np.empty(0, np.int32), *runs])

    id_counts, ids = (
        concat_runs(map(_unpack, found[name])) for name in ("id_counts", "ids")
    )
    order = np.argsort(concat_runs(_unpack(run).cumsum() for run in found["steps"]))
    id_starts = offsets(id_counts)[order]
    id_counts = id_counts[order]
    batches = []
    for page in block["pages"][0]:
        positions = _unpack(page["positions"])
        doc_lengths = np.diff(
            offsets(id_counts[positions])[offsets(_unpack(page["word_counts"]))]
        )
        token_ids = list_array(
            ids[concat_ranges(id_starts[positions], id_counts[positions])], doc_lengths
        )
        batches.append(
            pa.record_batch({"doc_id": page["doc_ids"].values, "ids": token_ids})
        )
    return pa.Table.from_batches(batches)
