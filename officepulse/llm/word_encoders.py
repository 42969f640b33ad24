"""Common interface to two tokenizer libraries, used to encode each distinct word only once.

Neither tokenizer has a token that spans a visible character and the space after it. A text can
therefore be split before such spaces, and concatenating the tokens of its words gives the same
result as tokenizing the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from officepulse.llm.arrays import byte_strings, list_array, raw_bytes
from officepulse.llm.bpe import Vocabulary

_WORDS_PER_CALL = 4096
_PIECE_SPACE = "▁"


class WordEncoder(Protocol):
    """Tokenizer interface. ``token_bytes`` maps each token id to its bytes."""

    token_bytes: pa.Array

    def encode(self, words: Sequence[str]) -> list[list[int]]:
        """Encode space-prefixed words as token ids, treating special tokens as plain text."""


class ByteLevelEncoder:
    """Byte-level BPE encoder backed by the ``tokenizers`` library."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = vocabulary.tokenizer()
        pieces = dict(zip(*vocabulary.pieces().to_pydict().values()))
        self.token_bytes = pa.array(
            [pieces.get(token_id, b"") for token_id in range(max(pieces) + 1)]
        )

    def encode(self, words: Sequence[str]) -> list[list[int]]:
        """See :meth:`WordEncoder.encode`."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer.encode_special_tokens = True
        encodings = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


class PieceEncoder:
    """SentencePiece encoder. The model must add a prefix space and have no multi-word pieces."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_proto=model)
        token_bytes = [self._spell(token_id) for token_id in range(len(self._model))]
        if any(b" " in token.lstrip(b" ") for token in token_bytes):
            raise ValueError("pieces that span several words are not supported")
        if not token_bytes[self._model.encode("a")[0]].startswith(b" "):
            raise ValueError("the model must put a space before each text")
        self.token_bytes = pa.array(token_bytes)

    @classmethod
    def from_file(cls, path: str | os.PathLike[str]) -> PieceEncoder:
        """Load a model file. Executors do not need access to the file."""
        return cls(Path(path).read_bytes())

    def encode(self, words: Sequence[str]) -> list[list[int]]:
        """See :meth:`WordEncoder.encode`."""
        return self._model.encode([word[1:] for word in words], num_threads=1)

    def _spell(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        if self._model.is_byte(token_id):
            return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
        return piece.replace(_PIECE_SPACE, " ").encode()


class EncodedWords(NamedTuple):
    """Token ``ids`` per word, and a ``faithful`` mask of the words that round-trip losslessly."""

    ids: pa.ListArray
    faithful: np.ndarray


def encode_words(words: pa.Array, encoder: WordEncoder) -> EncodedWords:
    """Encode the words returned by :func:`split_space_prefixed_words`."""
    texts = words.cast(pa.string())
    ids_type = pa.list_(pa.int32())
    batches = (
        texts.slice(offset, _WORDS_PER_CALL)
        for offset in range(0, len(texts), _WORDS_PER_CALL)
    )
    id_chunks = [
        pa.array(encoder.encode(batch.to_pylist()), ids_type) for batch in batches
    ]
    ids = pa.chunked_array(id_chunks, ids_type).combine_chunks()
    tokens = list_array(
        encoder.token_bytes.take(ids.flatten()), ids.value_lengths().to_numpy()
    )
    is_lossless = pc.equal(pc.binary_join(tokens, b""), words)
    return EncodedWords(ids, is_lossless.to_numpy(zero_copy_only=False))


def split_space_prefixed_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Prefix each non-empty text with a space and split it; return the words and per-text counts.

    A word is a space followed by at least one more character. Texts are never split after a
    character in U+0080 to U+00BF or U+1000 to U+3FFF, since these ranges contain whitespace and the
    SentencePiece space marker.
    """
    data, bounds = raw_bytes(texts)
    is_nonempty = np.diff(bounds) > 0
    data = np.insert(data, bounds[:-1][is_nonempty], ord(" "))
    bounds = bounds + np.append(0, np.cumsum(is_nonempty))
    spaces = np.flatnonzero(data == ord(" "))
    prev1, prev2, prev3 = (data.take(spaces - lag, mode="clip") for lag in (1, 2, 3))
    is_start = np.zeros(len(data), bool)
    is_start[spaces] = (
        (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    is_start[bounds[1:][is_nonempty] - 1] = False
    is_start[bounds[:-1][is_nonempty]] = True
    starts = np.flatnonzero(is_start)
    words = byte_strings(data, np.diff(starts, append=len(data)))
    return words, np.diff(np.searchsorted(starts, bounds))
