"""Broadcastable wrappers for public tokenizers. Vocabulary files are read once, on the driver."""

from __future__ import annotations

import base64
import os
from collections.abc import Sequence
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import Tokenizer

# Pre-tokenization pattern for GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TOKEN_ID = np.dtype("<u4")

# Word cache size limit per Python worker; enough for over a million words.
_REMEMBERED_BYTES = 48 << 20
_WORDS_PER_CALL = 500
_SPACING_PROBE = " It's  1 2\t(of\r\nthe)\n\nNew York ,\x0b́e\x0c's . . "


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path to a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class IdEncoder:
    """Encode text to token ids using a `tokenizers` file, without added special tokens, truncation or padding.

    If the tokenizer discards whitespace, a word's ids don't depend on its context. Each distinct word is then encoded
    once and stored in a bounded cache, which is several times faster and produces the same ids.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        per_word_ids = [
            token for word in _SPACING_PROBE.split() for token in self._ids(word)
        ]
        self._ignores_spacing = (
            not self._ids(" \n ") and self._ids(_SPACING_PROBE) == per_word_ids
        )
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.binary())

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Return the token ids of each text as packed TOKEN_ID values."""
        if not self._ignores_spacing:
            return [np.array(self._ids(text), TOKEN_ID).tobytes() for text in texts]
        word_lists = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        words = word_lists.flatten().dictionary_encode()
        per_word_ids = self._look_up(words.dictionary).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, per_word_ids), b""
        ).to_pylist()

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        """Return the token ids of each distinct word. Cache misses are encoded, and cached if they fit."""
        indexes = pc.index_in(self._words, distinct_words)
        hit_indexes = indexes.drop_null().to_numpy()
        miss_indexes = np.delete(np.arange(len(distinct_words)), hit_indexes)
        new_words = distinct_words.take(miss_indexes)
        new_ids = [
            self._encode_words(batch)
            for batch in batched(new_words.to_pylist(), _WORDS_PER_CALL)
        ]
        resolved_ids = pa.concat_arrays(
            [self._word_ids.filter(indexes.is_valid()), *new_ids]
        )
        words = [self._words, new_words]
        word_ids = [self._word_ids, *new_ids]
        if sum(array.nbytes for array in words + word_ids) <= _REMEMBERED_BYTES:
            self._words, self._word_ids = pa.concat_arrays(words), pa.concat_arrays(
                word_ids
            )
        return resolved_ids.take(
            np.argsort(np.concatenate([hit_indexes, miss_indexes]))
        )

    def _encode_words(self, words: Sequence[str]) -> pa.Array:
        """Encode the words in a single call, assigning each token to a word by its end offset."""
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        word_ends = np.cumsum([len(word) + 1 for word in words]) - 1
        counts = np.searchsorted(
            [end for _, end in encoding.offsets], word_ends, side="right"
        )
        offsets = (np.r_[0, counts] * TOKEN_ID.itemsize).astype(np.int32)
        ids = np.array(encoding.ids, TOKEN_ID)
        return pa.Array.from_buffers(
            pa.binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        )


class SpanEncoder:
    """Compute token character spans using a byte-level BPE vocabulary in `tiktoken` format."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        entries = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._pattern = pattern
        self._encoding = tiktoken.Encoding(
            Path(path).name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and exclusive end in code points. Partial characters are included in the span."""
        byte_lengths = self._token_bytes[self._ids(text)]
        byte_ends = np.cumsum(byte_lengths)
        if text.isascii():
            return byte_ends - byte_lengths, byte_ends
        cumulative_chars = np.cumsum(
            np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        )
        return (
            cumulative_chars[byte_ends - byte_lengths] - 1,
            cumulative_chars[byte_ends - 1],
        )

    def _ids(self, text: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # tiktoken's regex engine fails on a million consecutive spaces; `regex` produces the same splits.
            pieces = regex.findall(self._pattern, text)
            return np.concatenate(
                [self._encoding._encode_single_piece(piece) for piece in pieces]
            )
