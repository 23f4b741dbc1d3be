"""Vectorized word tokenization and hashing for batches of texts, without allocating a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Words longer than this are rare, so they are hashed individually.
_SHORT_WORD_BYTES = 32


def build_byte_class_table(*patterns: bytes) -> bytes:
    """Map each byte to the 1-based index of the first pattern it matches, or 0. No pattern may match a space."""
    return bytes(
        next(
            (
                class_id
                for class_id, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([value]))
            ),
            0,
        )
        for value in range(256)
    )


class TokenizedBatch:
    """A batch of UTF-8 texts split into words, where a word is a maximal run of bytes of the same nonzero class.

    Words are indexed consecutively across the batch. `owner` holds each word's text index, and `first` holds the
    index of each text's first word.
    """

    def __init__(self, texts: Sequence[bytes], classes: bytes):
        self._data = b" ".join([b"", *texts, b" " * 8])
        class_ids = np.frombuffer(self._data.translate(classes), np.uint8)
        boundaries = np.flatnonzero(class_ids[1:] != class_ids[:-1]) + 1
        start_indices = np.flatnonzero(class_ids[boundaries])
        self._starts = boundaries[start_indices]
        self._ends = boundaries[start_indices + 1]
        self.first = np.searchsorted(
            self._starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )
        self.counts = np.diff(self.first)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)
        self.hashes = self._hash_words()

    def spell(self, start: int, end: int) -> list[bytes]:
        """Return the bytes of each word in the index range [start, end)."""
        return [
            self._data[a:b]
            for a, b in zip(
                self._starts[start:end].tolist(), self._ends[start:end].tolist()
            )
        ]

    def runs(self, length: int) -> np.ndarray:
        """Return the start indices of the n-grams of `length` words that lie within a single text."""
        end_text_ids = self.owner[length - 1 :]
        return np.flatnonzero(self.owner[: len(end_text_ids)] == end_text_ids)

    def grams(self, length: int, seed: int = 0) -> np.ndarray:
        """Hash every n-gram of `length` words. Only those at `runs(length)` lie within a single text."""
        return rolling_hashes(self.hashes, length, seed)

    def distances_back(self) -> np.ndarray:
        """Return each word's distance, in words, from its previous occurrence in the same text, or 0 if there is none."""
        per_text_hashes = self.hashes + self.owner.astype(np.uint64)
        order = np.argsort(per_text_hashes, kind="stable")
        distances = np.zeros(len(order), np.int64)
        distances[order[1:]] = np.diff(order) * (np.diff(per_text_hashes[order]) == 0)
        return distances

    def _hash_words(self) -> np.ndarray:
        uint64_windows = np.ndarray(
            len(self._data) - 7, "<u8", self._data, strides=(1,)
        )
        sizes = self._ends - self._starts
        prefixes = uint64_windows[self._starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes = _mix_bits(prefixes + sizes.astype(np.uint64) * _ODD_MULTIPLIER)
        pending_indices = np.flatnonzero(sizes > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining_bytes = sizes[pending_indices] - offset
            chunks = (
                uint64_windows[self._starts[pending_indices] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending_indices] = _mix_bits(hashes[pending_indices] ^ chunks)
            pending_indices = pending_indices[remaining_bytes > 8]
        for word_index in pending_indices:
            hashes[word_index] = xxh3_64_intdigest(
                self._data[self._starts[word_index] : self._ends[word_index]]
            )
        return hashes


def rolling_hashes(symbols: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash every sliding window of `length` symbols. The symbols must be unsigned integers."""
    num_windows = max(len(symbols) - length + 1, 0)
    hashes = np.full(num_windows, seed + 1, np.uint64)
    for offset in range(length):
        hashes *= _ODD_MULTIPLIER
        hashes += symbols[offset : offset + num_windows]
    return _mix_bits(hashes)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply an avalanche mix to each value in place. The mix is bijective, so it adds no collisions."""
    for shift in (32, 29):
        values ^= values >> np.uint64(shift)
        values *= _ODD_MULTIPLIER
    values ^= values >> np.uint64(32)
    return values
