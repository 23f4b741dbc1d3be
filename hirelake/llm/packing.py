"""Pack documents into training sequences by multiway differencing (Karmarkar and Karp, 1982).

Each task tokenises its documents and packs them in bounded-size pools, so neither text nor tokens are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import accumulate, count, cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, substring, transform

from hirelake.llm.components import find_roots
from hirelake.llm.tasks import map_batches, utf8, values_of, with_computed_columns
from hirelake.llm.vocabularies import TOKEN_ID, IdEncoder

CAPACITY = 2048
POOL_SEQUENCES = 1024
FILLER_SHARE = 0.04

_FILLER_LENGTHS = (96, 48, 24, 12)
_ENCODE_BATCH_BYTES = 4 << 20


class Piece(NamedTuple):
    """A contiguous span of one document's token ids, beginning at token offset `start`."""

    key: object
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def cut(self, lengths: Iterable[int]) -> Iterator[Piece]:
        """Split into consecutive pieces, cycling through the given lengths."""
        offset, itemsize = 0, TOKEN_ID.itemsize
        for target_length in cycle(lengths):
            if not (length := min(target_length, self.length - offset)):
                return
            ids = self.ids[offset * itemsize : (offset + length) * itemsize]
            yield Piece(self.key, self.start + offset, length, self.doc_tokens, ids)
            offset += length


def pack_documents(
    docs: DataFrame,
    encoder: IdEncoder,
    eos_id: int,
    key: str = "doc_id",
    text: str = "text",
    capacity: int = CAPACITY,
    pool_sequences: int = POOL_SEQUENCES,
    filler_share: float = FILLER_SHARE,
) -> DataFrame:
    """Pack documents into unpadded sequences of at most `capacity` tokens.

    Returns one row (sequence_id, n_tokens, token_ids, pieces) per sequence. Each document is encoded as its token ids
    followed by `eos_id`, so an empty text yields only that id. `token_ids` holds little-endian unsigned 32-bit ids, and
    `pieces` lists (key, start, length, doc_tokens, offset) in the same order. Every row is packed, including rows with
    null or duplicate keys.

    Documents longer than `capacity` are split. Up to `filler_share` of the tokens, taken from the longest documents,
    are also split into short pieces that balance the sequences. At 0, documents that fit are never split, at the cost
    of more padding.

    Sequence ids are unique but not consecutive. The ids and the packing depend only on which rows share a partition, so
    a retried task produces the same sequences. A pool holds the tokens of about `pool_sequences` sequences.
    """
    encoder_bc = docs.sparkSession.sparkContext.broadcast(encoder)
    eos_bytes = np.array(eos_id, TOKEN_ID).tobytes()

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        sequence_ids = count(TaskContext.get().partitionId() << 32)
        pieces = (
            piece
            for doc in _encode(batches, encoder_bc.value, eos_bytes)
            for piece in doc.cut([capacity])
        )
        for raw_pool in _iter_pools(pieces, capacity * pool_sequences):
            pool = list(_split_into_fillers(raw_pool, filler_share))
            windows = pack_windows([piece.length for piece in pool], capacity)
            yield list(
                zip(
                    *(
                        _build_sequence_row(
                            next(sequence_ids), [pool[item] for item in window]
                        )
                        for window in windows
                    )
                )
            )

    sorted_docs = docs.select(
        col(key).alias("key"), utf8(text).alias("text")
    ).sortWithinPartitions("key", "text")
    key_type = sorted_docs.schema["key"].dataType.simpleString()
    piece_schema = (
        f"`{key}` {key_type}, start long, length long, doc_tokens long, offset long"
    )
    schema = f"sequence_id long, n_tokens long, token_ids binary, pieces array<struct<{piece_schema}>>"
    return map_batches(sorted_docs, schema, pack_partition, _ENCODE_BATCH_BYTES)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its `sequence_id`, fields and slice of `token_ids`."""

    def with_token_ids(piece: Column) -> Column:
        byte_offset, byte_length = (
            TOKEN_ID.itemsize * piece[name] for name in ("offset", "length")
        )
        return piece.withField(
            "token_ids", substring("token_ids", byte_offset + 1, byte_length)
        )

    return sequences.select("sequence_id", inline(transform("pieces", with_token_ids)))


def with_model_inputs(
    sequences: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Add the model input columns `input_ids`, `segment_ids` and `position_ids` to packed sequences.

    A sequence is padded to `capacity` unless its length is a power of two. Segment ids number the pieces from 1, so
    attention can be masked across them, and positions restart at 0 in each piece. Padding has segment 0 and position 0.
    """

    def build_inputs(
        token_buffers: list[bytes], piece_lengths: list[list[int]]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for token_buffer, lengths in zip(token_buffers, piece_lengths):
            n_tokens = sum(lengths)
            ids, segments, positions = np.zeros(
                (3, n_tokens if n_tokens.bit_count() == 1 else capacity), np.int32
            )
            ids[:n_tokens], ids[n_tokens:] = (
                np.frombuffer(token_buffer, TOKEN_ID),
                pad_id,
            )
            segments[:n_tokens] = np.repeat(np.arange(len(lengths)) + 1, lengths)
            positions[:n_tokens] = np.arange(n_tokens) - np.repeat(
                np.cumsum(lengths) - lengths, lengths
            )
            yield ids, segments, positions

    schema = "input_ids array<int>, segment_ids array<int>, position_ids array<int>"
    return with_computed_columns(
        sequences, schema, build_inputs, col("token_ids"), col("pieces.length")
    )


def pack_windows(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Bin-pack items of size at most `capacity` into windows of near-equal load, none of which exceeds `capacity`.

    The number of windows starts at its lower bound and grows by enough to hold the overflow until every window fits.
    """
    full_windows = [[item] for item, size in enumerate(sizes) if size == capacity]
    items = np.flatnonzero(np.less(sizes, capacity))
    if not items.size:
        return full_windows
    item_sizes = np.take(sizes, items)
    n_windows, overflow = 0, item_sizes.sum()
    while overflow:
        n_windows += int(-(-overflow // capacity))
        window_ids = balance_windows(item_sizes.tolist(), n_windows)
        overflow = np.maximum(np.bincount(window_ids, item_sizes) - capacity, 0).sum()
    order = np.argsort(window_ids, kind="stable")
    return full_windows + [
        window.tolist()
        for window in np.split(
            items[order], np.flatnonzero(np.diff(window_ids[order])) + 1
        )
    ]


def balance_windows(sizes: Sequence[int], n_windows: int) -> np.ndarray:
    """Assign each item to a window by the largest differencing method. A window's id is the index of one of its items.

    Each item starts as its own partial partition. The two with the greatest imbalance are merged, pairing the heaviest
    windows of one with the lightest of the other, until one is left. A partition stores only its non-empty windows, in
    a heap, so the cost of a merge scales with the number of windows on the smaller side.
    """
    parents = list(range(len(sizes)))
    partitions = [
        (-size, item, size, [(size, item)]) for item, size in enumerate(sizes)
    ]
    heapify(partitions)
    while len(partitions) > 1:
        (_, tiebreaker, max_load, larger), (_, _, other_max_load, smaller) = heappop(
            partitions
        ), heappop(partitions)
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        least_loaded = [
            heappop(larger) for _ in range(len(larger) + len(smaller) - n_windows)
        ]
        for load, window_id in sorted(smaller):
            if least_loaded:
                other_load, other_window_id = least_loaded.pop()
                load, parents[other_window_id] = load + other_load, window_id
            heappush(larger, (load, window_id))
            max_load = max(max_load, other_max_load, load)
        imbalance = max_load - (larger[0][0] if len(larger) == n_windows else 0)
        heappush(partitions, (-imbalance, tiebreaker, max_load, larger))
    return find_roots(np.array(parents))


def _encode(
    batches: Iterable[pa.RecordBatch], encoder: IdEncoder, eos_bytes: bytes
) -> Iterator[Piece]:
    for keys, texts in map(values_of, batches):
        for key, token_bytes in zip(
            keys, encoder.encode([text.decode(errors="replace") for text in texts])
        ):
            n_tokens = len(token_bytes) // TOKEN_ID.itemsize + 1
            yield Piece(key, 0, n_tokens, n_tokens, token_bytes + eos_bytes)


def _split_into_fillers(pool: list[Piece], filler_share: float) -> Iterator[Piece]:
    token_budget = filler_share * sum(piece.length for piece in pool)
    for piece in sorted(
        pool, key=lambda piece: (piece.doc_tokens, piece.start), reverse=True
    ):
        token_budget -= piece.length
        yield from piece.cut(_FILLER_LENGTHS) if token_budget >= 0 else [piece]


def _iter_pools(pieces: Iterable[Piece], pool_tokens: int) -> Iterator[list[Piece]]:
    pool, n_tokens = [], 0
    for piece in pieces:
        pool.append(piece)
        n_tokens += piece.length
        if n_tokens >= pool_tokens:
            yield pool
            pool, n_tokens = [], 0
    if pool:
        yield pool


def _build_sequence_row(sequence_id: int, pieces: list[Piece]) -> tuple:
    *offsets, n_tokens = accumulate((piece.length for piece in pieces), initial=0)
    piece_rows = [
        (piece.key, piece.start, piece.length, piece.doc_tokens, offset)
        for piece, offset in zip(pieces, offsets)
    ]
    return sequence_id, n_tokens, b"".join(piece.ids for piece in pieces), piece_rows
