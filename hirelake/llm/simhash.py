"""Near-duplicate detection with SimHash (Charikar, 2002), using an inverted index on (byte position, byte value).

Two 64-bit fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. The index maps each
(position, value) to a posting list of fingerprints. Pairs that co-occur in at least 8 - d posting lists become
candidates, which are then verified by their exact Hamming distance.

A posting list for a single byte would hold 1/256 of the corpus. The index is therefore sharded by the first few bytes
a pair shares, which count toward its matches, and oversized shards are split on an additional byte. Sharding does not
reduce recall.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    md5,
    pmod,
    sequence,
    struct,
    to_json,
    unhex,
    xxhash64,
)
from xxhash import xxh64_intdigest

from hirelake.llm.components import to_star_edges, connected_components
from hirelake.llm.tasks import map_batches, utf8, with_computed_columns
from hirelake.operators.combine import union_all
from hirelake.operators.joins import lookup_join
from hirelake.operators.ranking import top_n_per_key
from hirelake.sources.scratch import ScratchFolder

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHARD_SIZE = 1024
HASH_SEED = 42

_FINGERPRINT_BYTES = 8
_MIN_SHARD_KEY_BYTES = 2
_MAX_PAIRS_PER_BATCH = 1 << 19
# `positions` is a bitmask of the bytes common to a shard's fingerprints, and `shared` holds the values of those bytes.
_SHARD_KEYS = ["positions", "shared"]


def with_fingerprints(
    docs: DataFrame, text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a SimHash `fingerprint` column: a long with the bits set in more than half of the XXH64 shingle hashes.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text shorter than `shingle_words` is a single
    shingle, and a text with no words has fingerprint 0.
    """
    return with_computed_columns(
        docs,
        "fingerprint long",
        lambda texts: [(_fingerprint(text, shingle_words),) for text in texts],
        utf8(text_col),
    )


def near_duplicate_groups(
    docs: DataFrame,
    scratch: ScratchFolder,
    key_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (key, fingerprint, component_id) per document, where the id is the minimum key in its connected component.

    Fingerprints within Hamming distance `max_distance` are connected, so all texts with no words form one group. Keys
    do not affect matching and may be duplicated or null. The id is null only if every key in the group is null.
    """
    hashed_df = scratch.keep(
        with_fingerprints(
            docs.select(key_col, text_col), text_col, shingle_words
        ).select(key_col, "fingerprint")
    )
    groups = _min_per_group(hashed_df, key_col, scratch, max_distance)
    return lookup_join(
        hashed_df, groups.withColumnRenamed("least", "component_id"), ["fingerprint"]
    )


def drop_near_duplicates(
    docs: DataFrame,
    scratch: ScratchFolder,
    key_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns: the one with the minimum key, nulls last.

    Ties are broken by a hash of the key and text. If both are identical, an arbitrary row is kept.
    """
    row_hash = unhex(
        md5(concat(to_json(struct(key_col)).cast("binary"), utf8(text_col)))
    )
    rank = struct(
        isnull(key_col).alias("no_key"),
        col(key_col).alias("key"),
        row_hash.alias("identity"),
    )
    hashed_df = with_fingerprints(
        docs.select(rank.alias("rank"), utf8(text_col).alias("text")),
        "text",
        shingle_words,
    )
    hashes_to_keep = _min_per_group(hashed_df, "rank", scratch, max_distance).select(
        "least.identity"
    )
    keyed_df = docs.select(row_hash.alias("identity"), struct("*").alias("row"))
    deduplicated_df = top_n_per_key(keyed_df, ["identity"], [lit(0)], 1, "position")
    return deduplicated_df.join(hashes_to_keep, "identity", "left_semi").select("row.*")


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    scratch: ScratchFolder,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return edges (high, low) between distinct fingerprints that preserve the full match graph's connected components.

    `shard_size` limits how many fingerprints are compared pairwise at once; it doesn't affect the result.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"a shared byte is certain only at distances from 0 to {_FINGERPRINT_BYTES - 1}"
        )
    postings = fingerprints.select(
        "fingerprint", lit(0).cast("long").alias("positions"), lit(-1).alias("last")
    )
    shards = []
    min_matches = _FINGERPRINT_BYTES - max_distance
    for depth in range(1, min_matches + 1):
        postings = _shard_by_next_byte(postings, latest=max_distance + depth - 1)
        if depth < min(_MIN_SHARD_KEY_BYTES, min_matches):
            continue
        oversized_shards = scratch.keep(
            postings.groupBy(*_SHARD_KEYS).count().filter(col("count") > shard_size)
        )
        if oversized_shards.isEmpty():
            shards.append(postings.withColumn("tile", lit(0)))
            break
        shards.append(
            lookup_join(
                postings, oversized_shards, _SHARD_KEYS, "left_anti"
            ).withColumn("tile", lit(0))
        )
        postings = lookup_join(postings, oversized_shards, _SHARD_KEYS, "inner")
    else:
        shards.append(_tile_oversized_shards(postings, shard_size))
    tile_keys = [*_SHARD_KEYS, "tile"]
    index = (
        union_all(shards)
        .select(*tile_keys, "fingerprint")
        .repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys)
    )
    return map_batches(
        index, "high long, low long", partial(_link_shards, max_distance=max_distance)
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def _min_per_group(
    hashed_df: DataFrame, rank_col: str, scratch: ScratchFolder, max_distance: int
) -> DataFrame:
    """Deduplicate fingerprints before matching, and return each with its group's minimum `rank_col` as `least`."""
    distinct_df = scratch.keep(
        hashed_df.groupBy("fingerprint").agg(F.min(rank_col).alias("own"))
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct_df, scratch, max_distance), scratch
    )
    components = roots.union(roots.select("root", "root").distinct()).toDF(
        "fingerprint", "root"
    )
    min_per_root = (
        components.join(distinct_df, "fingerprint")
        .groupBy("root")
        .agg(F.min("own").alias("least"))
    )
    members = lookup_join(components, min_per_root, ["root"], "inner")
    joined_df = distinct_df.join(members, "fingerprint", "left")
    return joined_df.select("fingerprint", coalesce("least", "own").alias("least"))


def _shard_by_next_byte(postings: DataFrame, latest: int) -> DataFrame:
    """Extend the shard key by one byte, emitting a posting for each possible next matching position up to `latest`."""
    exploded_df = postings.select(
        "fingerprint",
        "positions",
        expr(f"explode(sequence(last + 1, {latest}))").alias("last"),
    )
    keyed_df = exploded_df.withColumn(
        "positions", expr("positions | shiftleft(255L, 8 * last)")
    )
    return keyed_df.withColumn("shared", expr("fingerprint & positions"))


def _tile_oversized_shards(postings: DataFrame, shard_size: int) -> DataFrame:
    """Hash-partition shards that can't be split on another byte into blocks, and create one tile per pair of blocks."""
    n_blocks = ceil(2 * col("count") / shard_size)
    block_pairs = postings.select(
        "*",
        pmod(xxhash64("fingerprint"), n_blocks).alias("block"),
        explode(sequence(lit(0), n_blocks - 1)).alias("other"),
    )
    tile_id = greatest("block", "other") * n_blocks + least("block", "other")
    return (
        block_pairs.filter("block <> other")
        .withColumn("tile", tile_id)
        .drop("count", "block", "other")
    )


def _link_shards(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for postings in _rebatch_by_shard(batches):
        masks = postings[:, 0].astype(np.uint64)
        fingerprints = postings[:, -1].astype(np.uint64)
        min_matches = _FINGERPRINT_BYTES - max_distance
        left, right, n_matches = _count_shared_bytes(
            _assign_shard_ids(postings), masks, fingerprints, min_matches
        )
        left = fingerprints[left[n_matches >= min_matches]]
        right = fingerprints[right[n_matches >= min_matches]]
        is_near_duplicate = np.bitwise_count(left ^ right) <= max_distance
        yield to_star_edges(
            left[is_near_duplicate].astype(np.int64),
            right[is_near_duplicate].astype(np.int64),
        )


def _count_shared_bytes(
    shard_ids: np.ndarray, masks: np.ndarray, fingerprints: np.ndarray, min_matches: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row pairs that co-occur in a shard's posting lists, and the number of matching bytes found for each.

    Only byte positions after the shard key are indexed. A pair matching at an earlier one is counted in another shard.
    """
    n_key_bytes = np.bitwise_count(masks).astype(np.int64) // 8
    full_key_rows = np.flatnonzero(n_key_bytes >= min_matches)
    cooccurrences = [
        _pairs_in_posting_lists(full_key_rows, shard_ids[full_key_rows], len(shard_ids))
    ]
    for shift in np.arange(8, 64, 8, dtype=np.uint64):
        rows = np.flatnonzero((masks >> shift == 0) & (n_key_bytes < min_matches))
        list_ids = shard_ids[rows] * 256 + (fingerprints[rows] >> shift).astype(
            np.uint8
        )
        cooccurrences.append(_pairs_in_posting_lists(rows, list_ids, len(shard_ids)))
    pairs, counts = np.unique(np.concatenate(cooccurrences), return_counts=True)
    left, right = np.divmod(pairs, len(shard_ids))
    return left, right, n_key_bytes[left] + counts * (n_key_bytes[left] < min_matches)


def _pairs_in_posting_lists(
    rows: np.ndarray, list_ids: np.ndarray, n_rows: int
) -> np.ndarray:
    """Encode each pair in the same posting list as left * n_rows + right, with left < right. `rows` must be sorted."""
    order = np.argsort(list_ids, kind="stable")
    rows, list_ids, indexes = rows[order], list_ids[order], np.arange(len(rows))
    n_pairs = np.searchsorted(list_ids, list_ids, side="right") - indexes - 1
    right_indexes = np.arange(n_pairs.sum()) + np.repeat(
        indexes + 1 - (np.cumsum(n_pairs) - n_pairs), n_pairs
    )
    return np.repeat(rows, n_pairs) * n_rows + rows[right_indexes]


def _assign_shard_ids(postings: np.ndarray) -> np.ndarray:
    return np.cumsum(
        np.r_[False, (postings[1:, :-1] != postings[:-1, :-1]).any(axis=1)]
    )


def _rebatch_by_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted postings into matrices aligned to shard boundaries, each with a bounded candidate pair count."""
    pending = []
    for batch in batches:
        postings = np.concatenate(
            [*pending, np.column_stack([column.to_numpy() for column in batch.columns])]
        )
        *shard_sizes, last_size = np.bincount(_assign_shard_ids(postings))
        pending = [postings[-last_size:]]
        if shard_sizes:
            batch_ids = np.cumsum(np.square(shard_sizes) // 2) // _MAX_PAIRS_PER_BATCH
            yield from np.split(
                postings[:-last_size],
                np.cumsum(shard_sizes)[np.flatnonzero(np.diff(batch_ids))],
            )
    yield from pending
