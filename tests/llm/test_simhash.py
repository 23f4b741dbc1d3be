"""Tests that SimHash near-duplicate groups match a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from hirelake.llm import queries
from hirelake.llm.components import to_star_edges
from hirelake.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.samples import make_documents, with_conflicting_columns
from tests.support import make_df, collect_sorted_tuples


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = np.array(
        [
            xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42)
            for i in shingle_starts
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & (1 << bit)) > len(hashes)
    )


def reference_connected_components(fingerprints, max_distance):
    """Map each key in the fingerprints dict to the smallest key in its connected component."""
    root_by_key = {}
    for root in sorted(fingerprints):
        stack = [root]
        while stack:
            if (key := stack.pop()) not in root_by_key:
                root_by_key[key] = root
                fingerprint = fingerprints[key]
                stack += [
                    other_key
                    for other_key, bits in fingerprints.items()
                    if (bits ^ fingerprint).bit_count() <= max_distance
                ]
    return root_by_key


def test_corpus_groups_match_reference_implementation(spark, corpus, corpus_dir):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"]) for row in corpus["documents"]
    }
    root_by_key = reference_connected_components(fingerprints, 4)
    assert any(
        fingerprints[key] != fingerprints[root] for key, root in root_by_key.items()
    )
    expected = sorted(
        (key, f"{bits:016x}", root_by_key[key]) for key, bits in fingerprints.items()
    )
    assert collect_sorted_tuples(queries.near_duplicates(spark, corpus_dir)) == expected


@pytest.mark.parametrize(
    ("max_distance", "shard_size"), [(4, 1024), (4, 6), (7, 6), (1, 1024)]
)
def test_index_sharding_preserves_connected_components(
    spark, scratch, max_distance, shard_size
):
    rng, fingerprints = random.Random(max_distance), set()
    for _ in range(250):
        # Flip each bit in a different byte to leave as few matching bytes as possible.
        base, flipped_bytes = rng.getrandbits(64), rng.sample(
            range(8), max_distance + rng.randint(0, 1)
        )
        fingerprints |= {
            base,
            base ^ sum(1 << 8 * byte + rng.randrange(8) for byte in flipped_bytes),
        }
    fingerprints |= {
        sum(1 << bit for bit in rng.sample(range(32, 64), 4)) for _ in range(60)
    }
    signed = np.array(sorted(fingerprints), np.uint64).astype(np.int64).tolist()
    edges = find_near_duplicate_edges(
        make_df(spark, "fingerprint long", list(zip(signed))),
        scratch,
        max_distance,
        shard_size,
    )
    leaves, roots = to_star_edges(
        *np.array(collect_sorted_tuples(edges)).astype(np.uint64).T
    )
    expected = reference_connected_components(
        {bits: bits for bits in fingerprints}, max_distance
    )
    assert dict(zip(leaves.tolist(), roots.tolist())) == {
        bits: root for bits, root in expected.items() if bits != root
    }


def test_null_and_duplicate_keys_do_not_merge_groups(spark, scratch):
    texts = [
        "a b c d e",
        "A  b c\nd e",
        "a b c d e",
        "other words",
        "a b c d e",
        "no key",
        "no key",
        None,
        "",
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts, keys=[5, 7, 5, 5, None, None, None, 9, 8])
    )
    groups = near_duplicate_groups(docs, scratch).drop("fingerprint")
    assert collect_sorted_tuples(groups) == [
        (None, None),
        (None, None),
        (None, 5),
        (5, 5),
        (5, 5),
        (5, 5),
        (7, 5),
        (8, 8),
        (9, 8),
    ]
    deduplicated_df = drop_near_duplicates(docs, scratch)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df.select("doc_id", "text")) == [
        (None, "no key"),
        (5, "a b c d e"),
        (5, "other words"),
        (8, ""),
    ]


def test_rejects_max_distance_too_large_to_guarantee_matching_byte(spark, scratch):
    with pytest.raises(ValueError, match="distances"):
        find_near_duplicate_edges(
            spark.range(1).toDF("fingerprint"), scratch, max_distance=8
        )
