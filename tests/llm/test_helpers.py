"""Tests for shared helpers: tokenization, sampling, binomial tests, connected components and Python UDF execution."""

import math
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hirelake.llm.components import to_star_edges, connected_components
from hirelake.llm.tasks import utf8, with_computed_columns
from hirelake.llm.training import allowed_failures, bounded_sample
from hirelake.llm.words import TokenizedBatch, build_byte_class_table
from tests.llm.samples import make_documents, with_conflicting_columns
from tests.support import make_df, get_physical_plan, collect_sorted_tuples


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([b"a", b"b", b"a" * 7, b"a" * 31, b" ", b"!", b"\0"])
        ).map(b"".join)
    )
)
def test_tokenizes_by_byte_class_without_hash_collisions(texts):
    batch = TokenizedBatch(texts, build_byte_class_table(rb"[ab\0]", rb"!"))
    expected = [re.findall(rb"[ab\0]+|!+", text) for text in texts]
    assert [
        batch.spell(start, end) for start, end in zip(batch.first, batch.first[1:])
    ] == expected
    tokens = batch.spell(0, len(batch.hashes))
    assert (
        len(set(zip(tokens, batch.hashes)))
        == len(set(tokens))
        == len(set(batch.hashes))
    )
    assert len(batch.runs(2)) == sum(
        max(len(doc_tokens) - 1, 0) for doc_tokens in expected
    )


@pytest.mark.parametrize("trials", [0, 1, 58, 59, 300, 1000])
def test_allowed_failures_matches_binomial_cdf(trials):
    probabilities = [
        math.comb(trials, k) * 0.05**k * 0.95 ** (trials - k) for k in range(trials + 1)
    ]
    assert (
        allowed_failures(trials, 0.05, 0.05)
        == (np.cumsum(probabilities) <= 0.05).sum() - 1
    )


def test_allowed_failures_converges_to_normal_approximation():
    trials = 10**8
    assert allowed_failures(trials, 0.05, 0.05) == pytest.approx(
        5e6 - 1.645 * math.sqrt(trials * 0.05 * 0.95), abs=5
    )


def test_bounded_sample_is_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        collect_sorted_tuples(
            bounded_sample(spark.range(5000, numPartitions=n), 40, "id")
        )
        for n in (1, 7)
    )
    assert single_partition == multi_partition and len(single_partition) == 40


def test_connected_components_on_path_star_and_cycle(spark, scratch):
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 200)),
        (-3, -2),
        (-2, -1),
        (-1, -3),
    ]
    expected = [
        (-2, -3),
        (-1, -3),
        *((node, 0) for node in range(1, 40)),
        *((node, 100) for node in range(101, 201)),
    ]
    assert sorted(zip(*to_star_edges(*np.array(edges).T))) == expected
    edges_df = make_df(
        spark, "high long, low long", [(max(edge), min(edge)) for edge in edges]
    )
    assert collect_sorted_tuples(connected_components(edges_df, scratch)) == expected


def test_computed_columns_overwrite_existing_and_evaluate_once_when_filtered(spark):
    docs = with_conflicting_columns(
        make_documents(spark, ["ab", None, "x" * 3_000_000, "é"]).coalesce(1)
    )
    result_df = with_computed_columns(
        docs, "SIZE long", lambda texts: zip(map(len, texts)), utf8("text")
    ).filter("size > 0")
    assert len(result_df.columns) == len(docs.columns)
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 1
    assert collect_sorted_tuples(result_df.select("doc_id", "size")) == [
        (0, 2),
        (2, 3_000_000),
        (3, 2),
    ]
