"""Tests that packing preserves all token IDs and balancing matches the reference Karmarkar-Karp algorithm."""

import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hirelake.llm import queries, vocabularies
from hirelake.llm.packing import (
    balance_windows,
    pack_windows,
    pack_documents,
    explode_pieces,
    with_model_inputs,
)
from hirelake.llm.vocabularies import TOKEN_ID, IdEncoder, vocabulary_path
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns
from tests.support import make_df, get_physical_plan, collect_sorted_tuples


@pytest.fixture(
    scope="module", params=[queries.PACKING_VOCABULARY, "byte_bpe_50k.json"]
)
def encoder_and_tokenizer(request):
    return IdEncoder(vocabulary_path(request.param)), Tokenizer.from_file(
        vocabulary_path(request.param)
    )


def test_packs_each_token_exactly_once_with_high_utilization(spark, corpus, corpus_dir):
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.PACKING_VOCABULARY))
    texts = {doc["doc_id"]: doc["text"] or "" for doc in corpus["documents"]}
    ids_by_doc = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }
    packed_df = queries.packed_pieces(spark, corpus_dir)
    pieces = packed_df.collect()
    packed_counts = dict.fromkeys(ids_by_doc, 0)
    sequence_lengths = {}
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.start : piece.start + piece.length], "<u4")
        )
        packed_counts[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths.get(piece.sequence_id, 0)
        sequence_lengths[piece.sequence_id] = piece.offset + piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert max(sequence_lengths.values()) <= 2048 and sum(
        sequence_lengths.values()
    ) > 0.98 * 2048 * len(sequence_lengths)
    assert "Exchange" not in get_physical_plan(packed_df)


def test_model_inputs_mark_segments_and_pad_unless_length_is_power_of_two(spark):
    piece_lengths = [[3, 2], [1, 3], [8], [1]]
    rows = [
        (np.arange(sum(lengths), dtype=TOKEN_ID).tobytes(), list(zip(lengths)))
        for lengths in piece_lengths
    ]
    sequences = make_df(
        spark, "token_ids binary, pieces array<struct<length long>>", rows
    )
    assert collect_sorted_tuples(
        with_model_inputs(sequences, pad_id=9, capacity=8).drop("token_ids", "pieces")
    ) == [
        ([0], [1], [0]),
        ([0, 1, 2, 3], [1, 2, 2, 2], [0, 0, 1, 2]),
        ([0, 1, 2, 3, 4, 5, 6, 7], [1] * 8, [0, 1, 2, 3, 4, 5, 6, 7]),
        ([0, 1, 2, 3, 4, 9, 9, 9], [1, 1, 1, 2, 2, 0, 0, 0], [0, 1, 2, 0, 1, 0, 0, 0]),
    ]


def test_documents_can_be_reconstructed_from_training_sequences(
    spark, corpus, corpus_dir
):
    pieces = []
    ids_by_doc = {doc["doc_id"]: [] for doc in corpus["documents"]}
    for row in queries.training_sequences(spark, corpus_dir).collect():
        ids, segments = np.array([row.input_ids, row.segment_ids])
        pieces += [
            (piece.doc_id, piece.start, ids[segments == segment_id])
            for segment_id, piece in enumerate(row.pieces, 1)
        ]
    for doc_id, _, ids in sorted(pieces):
        ids_by_doc[doc_id] += ids.tolist()
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.PACKING_VOCABULARY))
    for doc in corpus["documents"]:
        assert ids_by_doc[doc["doc_id"]] == [
            *tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids,
            1,
        ]


@settings(database=None, deadline=None, max_examples=60)
@given(
    st.lists(
        st.text(
            st.sampled_from(" \n\t\x1c\xa0aAsΣİ'.1é́東🙂")
            | st.characters(codec="utf-8")
        ),
        min_size=1,
    )
)
def test_cached_word_encoding_matches_full_text_tokenization(
    encoder_and_tokenizer, texts
):
    encoder, tokenizer = encoder_and_tokenizer
    actual = [np.frombuffer(ids, TOKEN_ID).tolist() for ids in encoder.encode(texts)]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(vocabularies, "_REMEMBERED_BYTES", 200)
    path = vocabulary_path(queries.PACKING_VOCABULARY)
    encoder = IdEncoder(path)
    tokenizer = Tokenizer.from_file(path)
    for text in EDGE_CASE_TEXTS[1:] * 2:
        [ids] = encoder.encode([text])
        assert (
            np.frombuffer(ids, TOKEN_ID).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize("n_windows", [1, 2, 3, 7, 50])
def test_balance_windows_matches_reference_karmarkar_karp(n_windows):
    sizes = random.Random(n_windows).sample(range(1, 10**9), 40)
    partitions = [[size] + [0] * (n_windows - 1) for size in sizes]
    while len(partitions) > 1:
        *partitions, left, right = sorted(
            partitions, key=lambda loads: max(loads) - min(loads)
        )
        partitions.append(
            [a + b for a, b in zip(sorted(left), sorted(right, reverse=True))]
        )
    assert sorted(
        filter(None, np.bincount(balance_windows(sizes, n_windows), sizes))
    ) == sorted(filter(None, partitions[0]))


def test_adds_windows_until_none_exceeds_capacity():
    assert sorted(pack_windows([6, 6, 10, 6, 6], 10)) == [[0], [1], [2], [3], [4]]
    assert sorted(map(len, pack_windows([5] * 6, 10))) == [2, 2, 2]


def test_packing_ignores_row_order_and_accepts_null_and_duplicate_keys(spark):
    encoder = IdEncoder(vocabulary_path(queries.PACKING_VOCABULARY))
    texts = [*EDGE_CASE_TEXTS[:8], "a b c d e f g h i j"] * 2
    keys = [None, 1, 2] * 6

    def pack_in_order(order):
        docs = with_conflicting_columns(
            make_documents(spark, texts[order], keys[order])
        ).coalesce(1)
        return collect_sorted_tuples(
            explode_pieces(
                pack_documents(docs, encoder, 1, capacity=8, pool_sequences=4)
            )
        )

    pieces = pack_in_order(slice(None))
    assert pieces == pack_in_order(slice(None, None, -1))
    assert sum(start == 0 for _, _, start, *_ in pieces) == len(texts)
