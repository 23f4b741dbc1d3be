"""Tests that token attribution matches a reference based on Hugging Face tokenizer offsets."""

import pytest
from tokenizers import Tokenizer

from hirelake.llm import queries
from hirelake.llm.token_counts import (
    count_field_tokens,
    count_section_tokens,
    count_span_tokens,
)
from hirelake.llm.vocabularies import SpanEncoder, vocabulary_path
from tests.llm.samples import make_documents, with_conflicting_columns
from tests.support import make_df, collect_sorted_tuples


@pytest.fixture(scope="module")
def encoder():
    return SpanEncoder(vocabulary_path(queries.COUNTING_VOCABULARY))


def test_paragraphs_cover_text_contiguously_and_counts_match_reference(
    spark, corpus, corpus_dir
):
    reference_tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    reference_tokenizer.encode_special_tokens, reference_tokenizer.post_processor = (
        True,
        None,
    )
    sections_by_doc = {}
    for doc_id, _, _, *section_stats in collect_sorted_tuples(
        queries.paragraph_token_counts(spark, corpus_dir)
    ):
        sections_by_doc.setdefault(doc_id, []).append(section_stats)
    for doc in corpus["documents"]:
        text, sections = doc["text"] or "", sections_by_doc[doc["doc_id"]]
        offsets = reference_tokenizer.encode(text, add_special_tokens=False).offsets
        assert [0, *(section[1] for section in sections)] == [
            *(section[0] for section in sections),
            len(text),
        ]
        for start, end, n_tokens, n_crossing, doc_tokens in sections:
            assert n_tokens == sum(start <= (a + b - 1) // 2 < end for a, b in offsets)
            assert n_crossing == sum(a < start < b or a < end < b for a, b in offsets)
            assert doc_tokens == len(offsets)


@pytest.mark.parametrize(
    ("rule", "counts"),
    [("first", [2, 0, 0]), ("middle", [1, 1, 0]), ("last", [1, 0, 1])],
)
def test_token_spanning_fields_follows_attribution_rule(spark, encoder, rule, counts):
    rows = [("Hello w", "orl", "d", None)] * 2
    df = with_conflicting_columns(
        make_df(spark, "a string, b string, c string, d string", rows)
    )
    counts_df = count_field_tokens(
        df, encoder, ["a", "b", "c", "d"], separator="", rule=rule
    )
    expected_parts = [
        ("a", 0, 7, counts[0], 1),
        ("b", 7, 10, counts[1], 1),
        ("c", 10, 11, counts[2], 1),
        ("d", 11, 11, 0, 0),
    ]
    assert (
        collect_sorted_tuples(counts_df.select("n_tokens", "parts"))
        == [(2, expected_parts)] * 2
    )


def test_handles_overlapping_spans_gaps_and_null_bounds(spark, encoder):
    spans = [
        ("late", 7, 99),
        None,
        (None, None, None),
        ("backwards", 5, 2),
        ("early", -4, 3),
    ]
    schema = "text string, spans array<struct<name string, start long, end long>>"
    counts_df = count_span_tokens(
        make_df(spark, schema, [("one two three", spans), (None, None)]), encoder
    )
    expected = [
        ("late", 7, 13, 1, 0),
        (None, 0, 13, 3, 0),
        ("backwards", 5, 5, 0, 0),
        ("early", 0, 3, 1, 0),
    ]
    assert collect_sorted_tuples(counts_df.select("n_tokens", "parts")) == [
        (0, []),
        (3, expected),
    ]


def test_encodes_very_long_whitespace_run(encoder):
    starts, ends = encoder.spans(" " * 1_100_000 + "é")
    assert starts[0] == 0 and ends[-1] == 1_100_001 and (starts[1:] == ends[:-1]).all()


def test_rejects_unknown_attribution_rule(spark, encoder):
    with pytest.raises(ValueError, match="rule"):
        count_section_tokens(make_documents(spark, []), encoder, rule="nearest")
