"""Tests that winnowing-based decontamination matches the same words as a brute-force sliding-window search."""

import random

import pytest

from hirelake.llm import queries
from hirelake.llm.decontamination import benchmark_overlap, drop_contaminated
from hirelake.llm.definitions import BENCHMARK_CONTAMINATION_SQL
from tests.llm.samples import make_documents, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    make_df,
    collect_dicts,
    collect_sorted_tuples,
)

TEN_WORDS = "one two three four five six seven eight nine ten"


def items(spark, rows):
    return make_df(spark, "item_id long, text string", rows)


def test_corpus_contamination_matches_reference_sql(spark, corpus_dir, answer):
    actual = collect_dicts(queries.benchmark_contamination(spark, corpus_dir))
    assert 1 < sum(row["contaminated"] for row in actual) < len(actual) / 4
    assert_same_rows(actual, answer(BENCHMARK_CONTAMINATION_SQL))


@pytest.mark.parametrize(("gram_words", "filter_blocks"), [(7, 1 << 10), (2, 1)])
def test_overlap_matches_brute_force_with_frequent_hash_ties(
    spark, scratch, gram_words, filter_blocks
):
    rng = random.Random(gram_words)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 70))) for _ in range(80)]
    benchmark_texts = [
        "".join(rng.choices("ab", k=size)) for size in (6, 8, 9, 10, 11, 15, 30)
    ] + ["a" * 12]
    benchmark = items(
        spark,
        [(item_id, " ".join(item)) for item_id, item in enumerate(benchmark_texts)],
    )
    docs = make_documents(spark, [", ".join(text).upper() for text in texts])
    actual = benchmark_overlap(
        docs, benchmark, scratch, gram_words=gram_words, filter_blocks=filter_blocks
    ).collect()
    assert len(actual) == len(texts)
    for row in actual:
        text, matched_positions, matched_item_ids = texts[row.doc_id], set(), set()
        for item_id, item in enumerate(benchmark_texts):
            size = min(10, len(item))
            for start in range(len(text) - size + 1):
                if text[start : start + size] in item:
                    matched_positions |= set(range(start, start + size))
                    matched_item_ids.add(item_id)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(text),
            len(matched_positions),
            sorted(matched_item_ids),
        )
        assert [position for span in row.spans for position in range(*span)] == sorted(
            matched_positions
        )


def test_checks_rows_independently_with_duplicate_or_null_keys(spark, scratch):
    texts = [
        f"x {TEN_WORDS}!",
        f"x {TEN_WORDS}!",
        TEN_WORDS[4:],
        TEN_WORDS[4:],
        None,
        TEN_WORDS.upper(),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts, keys=[1, 1, 1, 1, None, None])
    )
    benchmark = items(spark, [(None, TEN_WORDS), (2, None), (3, "")])
    overlap_df = benchmark_overlap(docs, benchmark, scratch).select(
        "doc_id", "n_hit", "item_ids"
    )
    assert collect_sorted_tuples(overlap_df) == [
        (None, 0, []),
        (None, 10, []),
        (1, 0, []),
        (1, 0, []),
        (1, 10, []),
        (1, 10, []),
    ]
    clean_df = drop_contaminated(docs, benchmark, scratch)
    assert clean_df.columns == docs.columns
    assert collect_sorted_tuples(clean_df.select("doc_id", "text")) == [
        (None, None),
        (1, TEN_WORDS[4:]),
        (1, TEN_WORDS[4:]),
    ]


def test_empty_benchmark_has_no_overlap(spark, scratch):
    assert collect_sorted_tuples(
        benchmark_overlap(make_documents(spark, [TEN_WORDS]), items(spark, []), scratch)
    ) == [(0, 10, 0, [], [])]


def test_common_phrase_does_not_cause_join_explosion(spark, scratch):
    # Comparing all 400 million pairs would not finish in a reasonable time.
    phrase = "which of the following is the best answer to"
    ids_df = spark.range(20_000)
    benchmark = ids_df.selectExpr(
        "id AS item_id", f"concat('{phrase} question', id) AS text"
    )
    docs = ids_df.selectExpr(
        "id AS doc_id",
        f"concat('{phrase} ', if(id = 7, 'question', 'topic'), id) AS text",
    )
    overlap_df = benchmark_overlap(docs, benchmark, scratch).filter("n_hit > 0")
    assert collect_sorted_tuples(overlap_df.select("doc_id", "n_hit", "item_ids")) == [
        (7, 10, [7])
    ]
