"""Tests for the corpus pipeline: filtering injected bad records, resuming after a failure and empty input."""

from concurrent.futures import ThreadPoolExecutor
from unittest.mock import Mock

import pytest

import corpus_pipeline
from hirelake.llm import queries
from tests.llm.samples import with_conflicting_columns
from tests.support import SimulatedCrash, make_df, collect_dicts, collect_sorted_tuples

QUERIES = (
    corpus_pipeline.run,
    queries.secret_findings,
    queries.near_duplicates,
    queries.benchmark_contamination,
    queries.quality_verdicts,
    queries.languages,
    queries.paragraph_token_counts,
    queries.page_texts,
    queries.archived_pages,
    queries.quality_scores,
    queries.packed_pieces,
    queries.training_sequences,
)


def test_each_stage_processes_previous_stage_output(spark, scratch, corpus, corpus_dir):
    clean_docs = [
        doc for doc in corpus["documents"] if doc["doc_id"] in (0, 1, 2, 3, 4, 7)
    ]
    clean_text = clean_docs[0]["text"]
    benchmark_text = corpus["benchmark"][0]["text"]
    # The password is a dummy value.
    injected_texts = {
        101: None,
        102: "12 34",
        103: "東京の天気",
        104: clean_text,
        105: f"{clean_text} fin",
        106: f"So {benchmark_text}",
    }
    injected_texts[None] = "The password = made-up-123 of the day."
    rows = [
        (doc["doc_id"], doc["text"], doc["lang"], doc["source"], doc["n_chars"])
        for doc in [*clean_docs, clean_docs[1]]
    ]
    rows += [
        (doc_id, text, None, None, None) for doc_id, text in injected_texts.items()
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = with_conflicting_columns(make_df(spark, schema, rows))

    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    expected_dtypes, dropped_ids = docs.dtypes, []
    for _, stage in filter_stages:
        input_ids, docs = {row.doc_id for row in docs.collect()}, scratch.keep(
            stage(spark, docs, corpus_dir)
        )
        assert docs.dtypes == expected_dtypes
        dropped_ids.append(input_ids - {row.doc_id for row in docs.collect()})
    assert dropped_ids == [{101, 102, 103}, {104, 105}, {106}, set()]

    output_rows = collect_dicts(
        docs.select("doc_id", "text", "lang", "source", "n_chars").orderBy("doc_id")
    )
    assert output_rows[1:] == clean_docs
    assert (output_rows[0]["text"], output_rows[0]["n_chars"]) == (
        "The password = [SECRET] of the day.",
        35,
    )
    assert pack_stage(spark, docs, corpus_dir).filter("start = 0").count() == len(
        output_rows
    )


def test_job_resumes_from_failed_stage(spark, corpus_dir, tmp_path, monkeypatch):
    def make_mock_stage(increment):
        return Mock(
            side_effect=lambda _, docs, __: docs.selectExpr(
                f"min(doc_id) + {increment} AS doc_id"
            )
        )

    first_stage = make_mock_stage(1)
    second_stage = make_mock_stage(10)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", first_stage), ("second", Mock(side_effect=SimulatedCrash))],
    )
    with pytest.raises(SimulatedCrash):
        corpus_pipeline.run_remaining_stages(spark, corpus_dir, str(tmp_path))
    spark.range(5).write.parquet(f"{tmp_path}/second-unfinished")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    output_path = corpus_pipeline.run_remaining_stages(spark, corpus_dir, str(tmp_path))
    assert collect_sorted_tuples(spark.read.parquet(output_path)) == [(11,)]
    assert (
        corpus_pipeline.run_remaining_stages(spark, corpus_dir, str(tmp_path))
        == output_path
    )
    assert first_stage.call_count == second_stage.call_count == 1


@pytest.fixture(scope="module")
def results_without_input(spark, empty_dir):
    """Run the queries on empty tables concurrently, since each small query uses only one core."""
    with ThreadPoolExecutor(6) as pool:
        return {
            query: pool.submit(
                lambda query_fn: query_fn(spark, empty_dir).collect(), query
            )
            for query in QUERIES
        }


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_empty_result(results_without_input, query):
    assert results_without_input[query].result() == []
