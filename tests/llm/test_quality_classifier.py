"""Tests that the quality classifier is accurate on held-out documents and free of data leakage."""

from functools import partial

import numpy as np
from pyspark.sql.functions import col, when

from hirelake.llm import queries
from hirelake.llm.quality_classifier import (
    FtrlConfig,
    fit_quality_classifier,
    train_ftrl,
    score_quality,
)
from hirelake.llm.training import assign_fold
from tests.llm.samples import make_documents, with_conflicting_columns
from tests.support import make_df, collect_sorted_tuples


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    scored_df = queries.quality_scores(spark, data_dir).filter("held_out")
    labelled_df = scored_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).select("score", "predicted", "quality")
    scores, predictions, labels = np.array(collect_sorted_tuples(labelled_df)).T
    assert (scores[labels == 1, None] > scores[labels == 0]).mean() > 0.95
    assert (predictions == labels).mean() > 0.93
    assert np.array_equal(predictions, scores >= 0.3)


def test_scores_are_independent_of_held_out_labels_and_partitioning(
    spark, corpus, corpus_dir, tmp_path
):
    flipped_label = when(assign_fold("doc_id", 5) == 0, 1 - col("quality")).otherwise(
        col("quality")
    )
    labels = queries.read_table(spark, corpus_dir, "labels")
    labels.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = with_conflicting_columns(
        queries.read_table(spark, corpus_dir, "documents").drop("lang", "source")
    )
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    baseline = collect_sorted_tuples(queries.quality_scores(spark, corpus_dir))
    assert baseline == collect_sorted_tuples(
        queries.quality_scores(spark, str(tmp_path))
    )
    assert len(baseline) == len(corpus["documents"]) and all(
        0 <= score <= 1 for _, _, score, _ in baseline
    )


def test_learns_word_order_and_ignores_invalid_labels(spark):
    docs = make_documents(
        spark,
        ["red fox", "fox red"] * 20 + ["red fox", "fox red"],
        keys=[*range(40), 0, None],
    )
    rows = [(doc_id, 1 - doc_id % 2) for doc_id in range(40)] + [
        (None, 1),
        (1, None),
        (1, 7),
        (3, 0),
    ]
    labels = make_df(spark, "doc_id long, quality int", rows)
    scores = dict(
        collect_sorted_tuples(
            score_quality(docs, fit_quality_classifier(docs, labels)).select(
                "text", "score"
            )
        )
    )
    assert scores["red fox"] > 0.9 and scores["fox red"] < 0.1
    untrained_weights = fit_quality_classifier(docs, labels, max_examples=0)
    assert collect_sorted_tuples(
        score_quality(docs, untrained_weights).select("score").distinct()
    ) == [(0.5,)]


def test_max_features_caps_training_sample_regardless_of_partitioning(spark):
    # Each text has about 400 unique features, so five texts fit within max_features.
    docs = make_documents(
        spark, [" ".join(f"t{topic}w{i}" for i in range(200)) for topic in range(30)]
    )
    labels = make_df(
        spark,
        "doc_id long, quality int",
        [(doc_id, doc_id % 2) for doc_id in range(30)],
    )
    fit = partial(
        fit_quality_classifier,
        labels=labels,
        settings=FtrlConfig(l1=0),
        max_features=2100,
    )
    weights = fit(docs)
    assert 1900 < np.count_nonzero(weights) <= 2100
    assert np.array_equal(weights, fit(docs.repartition(5)))


def test_detects_repetition_in_out_of_vocabulary_text(spark):
    def make_text_variants(topic):
        words = [f"t{topic}w{i}" for i in range(60)]
        return (
            " ".join(words),
            " ".join(sorted(words[:3] * 20)),
            "\n".join([" ".join(words[:10])] * 6),
        )

    docs = make_documents(
        spark, [text for topic in range(41) for text in make_text_variants(topic)]
    )
    labels = make_df(
        spark,
        "doc_id long, quality int",
        [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(120)],
    )
    held_out_df = score_quality(
        docs.filter("doc_id >= 120"), fit_quality_classifier(docs, labels)
    )
    clean_score, repeated_words_score, repeated_lines_score = (
        score
        for _, score in collect_sorted_tuples(held_out_df.select("doc_id", "score"))
    )
    assert (
        clean_score > 0.9 and repeated_words_score < 0.1 and repeated_lines_score < 0.1
    )


def test_ftrl_recovers_true_weights_and_zeroes_weak_features():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    features = rng.normal(size=(4000, 3)) * [1, 1, 0.01]
    labels = rng.random(4000) < 1 / (1 + np.exp(-features @ true_weights))
    examples = [(np.arange(3), row, int(label)) for row, label in zip(features, labels)]
    weights = train_ftrl(examples, 3, FtrlConfig(alpha=0.3, l1=1.0))
    assert np.allclose(weights, true_weights, atol=0.25) and weights[2] == 0
