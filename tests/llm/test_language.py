"""Tests for language identification using known words, with n-gram backoff for unknown words."""

import math
import random
import string
import zlib
from collections import Counter
from statistics import mean

import pytest

from hirelake.llm import queries
from hirelake.llm.language import (
    MIN_SHARE,
    LanguageModel,
    fit_language_model,
    identify_language,
    filter_by_language_score,
)
from hirelake.sources.scratch import ScratchFolder
from tests.llm.samples import make_documents, with_conflicting_columns
from tests.support import make_df, collect_sorted_tuples

# Two synthetic languages. "kalo" is a word in "bb", although its n-grams are typical of "aa".
TRAINING_SAMPLES = [
    ("aa", "kalokalo kalox xkalo " * 20),
    ("bb", "kalo " + "zuzu ßü " * 20),
]
TRAINING_SAMPLES += [(None, "qqq"), ("cc", None), ("dd", "1")]


@pytest.fixture(scope="module")
def model(spark):
    with ScratchFolder(spark) as scratch:
        return fit_language_model(
            with_conflicting_columns(
                make_df(spark, "lang string, text string", TRAINING_SAMPLES)
            ),
            scratch,
        )


def test_identifies_language_of_held_out_documents(spark, corpus, corpus_dir):
    docs_by_id = {row["doc_id"]: row for row in corpus["documents"]}
    predictions = queries.languages(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(docs_by_id)
    for row in predictions:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert (row.lang_pred == "und") != any(
            map(str.isalpha, docs_by_id[row.doc_id]["text"] or "")
        )
        assert 0 <= row.score <= 1
    correct = [
        row.lang_pred == lang
        for row in predictions
        if row.held_out and (lang := docs_by_id[row.doc_id]["lang"])
    ]
    assert sum(correct) > 0.95 * len(correct)


def test_prefers_known_words_then_backs_off_to_shorter_ngrams(spark, model):
    assert model.languages == ["aa", "bb"]
    expected = dict.fromkeys(["KALO", "qzuzuq", "qzuzq", "qzuq", "qÜq"], "bb") | {
        "kalokalokalo": "aa",
        "qxq": "aa",
    }
    predictions = identify_language(make_documents(spark, list(expected)), model)
    assert (
        dict(
            collect_sorted_tuples(
                predictions.filter("score > 0.5").select("text", "lang_pred")
            )
        )
        == expected
    )


def test_scores_match_reference_implementation(spark, model):
    def extract_features(word, n):
        padded = f" {word} " if n > 1 else word
        return [padded[i : i + n] for i in range(len(padded) - n + 1)] if n else [word]

    def log_frequency(word, lang):
        for n in (0, 4, 3, 2, 1):
            counts = {name: Counter() for name in model.languages}
            for name, text in TRAINING_SAMPLES[:2]:
                counts[name].update(
                    feature
                    for token in text.split()
                    for feature in extract_features(token, n)
                )
            if known := [
                feature
                for feature in extract_features(word, n)
                if feature in counts["aa"] + counts["bb"]
            ]:
                frequencies = (
                    counts[lang][feature] / counts[lang].total() for feature in known
                )
                return mean(
                    math.log(frequency or MIN_SHARE / 10) for frequency in frequencies
                )
        return 0

    texts = [
        "kalox zuzu",
        "kalox kalo q",
        "alok uzu qxq ß",
        "kalozuzu",
        "xz",
        "ßü kalokalo kalokalo zuzu",
    ]
    for _, text, lang, score in identify_language(
        make_documents(spark, texts), model
    ).collect():
        likelihoods = {
            name: math.exp(mean(log_frequency(word, name) for word in text.split()))
            for name in model.languages
        }
        assert (lang, score) == (
            max(likelihoods, key=likelihoods.get),
            pytest.approx(likelihoods[lang] / sum(likelihoods.values()), abs=1e-5),
        )


def test_model_size_scales_linearly_with_language_count(spark, scratch):
    # Each of the 200 languages consists of 400 random words.
    rng = random.Random(0)
    vocabularies = [
        ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(400)]
        for _ in range(200)
    ]
    schema = "lang int, text string"
    large_model = fit_language_model(
        make_df(spark, schema, list(enumerate(map(" ".join, vocabularies)))), scratch
    )
    assert (
        large_model.features.nbytes
        + sum(array.nbytes for profile in large_model.profiles for array in profile)
        < 20e6
    )
    unseen_rows = [
        (lang, " ".join(f"{word}s" for word in words[:8]))
        for lang, words in enumerate(vocabularies)
    ]
    assert (
        identify_language(make_df(spark, schema, unseen_rows), large_model)
        .filter("lang = lang_pred")
        .count()
        == 200
    )


def test_texts_without_letters_or_in_unknown_script_score_zero(spark, model):
    docs = with_conflicting_columns(
        make_documents(
            spark, [None, "", "4 + 4", "́", "東京", "zuzu", "zuzu"], keys=[None] * 7
        )
    )
    zero_score_df = identify_language(docs, model).filter("score = 0")
    assert collect_sorted_tuples(zero_score_df.groupBy("lang_pred").count()) == [
        ("aa", 1),
        ("und", 4),
    ]
    filtered_df = filter_by_language_score(docs, model, 0.4)
    assert filtered_df.columns == docs.columns
    assert (
        collect_sorted_tuples(filtered_df.select("text", "score"))
        == [("zuzu", "theirs")] * 2
    )
    assert filter_by_language_score(docs, LanguageModel([], []), 0.4).count() == 3


def test_rejects_model_too_large_to_broadcast(spark, scratch):
    with pytest.raises(ValueError, match="cells"):
        fit_language_model(
            make_df(spark, "lang string, text string", TRAINING_SAMPLES),
            scratch,
            max_cells=10,
        )
