"""Language identification by word frequencies, backing off to character n-grams (Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word is
scored by its longest known character n-grams: 4-grams if it has any, otherwise 3-grams, and so on. A text's score for
a language is the mean over its words.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, log, struct
from xxhash import xxh3_64_intdigest

from hirelake.llm.tasks import map_batches, utf8, values_of, with_computed_columns
from hirelake.llm.words import rolling_hashes
from hirelake.operators.joins import lookup_join
from hirelake.sources.scratch import ScratchFolder

UNDETERMINED = "und"
MIN_SHARE = 5e-6
# A cell is one (language, feature) pair and takes at most 16 bytes in the broadcast model.
MAX_MODEL_CELLS = 12_500_000

# Feature types in backoff order: whole words, then n-grams of decreasing length.
_WORD = 0
_BACKOFF = (_WORD, 4, 3, 2, 1)
# A feature unseen in a language is assigned this fraction of the minimum relative frequency.
_UNSEEN_DISCOUNT = 0.1
_COUNT_BATCH_BYTES = 8 << 20
_LETTER = regex.compile(r"\p{L}")


class LanguageProfile(NamedTuple):
    """A language's feature ids and each one's log-frequency gain over an unseen feature."""

    features: np.ndarray
    gains: np.ndarray


class LanguageModel(NamedTuple):
    """Languages in descending order of training word count, their profiles, and a 64-bit hash of every feature."""

    languages: list[str]
    profiles: list[LanguageProfile]
    features: pd.Index = pd.Index([], np.uint64)


def fit_language_model(
    labelled_docs: DataFrame,
    scratch: ScratchFolder,
    text: str = "text",
    label: str = "lang",
    min_share: float = MIN_SHARE,
    max_cells: int = MAX_MODEL_CELLS,
) -> LanguageModel:
    """Fit a model on the word and n-gram counts of all rows with a non-null label. Rows without words are ignored.

    Each language keeps the features whose relative frequency within their type is at least `min_share`, so at most
    1 / `min_share` per type regardless of corpus size; rarer words are scored by their n-grams. Because the model is
    broadcast, a ValueError is raised if it has more than `max_cells` features across all languages.
    """
    examples = labelled_docs.where(isnotnull(label)).select(
        col(label).cast("string"), utf8(text)
    )
    schema = "lang string, size int, feature string, count long"
    word_counts = scratch.keep(
        _sum_counts(map_batches(examples, schema, _count_words, _COUNT_BATCH_BYTES))
    )
    ngram_counts = scratch.keep(
        _sum_counts(map_batches(word_counts, schema, _count_ngrams))
    )
    totals = scratch.keep(
        word_counts.union(ngram_counts)
        .groupBy("lang", "size")
        .agg(F.sum("count").alias("total"))
    )
    share = col("count") / col("total")
    frequent = lookup_join(
        word_counts.union(ngram_counts), totals, ["lang", "size"], "inner"
    ).where(share >= min_share)
    gain = log(share / (min_share * _UNSEEN_DISCOUNT))
    feature_gains = scratch.keep(
        frequent.select("lang", "size", "feature", gain.alias("gain"))
    )

    if (n_cells := feature_gains.count()) > max_cells:
        raise ValueError(
            f"the model would take {n_cells} cells; raise min_share or max_cells"
        )
    word_totals = totals.where(col("size") == _WORD)
    languages = [
        row.lang
        for row in sorted(word_totals.collect(), key=lambda row: (-row.total, row.lang))
    ]
    return _build_model(feature_gains.toArrow(), languages)


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add `lang_pred`, the predicted language, and `score`, its softmax probability.

    Texts without letters, and all texts if the model is empty, get "und" with score 0. Ties go to the language with
    more training words. A text with no known features gets the language with the most training words and score 0.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        docs,
        "lang_pred string, score double",
        lambda texts: _predict(model_bc.value, texts),
        utf8(text),
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float, text: str = "text"
) -> DataFrame:
    """Return the rows, unchanged, whose language is identified with a score of at least `min_score`.

    An empty model can't distinguish languages, so it only filters out texts without letters.
    """
    if not model.languages:
        return docs.where(col(text).cast("string").rlike(_LETTER.pattern))
    predictions = identify_language(
        docs.select(utf8(text).alias("text"), struct("*").alias("row")), model
    )
    return predictions.where(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("row.*")


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "size", "feature").agg(F.sum("count").alias("count"))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        texts_by_lang: dict[str, list[str]] = {}
        for lang, text in zip(*values_of(batch)):
            texts_by_lang.setdefault(lang, []).append(text.decode(errors="replace"))
        for lang, texts in texts_by_lang.items():
            words, counts = _words(texts)[0].value_counts().flatten()
            yield pa.repeat(lang, len(words)), np.full(len(words), _WORD), words, counts


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Derive character n-gram counts from word counts."""
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        for size in _BACKOFF[1:]:
            code_points, starts, word_ids = _extract_ngrams(batch["feature"], size)
            ngrams = _rows_to_arrow_values(
                sliding_window_view(code_points, size)[starts]
            )
            counts = pa.table(
                {
                    "lang": langs.indices.take(word_ids),
                    "gram": ngrams,
                    "n": batch["count"].take(word_ids),
                }
            )
            sums = counts.group_by(["lang", "gram"], use_threads=False).aggregate(
                [("n", "sum")]
            )
            decoded_ngrams = [
                ngram.decode("utf-32-le") for ngram in sums["gram"].to_pylist()
            ]
            lang_names = langs.dictionary.take(sums["lang"].to_numpy())
            yield lang_names, np.full(len(decoded_ngrams), size), decoded_ngrams, sums[
                "n_sum"
            ].to_numpy()


def _build_model(cells: pa.Table, languages: list[str]) -> LanguageModel:
    """Build a model from (lang, size, feature, gain) cells. Storage is sparse, so size is additive across languages."""
    sizes = cells["size"].to_numpy()
    hashes = np.zeros(len(cells), np.uint64)
    for size in _BACKOFF:
        features = cells["feature"].filter(sizes == size)
        hashes[sizes == size] = (
            _hash_words(features)
            if size == _WORD
            else rolling_hashes(_joined_code_points(features), size)[::size]
        )
    feature_ids, unique_hashes = pd.factorize(hashes)
    lang_ids = pc.index_in(cells["lang"], pa.array(languages, pa.string())).to_numpy()
    rows_by_lang = np.split(
        np.argsort(lang_ids), np.cumsum(np.bincount(lang_ids, minlength=len(languages)))
    )[:-1]
    feature_ids, gains = feature_ids.astype(np.int32), cells["gain"].to_numpy().astype(
        np.float32
    )
    return LanguageModel(
        languages,
        [LanguageProfile(feature_ids[rows], gains[rows]) for rows in rows_by_lang],
        pd.Index(unique_hashes),
    )


def _predict(
    model: LanguageModel, encoded_texts: Sequence[bytes]
) -> Iterator[tuple[str, float]]:
    texts = [text.decode(errors="replace") for text in encoded_texts]
    for text, scores in zip(texts, _score_languages(model, texts).T):
        if not model.languages or not _LETTER.search(text):
            yield UNDETERMINED, 0.0
        else:
            yield model.languages[scores.argmax()], (
                1 / np.exp(scores - scores.max()).sum() if scores.any() else 0.0
            )


def _score_languages(model: LanguageModel, texts: Sequence[str]) -> np.ndarray:
    """Return a (languages, texts) score matrix. Scoring one language at a time avoids a (languages, words) matrix."""
    words, text_ids = _words(texts)
    words = words.dictionary_encode()
    word_ids = words.indices.to_numpy()
    n_distinct = len(words.dictionary)
    feature_ids, feature_word_ids = _lookup_features(model, words.dictionary)
    n_features = np.bincount(feature_word_ids, minlength=n_distinct).clip(min=1)
    sums = np.zeros((len(model.languages), len(texts)))
    gains = np.zeros(len(model.features), np.float32)
    for lang_id, profile in enumerate(model.profiles):
        gains[profile.features] = profile.gains
        word_gains = (
            np.bincount(feature_word_ids, gains[feature_ids], n_distinct) / n_features
        )
        sums[lang_id] = np.bincount(text_ids, word_gains[word_ids], len(texts))
        gains[profile.features] = 0
    return sums / np.bincount(text_ids, minlength=len(texts)).clip(min=1)


def _lookup_features(model: LanguageModel, words: pa.Array) -> np.ndarray:
    """Return a row of feature ids and a row of word indices, using each word's first backoff level with a match."""
    unmatched, matches = np.arange(len(words)), []
    for size in _BACKOFF:
        if size == _WORD:
            hashes, word_ids = _hash_words(words), unmatched
        else:
            code_points, starts, word_ids = _extract_ngrams(words.take(unmatched), size)
            hashes = rolling_hashes(code_points, size)[starts]
        feature_ids = model.features.get_indexer(hashes)
        matches.append(
            [feature_ids[feature_ids >= 0], unmatched[word_ids[feature_ids >= 0]]]
        )
        unmatched = np.delete(unmatched, word_ids[feature_ids >= 0])
    return np.concatenate(matches, axis=1)


def _words(texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
    """Tokenise texts into lowercase runs of letters and marks. Return the words and each word's text index."""
    normalized = [
        _build_normalization_table()
        .take(_code_points(text))
        .tobytes()
        .decode("utf-32-le")
        for text in texts
    ]
    tokens = pc.ascii_split_whitespace(pa.array(normalized, pa.string()))
    is_word = pc.not_equal(tokens.flatten(), "")
    return (
        tokens.flatten().filter(is_word),
        pc.list_parent_indices(tokens).filter(is_word).to_numpy(),
    )


def _hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, words.cast(pa.binary()).to_numpy(zero_copy_only=False)),
        np.uint64,
    )


def _extract_ngrams(
    words: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the words' concatenated code points, and each n-gram's start offset and word index.

    Except for unigrams, words are padded with a space on each side to mark their boundaries.
    """
    padded = pc.binary_join_element_wise(" ", words, " ", "") if size > 1 else words
    word_ids = np.repeat(
        np.arange(len(words) + 1), np.append(pc.utf8_length(padded).to_numpy(), size)
    )
    starts = np.flatnonzero(word_ids[:-size] == word_ids[size - 1 : -1])
    return np.pad(_joined_code_points(padded), (0, size)), starts, word_ids[starts]


def _rows_to_arrow_values(matrix: np.ndarray) -> pa.Array:
    """Convert each row of a code point matrix to a fixed-size binary value that Arrow can group by."""
    return pa.Array.from_buffers(
        pa.binary(4 * matrix.shape[1]),
        len(matrix),
        [None, pa.py_buffer(matrix.tobytes())],
    )


def _joined_code_points(texts: pa.Array) -> np.ndarray:
    return _code_points("".join(texts.to_numpy(zero_copy_only=False)))


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def _build_normalization_table() -> np.ndarray:
    """Build a code point lookup table that maps letters and marks to lowercase and everything else to a space."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", errors="replace")
    )
    table = np.full(sys.maxunicode + 1, ord(" "), "<u4")
    for match in regex.finditer(r"[\p{L}\p{M}]+", all_chars):
        table[match.start() : match.end()] = _code_points(
            pc.utf8_lower(match[0]).as_py()
        )
    return table
