"""Quality scoring by logistic regression on hashed word n-grams, trained with FTRL-Proximal (McMahan, 2013).

Unigrams and bigrams are hashed by their text. Trigrams are hashed by their repetition pattern (how each word repeats
an earlier one), so that what is learned from one doubled word or duplicated line generalises to all others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, size, xxhash64

from hirelake.llm.tasks import utf8, with_computed_columns
from hirelake.llm.training import bounded_sample, sigmoid
from hirelake.llm.words import TokenizedBatch, build_byte_class_table, rolling_hashes
from hirelake.sources.scratch import ScratchFolder

MAX_EXAMPLES = 10_000
# Limit on non-zero features across all examples, at 8 bytes each.
MAX_FEATURES = 20_000_000

_HASH_BITS = 20
_NEW, _DOUBLED, _IN_COPIED_RUN, _RECURRING = range(4)
# Runs of punctuation are separate tokens and case is preserved, since both are strong quality signals.
_WORD_CLASSES = build_byte_class_table(rb"[0-9A-Za-z\x80-\xff]", rb"[!-~]")
# The last weight is the intercept, whose feature value is 1 for every text.
_INTERCEPT = 1 << _HASH_BITS


class FtrlConfig(NamedTuple):
    """FTRL hyperparameters. The per-coordinate learning rate is alpha / (beta + sqrt(sum of squared gradients)).

    `l1` keeps weak features' weights at zero. Training stops once an epoch improves mean loss by less than `tolerance`.
    """

    alpha: float = 2.0
    beta: float = 0.3
    l1: float = 0.1
    l2: float = 0.01
    tolerance: float = 5e-3


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    settings: FtrlConfig = FtrlConfig(),
    max_features: int = MAX_FEATURES,
) -> np.ndarray:
    """Fit classifier weights on at most `max_examples` labelled texts, sampled by a hash of their key.

    Texts are never truncated, so with long texts the sample shrinks to stay within `max_features`.

    Labels other than 0 and 1, and null keys, are ignored. Duplicate keys are deduplicated to their minimum label and
    minimum text. With no examples, all weights are zero and every score is 0.5.
    """
    valid_labels = labels.filter(isnotnull(key) & col(label).isin(0, 1))
    deduped_labels = valid_labels.groupBy(col(key).alias("key")).agg(
        F.min(label).alias("label")
    )
    sampled_labels = broadcast(bounded_sample(deduped_labels, max_examples, "key"))
    texts = docs.select(col(key).alias("key"), utf8(text).alias("text")).join(
        sampled_labels, "key"
    )
    texts = texts.groupBy(xxhash64("key").alias("order"), "label").agg(
        F.min("text").alias("text")
    )
    vectors = with_computed_columns(
        texts, "slots array<int>, values array<float>", _vectorize, col("text")
    )
    table = _collect_bounded_vectors(vectors.drop("text"), max_features)
    examples = [
        (
            table["slots"][row].values.to_numpy(),
            table["values"][row].values.to_numpy(),
            table["label"][row].as_py(),
        )
        for row in np.argsort(table["order"].to_numpy()).tolist()
    ]
    return train_ftrl(examples, _INTERCEPT + 1, settings)


def score_quality(
    docs: DataFrame, weights: np.ndarray, text: str = "text"
) -> DataFrame:
    """Add `score`, the predicted probability of label 1. A text without words is scored by the intercept alone."""
    weights_bc = docs.sparkSession.sparkContext.broadcast(weights)

    def score_batch(texts: list[bytes]) -> Iterator[tuple[float]]:
        text_ids, slots, values = _extract_features(texts)
        dot_products = np.bincount(
            text_ids, weights_bc.value[slots] * values, len(texts)
        )
        return zip(sigmoid(dot_products + weights_bc.value[_INTERCEPT]).tolist())

    return with_computed_columns(docs, "score double", score_batch, utf8(text))


def train_ftrl(
    examples: Sequence[tuple[np.ndarray, np.ndarray, int]],
    n_weights: int,
    settings: FtrlConfig,
) -> np.ndarray:
    """Train logistic regression on (slots, values, label) examples, with one sparse FTRL update per example."""
    z_accumulators = np.zeros(n_weights)
    grad_norms = np.zeros(n_weights)

    def solve_weights(z: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -settings.l1, settings.l1) - z
        return soft_thresholded / (
            (settings.beta + grad_norm) / settings.alpha + settings.l2
        )

    previous_loss = math.inf
    while examples:
        loss = 0.0
        for slots, values, label in examples:
            z, grad_norm = z_accumulators.take(slots), grad_norms.take(slots)
            weights = solve_weights(z, grad_norm)
            logit = weights @ values
            loss += (np.logaddexp(0, logit) - label * logit) / len(examples)
            gradient = (sigmoid(logit) - label) * values
            grad_norms[slots] = new_grad_norm = np.sqrt(grad_norm**2 + gradient**2)
            z_accumulators[slots] = (
                z + gradient - (new_grad_norm - grad_norm) / settings.alpha * weights
            )
        if previous_loss - loss < settings.tolerance:
            break
        previous_loss = loss
    return solve_weights(z_accumulators, grad_norms).astype(np.float32)


def _collect_bounded_vectors(vectors: DataFrame, max_features: int) -> pa.Table:
    """Collect the first vectors by `order`, up to a total of `max_features` slots.

    The input row count must already be bounded, since every vector's size is collected to the driver.
    """
    with ScratchFolder(vectors.sparkSession) as scratch:
        staged = scratch.keep(vectors.withColumn("size", size("slots")))
        sort_keys, sizes = (
            column.to_numpy()
            for column in staged.select("order", "size").toArrow().sort_by("order")
        )
        overflow_keys = sort_keys[np.cumsum(sizes) > max_features]
        return (
            staged.filter(col("order") < int(overflow_keys[0]))
            if overflow_keys.size
            else staged
        ).toArrow()


def _extract_features(
    texts: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text index, slot, value) arrays for the non-zero features, sorted by text.

    A slot is a hash bucket, and its value is the square root of its relative frequency among the text's n-grams.
    """
    words = TokenizedBatch(texts, _WORD_CLASSES)
    packed_keys = []
    for symbols, ngram_size in (
        (words.hashes, 1),
        (words.hashes, 2),
        (_repetition_patterns(words), 3),
    ):
        starts = words.runs(ngram_size)
        slots = (
            rolling_hashes(symbols, ngram_size)[starts] >> np.uint64(64 - _HASH_BITS)
        ).view(np.int64)
        packed_keys.append(words.owner[starts] << _HASH_BITS | slots)
    packed_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    text_ids = packed_keys >> _HASH_BITS
    return (
        text_ids,
        packed_keys & (_INTERCEPT - 1),
        np.sqrt(counts / np.bincount(text_ids, counts)[text_ids]),
    )


def _repetition_patterns(words: TokenizedBatch) -> np.ndarray:
    lags = words.distances_back()
    patterns = np.select(
        [lags == 0, lags == 1, lags == np.roll(lags, 1)],
        [_NEW, _DOUBLED, _IN_COPIED_RUN],
        _RECURRING,
    )
    return patterns.astype(np.uint64)


def _vectorize(texts: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    text_ids, slots, values = _extract_features(texts)
    for start, end in pairwise(np.searchsorted(text_ids, np.arange(len(texts) + 1))):
        yield np.r_[slots[start:end], _INTERCEPT].astype(np.int32), np.r_[
            values[start:end], 1
        ].astype(np.float32)
