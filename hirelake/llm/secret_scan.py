"""Detect and redact secrets using regex rules and a character-level CNN that scores each candidate in context."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    floor,
    inline,
    isnotnull,
    struct,
    when,
    xxhash64,
)

from hirelake.llm import secret_network
from hirelake.llm.secret_labels import (
    label_corpus_findings,
    generate_synthetic_findings,
)
from hirelake.llm.secret_rules import search
from hirelake.llm.tasks import utf8, with_computed_columns
from hirelake.llm.training import (
    Weights,
    allowed_failures,
    bounded_sample,
    assign_fold,
    sigmoid,
)
from hirelake.operators.combine import union_all
from hirelake.sources.scratch import ScratchFolder

MAX_EXAMPLES = 8000
MIN_RECALL = 0.98
SIGNIFICANCE = 0.05
LEARNED_KIND = "learned"
PLACEHOLDER = "[SECRET]"

_EXAMPLE_COLUMNS = ("before", "value", "after")
_LOGIT_STEP, _LOGIT_LIMIT = 0.05, 50


class SecretModel(NamedTuple):
    """Network weights, Platt scaling coefficients, and the minimum logit at which a candidate counts as a secret."""

    weights: Weights
    slope: float
    intercept: float
    threshold: float


def fit_secret_model(
    sources: Sequence[DataFrame],
    scratch: ScratchFolder,
    max_examples: int = MAX_EXAMPLES,
    min_recall: float = MIN_RECALL,
    significance: float = SIGNIFICANCE,
) -> SecretModel:
    """Fit a model on (before, value, after, is_secret) rows, deduplicating each source and dropping unlabelled rows.

    A third of the values are held out for calibration. The network trains on at most `max_examples` remaining rows per
    source, so large sources don't dominate small ones. The threshold starts at a probability of 0.5 and is lowered until
    an exact binomial test certifies `min_recall`. Raises ValueError if the holdout has too few secrets for that test.
    """
    columns = [
        *(utf8(name).cast("string").alias(name) for name in _EXAMPLE_COLUMNS),
        "is_secret",
    ]
    sources = [
        scratch.keep(source.filter(isnotnull("is_secret")).select(*columns).distinct())
        for source in sources
    ]
    is_holdout = assign_fold("value", 3) == 0
    samples = [
        bounded_sample(source.filter(~is_holdout), max_examples, *_EXAMPLE_COLUMNS)
        for source in sources
    ]
    rows = sorted(
        union_all(samples)
        .select(xxhash64(*_EXAMPLE_COLUMNS), *_EXAMPLE_COLUMNS, "is_secret")
        .collect()
    )
    weights = secret_network.train(
        [row[1:4] for row in rows], [row.is_secret for row in rows]
    )

    bin_edges, positives, negatives = _logit_histogram(
        union_all(sources).filter(is_holdout), weights
    )
    max_false_negatives = allowed_failures(
        int(positives.sum()), 1 - min_recall, significance
    )
    if max_false_negatives < 0:
        raise ValueError(
            f"{positives.sum():.0f} held-out secrets are too few to prove a recall of {min_recall}"
        )
    slope, intercept = _fit_platt_scaling(
        bin_edges + _LOGIT_STEP / 2, positives, negatives
    )
    max_threshold = bin_edges[
        np.searchsorted(np.cumsum(positives), max_false_negatives, side="right")
    ]
    threshold = min(
        max_threshold if max_threshold > -_LOGIT_LIMIT else -np.inf,
        -intercept / slope if slope > 0 else np.inf,
    )
    return SecretModel(weights, slope, intercept, float(threshold))


def bootstrap_secret_model(
    docs: DataFrame, scratch: ScratchFolder, text_col: str = "text"
) -> SecretModel:
    """Fit a model without manual labels (see `secret_labels`). Works even if the corpus contains no secrets."""
    return fit_secret_model(
        [
            label_corpus_findings(docs, text_col),
            generate_synthetic_findings(docs.sparkSession),
        ],
        scratch,
    )


def scan_secrets(
    docs: DataFrame, model: SecretModel, text_col: str = "text"
) -> DataFrame:
    """Add `secrets`, a possibly empty array of (kind, start, end, probability) findings sorted by start offset.

    Rule matches are always included; they have a null probability and sort first on ties, in rule order. A candidate
    they don't fully cover is added as "learned" if any of its chunks reaches the model's threshold.
    """
    schema = (
        "secrets array<struct<kind string, start long, end long, probability double>>"
    )
    return with_computed_columns(
        docs, schema, lambda texts: zip(_detect_secrets(model, texts)), utf8(text_col)
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    text_col: str = "text",
    placeholder: str = PLACEHOLDER,
    length: str | None = None,
) -> DataFrame:
    """Replace each group of overlapping findings with `placeholder`, and update the length column named by `length`.

    For assignments, only the value is redacted and the keyword is preserved. Rows without findings are unchanged, even
    if their text is null or invalid UTF-8.
    """

    def redact_batch(texts: list[bytes]) -> Iterator[tuple[str | None]]:
        for content, findings in zip(
            texts, _detect_secrets(model, texts, values_only=True)
        ):
            yield (
                (
                    _replace(content.decode(errors="replace"), findings, placeholder)
                    if findings
                    else None
                ),
            )

    wrapped_df = docs.select(utf8(text_col).alias("content"), struct("*").alias("row"))
    updated_row = col("row").withField(text_col, col("redacted"))
    if length:
        updated_row = updated_row.withField(
            length, F.length("redacted").cast(docs.schema[length].dataType)
        )
    redacted_df = with_computed_columns(
        wrapped_df, "redacted string", redact_batch, col("content")
    )
    return redacted_df.select(
        inline(array(when(isnotnull("redacted"), updated_row).otherwise(col("row"))))
    )


def _replace(text: str, findings: Sequence[tuple], placeholder: str) -> str:
    parts, cursor = [], 0
    for _, start, end, _ in findings:
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _detect_secrets(
    model: SecretModel, texts: Sequence[bytes], values_only: bool = False
) -> Iterator[list[tuple]]:
    search_results = list(search(texts, values_only))
    chunks = [
        chunk
        for _, candidates in search_results
        for candidate in candidates
        for chunk in candidate.stretches
    ]
    logits = iter(secret_network.predict_logits(model.weights, chunks).tolist())
    for rule_matches, candidates in search_results:
        findings = [(*span, None) for span in rule_matches]
        for candidate in candidates:
            logit = max(islice(logits, len(candidate.stretches)))
            if logit >= model.threshold and not candidate.ruled:
                probability = sigmoid(model.slope * logit + model.intercept)
                findings.append(
                    (LEARNED_KIND, candidate.start, candidate.end, probability)
                )
        yield sorted(findings, key=lambda finding: finding[1])


def _logit_histogram(findings: DataFrame, weights: Weights) -> np.ndarray:
    """Return ascending lower edges, positive counts and negative counts for a bounded number of logit bins."""

    def score_batch(*regions: list[str]) -> Iterator[tuple[float]]:
        return zip(
            secret_network.predict_logits(weights, list(zip(*regions)))
            .clip(-_LOGIT_LIMIT, _LOGIT_LIMIT)
            .tolist()
        )

    scored_df = with_computed_columns(
        findings, "logit double", score_batch, *map(col, _EXAMPLE_COLUMNS)
    )
    bins = scored_df.groupBy(floor(col("logit") / _LOGIT_STEP) * _LOGIT_STEP)
    counts = bins.agg(count_if("is_secret"), count_if(~col("is_secret"))).collect()
    return np.array(sorted(counts), float).reshape(-1, 3).T


def _fit_platt_scaling(
    logits: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression on the logits using Newton's method, with target smoothing from Platt (1999)."""
    smoothed_positives = positives * (positives.sum() + 1) / (
        positives.sum() + 2
    ) + negatives / (negatives.sum() + 2)
    design_matrix = np.column_stack([logits, np.ones_like(logits)])
    totals = positives + negatives

    def loss(params: np.ndarray) -> float:
        return totals @ np.logaddexp(0, design_matrix @ params) - smoothed_positives @ (
            design_matrix @ params
        )

    params = np.zeros(2)
    while True:
        probabilities = sigmoid(design_matrix @ params)
        hessian = (
            design_matrix.T
            * (totals * probabilities * (1 - probabilities))
            @ design_matrix
        )
        step = np.linalg.lstsq(
            hessian, design_matrix.T @ (totals * probabilities - smoothed_positives)
        )[0]
        next_params = min(
            (params - step / 2**halvings for halvings in range(10)), key=loss
        )
        if loss(params) - loss(next_params) < 1e-9:
            return float(params[0]), float(params[1])
        params = next_params
