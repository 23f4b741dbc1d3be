"""Shared training utilities: fold assignment, bounded sampling, gradient descent and exact binomial tests."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, lit, pmod, xxhash64

type Weights = dict[str, np.ndarray]

_RANKS = 1 << 52


def assign_fold(key_col: str, n_folds: int) -> Column:
    """Return the zero-based fold: the CRC-32 of the key as a string, modulo `n_folds`. Null for a null key."""
    return crc32(col(key_col).cast("string").cast("binary")) % n_folds


def bounded_sample(df: DataFrame, limit: int, *keys: str) -> DataFrame:
    """Sample at most `limit` rows, selected and ordered by a hash of `keys` so partitioning has no effect."""
    rank = pmod(xxhash64(*keys), lit(_RANKS))
    # Pre-filter by hash; otherwise every task would send a full `limit` rows.
    fraction = min(1.0, (1.2 * limit + 100) / max(df.count(), 1))
    return df.filter(rank < int(fraction * _RANKS)).orderBy(rank).limit(limit)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimize_with_adam[Batch](
    weights: Weights,
    batches: Sequence[Batch],
    loss_and_gradients: Callable[[Weights, Batch], tuple[float, Weights]],
    rate: float,
    tolerance: float,
) -> Weights:
    """Minimize a non-negative loss with Adam, until an epoch improves the mean loss by less than `tolerance`."""
    weights = {name: values.copy() for name, values in weights.items()}
    first_moment = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moment = {name: np.zeros_like(values) for name, values in weights.items()}
    step, previous_loss = 0, math.inf
    while batches:
        epoch_loss = 0.0
        for batch in batches:
            loss, gradients = loss_and_gradients(weights, batch)
            epoch_loss = epoch_loss + loss / len(batches)
            step = step + 1
            bias_correction = math.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            step_size = rate * bias_correction / math.sqrt(1 + step / len(batches))
            for name, gradient in gradients.items():
                first_moment[name] += 0.1 * (gradient - first_moment[name])
                second_moment[name] += 0.001 * (gradient**2 - second_moment[name])
                weights[name] -= (
                    step_size
                    * first_moment[name]
                    / (np.sqrt(second_moment[name]) + 1e-8)
                )
        if not previous_loss - epoch_loss >= tolerance:
            break
        previous_loss = epoch_loss
    return weights


def allowed_failures(trials: int, rate: float, significance: float) -> int:
    """Return the maximum failures in `trials` that show a failure rate below `rate`, or -1 if even zero does not.

    This is the exact one-sided binomial test: the largest k with P(Binomial(trials, rate) <= k) <= significance.
    """
    if not (0 < rate < 1 and 0 < significance < 0.5):
        raise ValueError(
            "the rate must lie between 0 and 1, and the significance between 0 and 0.5"
        )
    expected = trials * rate
    # Probabilities more than 40 standard deviations below the mean underflow to zero.
    failures = np.arange(
        max(0, int(expected - 40 * math.sqrt(expected))), int(expected) + 1
    )
    log_comb = [
        math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
        for k in failures.tolist()
    ]
    pmf = np.exp(
        log_comb + failures * math.log(rate) + (trials - failures) * math.log1p(-rate)
    )
    return int(
        failures[0] + np.searchsorted(np.cumsum(pmf), significance, side="right") - 1
    )
