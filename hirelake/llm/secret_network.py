"""A small character-level CNN that scores a candidate value given its left and right context.

Characters are embedded and convolved. Each filter is max- and mean-pooled over each of the three regions, then fed to a
hidden layer and an output logit. Examples are concatenated rather than padded, so they can have any length.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hirelake.llm.training import Weights, minimize_with_adam, sigmoid

type Example = tuple[str, str, str]

_ALPHABET = 128
_EMBEDDING = 10
_WIDTH = 5
_FILTERS = 24
_HIDDEN = 24
_NUM_REGIONS = 3
_PADDING = "\0" * (_WIDTH - 1)


class Batch(NamedTuple):
    """Concatenated character codes, and the number of convolution windows in each region of each example."""

    codes: np.ndarray
    sizes: np.ndarray


def encode(examples: Sequence[Example]) -> Batch:
    """Encode a batch. Non-ASCII characters share one code, and padding stops windows from spanning two examples."""
    concatenated = (
        "".join(
            f"{_PADDING}{before}\1{value}\2{after}" for before, value, after in examples
        )
        + _PADDING
    )
    sizes = [len(region) + 2 for example in examples for region in example]
    return Batch(
        np.frombuffer(concatenated.encode("ascii", errors="replace"), np.uint8),
        np.array(sizes),
    )


def init_weights(seed: int = 0) -> Weights:
    rng = np.random.default_rng(seed)
    shapes = {
        "filters": (_WIDTH * _EMBEDDING, _FILTERS),
        "hidden": (2 * _NUM_REGIONS * _FILTERS, _HIDDEN),
        "out": (_HIDDEN, 1),
    }
    weights = {"embedding": rng.normal(0, 0.3, (_ALPHABET, _EMBEDDING))}
    for name, shape in shapes.items():
        weights |= {
            name: rng.normal(0, shape[0] ** -0.5, shape),
            f"{name}_bias": np.zeros(shape[1]),
        }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def train(examples: Sequence[Example], labels: Sequence[bool]) -> Weights:
    batches = [
        (encode(inputs), np.array(targets))
        for inputs, targets in zip(batched(examples, 32), batched(labels, 32))
    ]
    return minimize_with_adam(
        init_weights(), batches, loss_and_gradients, rate=0.01, tolerance=3e-3
    )


def predict_logits(weights: Weights, examples: Sequence[Example]) -> np.ndarray:
    return np.concatenate(
        [
            [],
            *(
                _forward(weights, encode(inputs))[-1]
                for inputs in batched(examples, 256)
            ),
        ]
    )


def loss_and_gradients(
    weights: Weights, labelled_batch: tuple[Batch, np.ndarray]
) -> tuple[float, Weights]:
    """Compute the mean log loss of a batch and its gradients by backpropagation."""
    (codes, sizes), labels = labelled_batch
    windows, activations, max_pooled, pooled, hidden, logits = _forward(
        weights, Batch(codes, sizes)
    )

    grad_logits = ((sigmoid(logits) - labels) / len(labels))[:, None]
    grad_hidden = grad_logits @ weights["out"].T * (hidden > 0)
    grad_max, grad_mean = np.split(
        (grad_hidden @ weights["hidden"].T).reshape(len(sizes), -1).T, 2
    )
    is_max = activations == np.repeat(max_pooled, sizes, axis=1)
    tie_counts = np.add.reduceat(
        is_max, np.cumsum(sizes) - sizes, axis=1, dtype=activations.dtype
    )
    grad_activations = is_max * np.repeat(grad_max / tie_counts, sizes, axis=1)
    grad_activations += np.repeat(
        grad_mean / sizes.astype(activations.dtype), sizes, axis=1
    )
    grad_conv = (grad_activations * (activations > 0)).T

    grad_embeddings = np.zeros((_EMBEDDING, len(codes)))
    for offset, grad_slice in enumerate(
        np.split(weights["filters"] @ grad_conv.T, _WIDTH)
    ):
        grad_embeddings[:, offset : offset + len(windows)] += grad_slice
    gradients = {
        "embedding": np.array(
            [np.bincount(codes, row, _ALPHABET) for row in grad_embeddings]
        ).T
    }
    layers = (
        ("filters", windows, grad_conv),
        ("hidden", pooled, grad_hidden),
        ("out", hidden, grad_logits),
    )
    for name, inputs, grad_outputs in layers:
        gradients |= {
            name: inputs.T @ grad_outputs,
            f"{name}_bias": grad_outputs.sum(axis=0),
        }
    return float(np.mean(np.logaddexp(0, logits) - labels * logits)), gradients


def _forward(weights: Weights, batch: Batch) -> tuple[np.ndarray, ...]:
    """Return each layer's output, with the logits last. `activations` and `max_pooled` have one row per filter."""
    embeddings = weights["embedding"].take(batch.codes, axis=0)
    windows = sliding_window_view(embeddings.ravel(), _WIDTH * _EMBEDDING)[
        ::_EMBEDDING
    ].copy()
    activations = np.maximum(
        weights["filters"].T @ windows.T + weights["filters_bias"][:, None], 0
    )
    starts = np.cumsum(batch.sizes) - batch.sizes
    max_pooled = np.maximum.reduceat(activations, starts, axis=1)
    mean_pooled = np.add.reduceat(activations, starts, axis=1) / batch.sizes.astype(
        activations.dtype
    )
    pooled = np.concatenate([max_pooled, mean_pooled]).T.reshape(
        -1, 2 * _NUM_REGIONS * _FILTERS
    )
    hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)
    return (
        windows,
        activations,
        max_pooled,
        pooled,
        hidden,
        (hidden @ weights["out"] + weights["out_bias"])[:, 0],
    )
