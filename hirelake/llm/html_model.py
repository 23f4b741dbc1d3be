"""A tree-structured CRF over HTML pages. A node is in state 1 if it is or contains main content, else in state 0.

Each node has a log potential for the four combinations of its parent's state and its own, which is the sum of the
weights of its features. On a tree, one upward and one downward pass of sum-product messages give exact marginals.
Pages are batched into one forest and processed level by level.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np

from hirelake.llm.html_tree import BLOCK_TAGS, CUES, ROOT, TEXT, Node
from hirelake.llm.training import Weights, minimize_with_adam

_TAG_IDS = {tag: tag_id for tag_id, tag in enumerate((ROOT, TEXT, *BLOCK_TAGS))}
_VALUES_PER_FEATURE = 512
_BOILERPLATE_CUES = sum(CUES.values()) - CUES["content"] - CUES["header"]
_WEIGHT_DECAY = 1e-5
# An element without text is never content, and a redundant wrapper inherits its parent's state. Fixing their
# potentials keeps them from affecting the score, even if a page has thousands of them.
_LOG_ZERO = -1e9
_EMPTY_POTENTIAL = [[0, _LOG_ZERO], [0, _LOG_ZERO]]
_WRAPPER_POTENTIAL = [[0, _LOG_ZERO], [_LOG_ZERO, 0]]


class Forest(NamedTuple):
    """A batch of page trees: parent indices, node indices by depth, and a row of weight indices per feature."""

    parents: np.ndarray
    levels: list[np.ndarray]
    features: np.ndarray | None = None
    is_empty: np.ndarray | None = None
    is_wrapper: np.ndarray | None = None


def build_forest(pages: Sequence[Sequence[Node]]) -> Forest:
    sizes = np.array([len(nodes) for nodes in pages])
    parents, depths, tags, cues, texts, link_densities = zip(
        *chain.from_iterable(pages)
    )
    roots = np.repeat(np.cumsum(sizes) - sizes, sizes)
    levels = np.split(
        np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
    )
    forest = Forest(roots + parents, levels)
    tags, cues, lengths = (
        np.array([_TAG_IDS[tag] for tag in tags]),
        np.array(cues),
        np.array(list(map(len, texts))),
    )
    n_chars = _subtree_sums(forest, lengths)
    matches_parent = (
        (n_chars == n_chars[forest.parents])
        & (tags == tags[forest.parents])
        & (tags != _TAG_IDS[ROOT])
    )
    features = _extract_features(
        forest, roots, tags, cues, lengths, np.array(link_densities)
    )
    return forest._replace(
        features=features,
        is_empty=n_chars == 0,
        is_wrapper=matches_parent & (cues == 0),
    )


def train(batches: Sequence[tuple[Forest, np.ndarray]]) -> np.ndarray:
    """Fit the weights that maximise the likelihood of the labelled node states."""
    initial_weights = {
        "potentials": np.zeros(
            (len(batches[0][0].features) * _VALUES_PER_FEATURE, 2, 2)
        )
    }
    return minimize_with_adam(
        initial_weights, batches, loss_and_gradients, rate=0.05, tolerance=2e-4
    )["potentials"]


def content_marginals(weights: np.ndarray, forest: Forest) -> np.ndarray:
    """Return each node's marginal probability of state 1."""
    return sum_product(_compute_potentials(weights, forest), forest)[0][:, :, 1].sum(
        axis=1
    )


def sum_product(potentials: np.ndarray, forest: Forest) -> tuple[np.ndarray, float]:
    """Return the (parent state, node state) marginals per node and the log partition function.

    A root's parent state is fixed to 1.
    """
    incoming, upward = np.zeros((2, len(potentials), 2))
    for depth, nodes in reversed(list(enumerate(forest.levels))):
        scores = potentials[nodes] + incoming[nodes, None, :]
        upward[nodes] = np.logaddexp(scores[:, :, 0], scores[:, :, 1])
        if depth:
            np.add.at(incoming, forest.parents[nodes], upward[nodes])
    marginals = np.exp(potentials + incoming[:, None, :] - upward[:, :, None])
    marginals[forest.levels[0], 0] = 0
    for nodes in forest.levels[1:]:
        downward = marginals[forest.parents[nodes]]
        marginals[nodes] *= (downward[:, 0] + downward[:, 1])[:, :, None]
    return marginals, upward[forest.levels[0], 1].sum()


def loss_and_gradients(
    weights: Weights, batch: tuple[Forest, np.ndarray]
) -> tuple[float, Weights]:
    """Return the L2-regularised negative log likelihood per node and its gradient.

    The gradient of the likelihood term is the expected minus the observed count of each feature.
    """
    (forest, states), table = batch, weights["potentials"]
    potentials = _compute_potentials(table, forest)
    residuals, log_partition = sum_product(potentials, forest)
    parent_states = states[forest.parents]
    parent_states[forest.levels[0]] = 1
    observed = np.arange(len(states)), parent_states, states
    residuals[observed] -= 1
    residuals[forest.is_empty | forest.is_wrapper] = 0
    pair_residuals = np.tile(residuals.reshape(-1, 4).T, len(forest.features))
    count_diffs = np.array(
        [
            np.bincount(forest.features.ravel(), row, len(table))
            for row in pair_residuals
        ]
    )
    gradient = count_diffs.T.reshape(table.shape) / len(states) + _WEIGHT_DECAY * table
    loss = (log_partition - potentials[observed].sum()) / len(
        states
    ) + _WEIGHT_DECAY / 2 * np.square(table).sum()
    return loss, {"potentials": gradient}


def propagate_to_ancestors(forest: Forest, flags: np.ndarray) -> np.ndarray:
    """Return 1 for flagged nodes and their ancestors, and 0 for all other nodes."""
    return (_subtree_sums(forest, flags) > 0).astype(np.int64)


def _compute_potentials(weights: np.ndarray, forest: Forest) -> np.ndarray:
    potentials = sum(weights.take(row, axis=0) for row in forest.features)
    potentials[forest.is_wrapper] = _WRAPPER_POTENTIAL
    potentials[forest.is_empty] = _EMPTY_POTENTIAL
    return potentials


def _subtree_sums(forest: Forest, values: np.ndarray) -> np.ndarray:
    sums = values.astype(float)
    for nodes in reversed(forest.levels[1:]):
        np.add.at(sums, forest.parents[nodes], sums[nodes])
    return sums


def _propagate_to_descendants(forest: Forest, flags: np.ndarray) -> np.ndarray:
    flags = flags.astype(np.int64)
    for nodes in forest.levels[1:]:
        flags[nodes] |= flags[forest.parents[nodes]]
    return flags


def _title_position_features(
    forest: Forest, roots: np.ndarray, is_heading: np.ndarray, n_chars: np.ndarray
) -> list[np.ndarray]:
    """Compute each node's position relative to its page's title.

    The last heading is taken as the title, since an earlier one tends to be the site name. The features are the node's
    side (0 without a title, 1 before, 2 after), whether it is inside the smallest element that contains both the title
    and other text, and whether it contains the title.
    """
    node_ids = np.arange(len(roots))
    last_heading = np.full(len(roots), -1)
    np.maximum.at(last_heading, roots[is_heading], node_ids[is_heading])
    title = last_heading[roots]
    contains_title = propagate_to_ancestors(forest, node_ids == title)
    near_title = _propagate_to_descendants(
        forest,
        np.isin(
            node_ids,
            forest.parents[(contains_title == 1) & (n_chars == n_chars[title])],
        ),
    )
    return [(title >= 0) * (1 + (node_ids >= title)), near_title, contains_title]


def _extract_features(
    forest: Forest,
    roots: np.ndarray,
    tags: np.ndarray,
    cues: np.ndarray,
    lengths: np.ndarray,
    link_densities: np.ndarray,
) -> np.ndarray:
    """Compute categorical features for each node and encode them as weight indices."""
    parents = forest.parents
    is_text = tags == _TAG_IDS[TEXT]
    n_chars = _subtree_sums(forest, lengths)
    non_link_chars = _subtree_sums(forest, lengths * (1 - link_densities))
    page_share = non_link_chars / np.maximum(non_link_chars[roots], 1)
    has_h1 = propagate_to_ancestors(forest, tags == _TAG_IDS["h1"])

    # A container around the title and most of the text may have a misleading class such as "has-sidebar".
    is_container = (
        (has_h1 & (page_share > 0.5))
        | propagate_to_ancestors(forest, tags == _TAG_IDS["main"])
        | (tags == _TAG_IDS["body"])
    )
    # Some site builders wrap the whole page, including its menu, in one form.
    is_container |= (
        (tags == _TAG_IDS["form"])
        & (page_share > 0.5)
        & propagate_to_ancestors(forest, cues & CUES["menu"] > 0)
    )
    in_boilerplate = _propagate_to_descendants(
        forest, (cues & _BOILERPLATE_CUES > 0) & (is_container == 0)
    )
    in_header = _propagate_to_descendants(
        forest, (cues & CUES["header"] > 0) & (is_container == 0)
    )
    is_content = (cues & CUES["content"] > 0) & (in_boilerplate | in_header == 0)
    zone = np.where(
        in_boilerplate, 4, 2 * in_header + _propagate_to_descendants(forest, is_content)
    )

    # A page's core is the element whose children directly hold the most non-link text outside boilerplate and headers.
    prose_chars = np.bincount(
        parents[parents], lengths * (1 - link_densities) * (zone < 2), len(tags)
    )
    max_prose_chars = np.zeros(len(tags))
    np.maximum.at(max_prose_chars, roots, prose_chars)
    is_core = (prose_chars == max_prose_chars[roots]) & (prose_chars > 0)
    core_relation = 2 * _propagate_to_descendants(
        forest, is_core
    ) + propagate_to_ancestors(forest, is_core)
    has_content = propagate_to_ancestors(forest, is_content)

    size_bin = np.log2(n_chars + 1).astype(np.int64).clip(max=10)
    link_density_bin = np.digitize(
        1 - non_link_chars / np.maximum(n_chars, 1), [0.01, 0.2, 0.5, 0.8, 0.99]
    )
    n_blocks = _subtree_sums(forest, is_text)
    block_count_bin = np.log2(n_blocks + 1).astype(np.int64).clip(max=5)
    link_block_bin = np.digitize(
        _subtree_sums(forest, link_densities > 0.5) / np.maximum(n_blocks, 1),
        [0.01, 0.2, 0.45, 0.99],
    )
    n_preceding = np.cumsum(is_text) - is_text
    boundary_flags = 2 * (n_preceding == n_preceding[roots]) + (
        n_preceding + n_blocks == (n_preceding + n_blocks)[roots]
    )
    title_side, near_title, contains_title = _title_position_features(
        forest, roots, (tags == _TAG_IDS["h1"]) & (in_boilerplate == 0), n_chars
    )
    # On a page with boilerplate cues but no content cues, nodes without cues are likely content.
    page_cues = (
        2 * propagate_to_ancestors(forest, in_boilerplate)[roots] + has_content[roots]
    )
    features = [
        tags,
        zone,
        zone * 64 + tags,
        (zone * 2 + is_text) * 16 + size_bin,
        (zone * 2 + is_text) * 8 + link_density_bin,
        (zone * 2 + is_text) * 8 + np.digitize(page_share, [0.02, 0.1, 0.3, 0.6, 0.9]),
        ((zone * 4 + core_relation) * 2 + has_content[roots]) * 2 + has_content,
        ((zone * 4 + core_relation) * 2 + has_h1[parents]) * 2 + has_h1,
        (zone * 5 + zone[parents]) * 2 + is_container,
        (zone * 4 + core_relation[parents]) * 8 + link_density_bin,
        is_text * 64 + tags[parents],
        np.log2((cues & -cues) * 2 + 1).astype(np.int64) * 2 + is_container,
        (zone * 5 + link_block_bin) * 6 + block_count_bin,
        ((zone * 5 + link_block_bin) * 5 + link_block_bin[parents]) * 2
        + contains_title,
        (((zone * 3 + title_side) * 2 + near_title) * 2 + contains_title) * 4
        + core_relation,
        ((zone * 4 + boundary_flags) * 4 + boundary_flags[parents]) * 4 + core_relation,
        ((zone * 4 + page_cues) * 5 + link_block_bin) * 3 + title_side * near_title,
    ]
    return np.array(features) + _VALUES_PER_FEATURE * np.arange(len(features))[:, None]
