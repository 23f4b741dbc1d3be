"""Connected components for in-memory graphs within a task and for distributed graphs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    when,
)

from hirelake.operators.joins import lookup_join
from hirelake.sources.scratch import ScratchFolder


def find_roots(parents: np.ndarray) -> np.ndarray:
    """Resolve an array of parent indexes to their roots by pointer jumping. A root is its own parent."""
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return parents


def to_star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same components, linking each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        parents = find_roots(parents)
        endpoints = parents[endpoints]
    is_leaf = parents != np.arange(len(nodes))
    return nodes[is_leaf], nodes[parents[is_leaf]]


def connected_components(edges_df: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Return (node, root) for edges (high, low) with high > low. A root is its component's minimum and has no row.

    In each iteration, a node picks its smallest neighbour as its parent and shortcuts to its grandparent, while its
    other edges are reattached to their endpoints' parents (Liu and Tarjan, 2019). Path lengths halve and the edge
    count never grows. Skew from high-degree nodes is limited to partial aggregations and joins that Spark can split.
    """
    edges_df = scratch.keep(edges_df.distinct())
    while True:
        parents_df = edges_df.groupBy("high").agg(F.min("low").alias("parent"))
        joined_df = lookup_join(
            lookup_join(edges_df, parents_df, ["high"], "inner"),
            parents_df.toDF("low", "above_low"),
            ["low"],
        )
        is_tree_edge = col("low") == col("parent")
        endpoints = when(is_tree_edge, col("high")).otherwise(col("parent")), coalesce(
            "above_low", "low"
        )
        updated_edges_df = scratch.keep(
            joined_df.filter(endpoints[0] != endpoints[1])
            .groupBy(greatest(*endpoints).alias("high"), least(*endpoints).alias("low"))
            .agg(bool_or(~is_tree_edge | isnotnull("above_low")).alias("moved"))
        )
        edges_df = updated_edges_df.drop("moved")
        if updated_edges_df.filter("moved").isEmpty():
            return edges_df.toDF("node", "root")
