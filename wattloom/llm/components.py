"""Local (single-task) and distributed connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from wattloom.llm.scratch import ScratchDir
from wattloom.llm.tables import salted_join


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node of a small in-memory graph with the minimum node id of its component."""
    roots = np.arange(n_nodes)
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def connected_components(edges_df: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each `node` to the minimum node of its component, given edges from a `node` to a smaller `root`.

    The minimum nodes themselves are omitted. In each iteration, a node keeps its minimum root and hooks its other roots
    onto it, then every edge is redirected to its target's minimum root (pointer jumping). Path lengths halve each time,
    so the number of iterations is roughly logarithmic in the length of the longest path.
    """
    edges_df = scratch.store(edges_df.distinct())
    while not _has_converged(edges_df):
        min_roots_df = edges_df.groupBy("node").agg(F.min("root").alias("lowest"))
        hooked_df = salted_join(edges_df, min_roots_df, "node", "root")
        hooked_df = hooked_df.selectExpr(
            "IF(root = lowest, node, root) AS source", "lowest AS node"
        )
        shortcut_df = salted_join(hooked_df, min_roots_df, "node", "source", "left")
        edges_df = scratch.store(
            shortcut_df.selectExpr(
                "source AS node", "coalesce(lowest, node) AS root"
            ).distinct()
        )
    return edges_df


def _has_converged(edges_df: DataFrame) -> bool:
    """Check that every node has exactly one root and that no root has an outgoing edge."""
    endpoints_df = edges_df.selectExpr("stack(2, node, 1, root, 0) AS (node, leaves)")
    degrees_df = endpoints_df.groupBy("node").agg(
        F.sum("leaves").alias("n_leaving"), count("*").alias("n_links")
    )
    return degrees_df.where("n_leaving > 0 AND n_links > 1").count() == 0
