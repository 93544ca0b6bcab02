"""Select the top-scoring branches of reply trees using only DataFrame operations.

The message schema is `conv_id`, `message_id`, `parent_id`, `role`, `text` and `score`. Message ids are scoped to
their conversation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    desc,
    desc_nulls_last,
    lit,
    nanvl,
    nullif,
    row_number,
    struct,
    when,
)

from wattloom.llm.scratch import ScratchDir, materialize_result
from wattloom.llm.tables import salted_join, as_text_column


def as_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` to messages that each reply to the previous turn.

    Duplicate rows are kept. Null turns sort last, and ties are broken by role, then text.
    """
    turns = turns.select(
        "conv_id",
        "turn",
        as_text_column("role").alias("role"),
        as_text_column("text").alias("text"),
    )
    sort_cols = (asc_nulls_last(name) for name in ("turn", "role", "text"))
    numbered = turns.withColumn(
        "message_id",
        row_number().over(Window.partitionBy("conv_id").orderBy(*sort_cols)),
    )
    parent_id = nullif(col("message_id") - 1, lit(0)).alias("parent_id")
    return numbered.select(
        "conv_id", "message_id", parent_id, "role", "text", lit(0.0).alias("score")
    )


def best_branches(messages: DataFrame, n_branches: int | None = 1) -> DataFrame:
    """Return the messages on each conversation's top `n_branches` root-to-leaf paths, or on all paths if None.

    The output has `conv_id`, `branch` (one-based rank), `leaf_id`, `branch_score` (mean score), `position` (0 at the
    root), `role` and `text`. Null and NaN scores are excluded from the mean, and branches with no score rank last.
    Ties are broken by longest branch, then lowest leaf id.

    A message is a root if its parent is null, missing or the message itself. Rows with the same id are deduplicated
    by highest score. A null message id is valid but cannot be a parent, and a null `conv_id` is treated as a regular
    conversation. Messages in a cycle and their descendants have no root, so they are dropped.
    """
    nodes = materialize_result(_deduplicate_messages(messages))
    with ScratchDir(messages.sparkSession) as scratch:
        paths = scratch.store(_build_leaf_paths(nodes, scratch))
        scored_paths = salted_join(paths, nodes.select("node", "score"), "node", "leaf")
        # Round so that floating-point summation order cannot break ties.
        leaves = scored_paths.groupBy("leaf").agg(
            F.round(avg("score"), 9).alias("mean"), F.max("distance").alias("depth")
        )
        rank_window = Window.partitionBy("leaf.conv_id").orderBy(
            desc_nulls_last("mean"), desc("depth"), "leaf"
        )
        leaves = leaves.withColumn("branch", row_number().over(rank_window))
        top_leaves = (
            leaves if n_branches is None else leaves.where(col("branch") <= n_branches)
        )
        top_paths = materialize_result(salted_join(paths, top_leaves, "leaf", "node"))
    return salted_join(
        top_paths, nodes.select("node", "role", "text"), "node", "leaf"
    ).select(
        "leaf.conv_id",
        "branch",
        col("leaf.id").alias("leaf_id"),
        col("mean").alias("branch_score"),
        (col("depth") - col("distance")).alias("position"),
        "role",
        "text",
    )


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Return one row per `node`. The key is a struct, which makes joins null-safe on its fields."""
    parent_id = col("parent_id").cast(messages.select("message_id").schema[0].dataType)
    node, parent = (
        struct("conv_id", value.alias("id")) for value in (col("message_id"), parent_id)
    )
    content = struct(
        nanvl(col("score").cast("double"), lit(None)).alias("score"),
        when(parent_id.isNotNull() & (parent != node), parent).alias("parent"),
        as_text_column("role").alias("role"),
        as_text_column("text").alias("text"),
    )
    deduplicated = messages.groupBy("conv_id", "message_id").agg(
        F.max(content).alias("best")
    )
    return deduplicated.select(node.alias("node"), "best.*")


def _build_leaf_paths(nodes: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return a row of `leaf`, `node` and `distance` for every node on the path from a leaf to its root.

    Uses pointer jumping: `edges` links each node to its ancestor `stride` levels up, and leaves to all closer
    ancestors too. Each self-join doubles the stride, so depth d takes log2(d) joins and no row stores a full path.
    Edges that cannot be extended are dropped, so one deep conversation does not keep the others in later joins.
    """
    internal_nodes = (
        nodes.where("parent IS NOT NULL")
        .selectExpr("parent AS node", "false AS is_leaf")
        .distinct()
    )
    flagged_nodes = scratch.store(
        nodes.select("node", "parent")
        .join(internal_nodes, "node", "left")
        .fillna({"is_leaf": True})
    )
    edges = flagged_nodes.where("parent IS NOT NULL").selectExpr(
        "node AS start", "is_leaf", "parent AS node", "1L AS distance"
    )
    edges = scratch.store(
        salted_join(edges, flagged_nodes.select("node"), "node", "start")
    )
    paths = flagged_nodes.selectExpr(
        "node AS start", "is_leaf", "node", "0L AS distance"
    ).unionByName(edges)
    stride, prev_n_jumps = 1, None

    # In a forest the jump count shrinks every iteration. If it is unchanged, the remaining jumps lead into cycles.
    while (
        n_jumps := (jumps := edges.where(col("distance") == stride)).count()
    ) not in (0, prev_n_jumps):
        joined = salted_join(
            edges,
            jumps.selectExpr("start AS node", "node AS ancestor"),
            "node",
            "start",
        )
        stack_expr = f"stack(2, node, distance, ancestor, distance + {stride}) AS (node, distance)"
        edges = scratch.store(
            joined.selectExpr("start", "is_leaf", stack_expr).where(
                f"is_leaf OR distance > {stride}"
            )
        )
        paths = paths.unionByName(edges.where(col("distance") > stride))
        stride, prev_n_jumps = 2 * stride, n_jumps

    paths = paths.join(jumps.select("start"), "start", "anti") if n_jumps else paths
    return paths.where("is_leaf").selectExpr("start AS leaf", "node", "distance")
