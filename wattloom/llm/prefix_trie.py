"""A prefix trie over conversation turns, for measuring how much prefix sharing would save in training or serving.

1. A prefix is keyed by the sum of its turn hashes, each of which includes the turn's depth. A running sum therefore
   gives the key of every node, its parent and the full conversation. No text is shuffled, and a conversation of any
   length can be split across partitions.
2. Identical conversations are deduplicated into one weighted *sequence*, along with the list of their ids.
3. An anti-join finds the leaves: sequences that are not a proper prefix of another.
4. The sequences' prefixes are aggregated into nodes. Each node is owned by its lowest `conv_id`, so subtree sums can
   be derived from running sums along each sequence, without iterating level by level.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    isnotnull,
    lit,
    regexp_count,
    sort_array,
    xxhash64,
)

from wattloom.llm.scratch import ScratchDir, materialize_result
from wattloom.llm.tables import salted_join, as_text_column
from wattloom.operators.ranks import max_group_size, with_bounded_running_counts
from wattloom.session import MAX_GROUP_ROWS

END_LIST_CHUNK_SIZE = 2**16

_TURN_SORT_COLUMNS = ("turn", "high", "low")
# A 93-bit hash, so a sum over ten billion turns still fits in a decimal. The root hashes to 0.
_TURN_HASH_SQL = """IF(depth = 0, 0, CAST(
    CAST(xxhash64(depth, high, low) AS DECIMAL(19)) * 536870912 + (xxhash64(low, high, depth) & 536870911)
AS DECIMAL(28)))"""


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct conversation prefix, identified by its lowest `conv_id` and its `depth`.

    `nodes` also has `parent_conv_id` (null for the root), `n_convs` (conversations sharing the prefix), `n_children`,
    `n_leaves` (in its subtree), `n_words` (in its last turn) and `saved_tokens` (the sum of `n_words * (n_convs - 1)`
    over its subtree). `ends` lists the conversations that end at each node as sorted `conv_ids`, chunked across rows
    to bound the array size.
    """

    nodes: DataFrame
    ends: DataFrame

    @classmethod
    def of(cls, turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
        """Build the trie from rows with an integer `conv_id`, `turn`, `role` and `text`.

        If some conversations have no turns, `conversations` must list every conversation id at least once.

        A null role or text is treated as empty, long texts are not truncated, and rows with a null `conv_id` are
        dropped. Turns are ordered by `turn`, nulls first, with ties broken by a hash of role and text. Duplicate rows
        count as separate turns. With no conversations, the trie is empty and has no root. Words are split on ASCII
        whitespace.
        """
        with ScratchDir(turns.sparkSession) as scratch:
            hashed_turns = scratch.store(_hash_turns(turns, conversations or turns))
            max_length = max_group_size(hashed_turns, ["conv_id"])
            prefixes = scratch.store(_compute_prefix_hashes(hashed_turns, max_length))
            end_groups = prefixes.where("is_whole").groupBy(
                "node", "depth", expr(f"conv_id DIV {END_LIST_CHUNK_SIZE} AS part")
            )
            end_lists = materialize_result(
                end_groups.agg(sort_array(collect_list("conv_id")).alias("conv_ids"))
            )
            paths = scratch.store(
                _build_weighted_paths(prefixes, end_lists, max_length)
            )
            nodes = materialize_result(
                _with_subtree_sums(
                    scratch.store(_aggregate_nodes(paths)), paths, max_length
                )
            )
        owners = nodes.select("node", "conv_id")
        ends = salted_join(end_lists, owners, "node", "part").select(
            "conv_id", "depth", "conv_ids"
        )
        return cls(_with_parents(nodes), ends)

    def with_end_digests(self) -> DataFrame:
        """Return `nodes` with `ends_sha256`, the digest of the sorted, comma-separated ids that end at each node.

        SHA-256 is sequential, so a node's id chunks are serialized in parallel and then streamed through one hasher.
        """
        chunks = self.ends.selectExpr(
            "conv_id",
            "depth",
            "array_join(conv_ids, ',') AS ids",
            "conv_ids[0] AS first",
        )
        chunks = chunks.repartition("conv_id", "depth").sortWithinPartitions(
            "conv_id", "depth", "first"
        )
        digests = chunks.mapInArrow(
            _compute_node_digests, "conv_id long, depth long, ends_sha256 string"
        )
        nodes = self.nodes.join(digests, ["conv_id", "depth"], "left").fillna(
            {"ends_sha256": sha256().hexdigest()}
        )
        return nodes.select(*nodes.drop("n_words").columns, "n_words")

    def with_turns(self, turns: DataFrame) -> DataFrame:
        """Return `nodes` with the `role` and `text` of each node's last turn, from the `turns` used to build the trie.

        Both are null for the root. Together with `ends`, the result represents every conversation while storing each
        shared turn once. Training on each node with weight `n_convs` gives the same loss as training on all
        conversations.
        """
        max_depth = self.nodes.agg(F.max("depth")).first()[0] or 0
        numbered = with_bounded_running_counts(
            _with_turn_hashes(turns), max_depth, ["conv_id"], _TURN_SORT_COLUMNS
        )
        turn_contents = numbered.selectExpr(
            "conv_id", "n_before + 1 AS depth", "role", "text"
        )
        return self.nodes.join(turn_contents, ["conv_id", "depth"], "left")


def _with_turn_hashes(turns: DataFrame) -> DataFrame:
    conv_id, turn = (col(name).cast("long").alias(name) for name in ("conv_id", "turn"))
    role, text = (
        coalesce(as_text_column(name), lit("")).alias(name) for name in ("role", "text")
    )
    hashes = {name: xxhash64(lit(name), "role", "text") for name in ("high", "low")}
    return (
        turns.select(conv_id, turn, role, text)
        .where("conv_id IS NOT NULL")
        .withColumns(hashes)
    )


def _hash_turns(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Return two hashes and a word count per turn, plus a root row with null hashes for each conversation."""
    n_words = regexp_count("text", lit(r"\S+")).cast("long").alias("n_words")
    root_rows = (
        conversations.selectExpr("bigint(conv_id) AS conv_id", "0 AS n_words")
        .dropna()
        .distinct()
    )
    return (
        _with_turn_hashes(turns)
        .select("conv_id", *_TURN_SORT_COLUMNS, n_words)
        .unionByName(root_rows, allowMissingColumns=True)
    )


def _compute_prefix_hashes(hashed_turns: DataFrame, max_length: int) -> DataFrame:
    numbered = with_bounded_running_counts(
        hashed_turns, max_length, ["conv_id"], [isnotnull("high"), *_TURN_SORT_COLUMNS]
    )
    numbered = numbered.selectExpr(
        "conv_id",
        "n_words",
        "high",
        "low",
        "n_before AS depth",
        "n_group - 1 AS n_turns",
    )
    hashed = numbered.withColumn("hash", expr(_TURN_HASH_SQL))
    running_sums = with_bounded_running_counts(
        hashed, max_length, ["conv_id"], ["depth"], "hash"
    )
    node_exprs = (
        "n_before + hash AS node",
        "IF(depth = 0, NULL, n_before) AS parent",
        "depth = n_turns AS is_whole",
    )
    return running_sums.selectExpr("conv_id", "depth", "n_words", *node_exprs)


def _build_weighted_paths(
    prefixes: DataFrame, end_lists: DataFrame, max_length: int
) -> DataFrame:
    """Return the prefixes of each distinct sequence, keyed by its lowest `conv_id`, with its `weight` and `is_leaf`."""
    sequences = end_lists.groupBy("node").agg(
        expr("min(conv_ids[0]) AS conv_id"), expr("sum(size(conv_ids)) AS weight")
    )
    leaves = sequences.join(
        prefixes.where("NOT is_whole").select("node").distinct(), "node", "left_anti"
    )
    sequences = sequences.drop("node").join(
        leaves.selectExpr("conv_id", "true AS is_leaf"), "conv_id", "left"
    )
    if max_length > MAX_GROUP_ROWS.of(prefixes.sparkSession):
        return salted_join(prefixes, sequences, "conv_id", "depth")
    return prefixes.join(sequences, "conv_id")


def _aggregate_nodes(paths: DataFrame) -> DataFrame:
    return paths.groupBy("node", "parent", "depth", "n_words").agg(
        F.min("conv_id").alias("conv_id"),
        F.sum("weight").alias("n_convs"),
        count("is_leaf").alias("n_leaves"),
    )


def _with_subtree_sums(
    nodes: DataFrame, paths: DataFrame, max_length: int
) -> DataFrame:
    """Add `saved_tokens` and `n_children` to each node.

    A node's subtree consists of the nodes at or below its depth that are owned by the sequences passing through it.
    """
    # The join key (conv_id, depth) matches each node to its one owning prefix, so widely shared nodes cause no skew.
    savings = nodes.where("n_convs > 1").selectExpr(
        "conv_id", "depth", "(n_convs - 1) * n_words AS saved"
    )
    path_savings = (
        paths.select("conv_id", "depth", "node")
        .join(savings, ["conv_id", "depth"], "left")
        .fillna({"saved": 0})
    )
    suffix_sums = with_bounded_running_counts(
        path_savings, max_length, ["conv_id"], [desc("depth")], "saved"
    )
    subtree_sums = suffix_sums.groupBy("node").agg(
        expr("sum(n_before + saved) AS saved_tokens")
    )
    child_counts = nodes.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_children")
    )
    return (
        nodes.join(subtree_sums, "node")
        .join(child_counts, "node", "left")
        .fillna({"n_children": 0})
    )


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add `parent_conv_id`. An unshared parent has the same `conv_id` as its child, so only shared nodes are joined."""
    shared_nodes = nodes.where("n_convs > 1").selectExpr(
        "node AS parent", "conv_id AS owner", "n_children AS n_rows"
    )
    joined = salted_join(
        nodes, shared_nodes.drop("n_rows"), "parent", "node", "left", sizes=shared_nodes
    )
    parent_expr = "IF(depth = 0, NULL, coalesce(owner, conv_id)) AS parent_conv_id"
    return joined.selectExpr(
        "conv_id",
        "depth",
        parent_expr,
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        "n_words",
    )


def _compute_node_digests(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def hash_chunks(chunks: Iterable[tuple]) -> str:
        hasher = sha256()
        for i, (_, _, ids, _) in enumerate(chunks):
            hasher.update(f"{',' * (i > 0)}{ids}".encode())
        return hasher.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    for output_rows in batched(
        (
            (*node_key, hash_chunks(chunks))
            for node_key, chunks in groupby(rows, itemgetter(0, 1))
        ),
        2**16,
    ):
        yield pa.record_batch(
            list(map(list, zip(*output_rows))), ["conv_id", "depth", "ends_sha256"]
        )
