"""Test the prefix trie against an in-memory reference implementation. All chat turns are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.llm.corpus import row_multiset, random_text, with_clashing_columns
from tests.llm.tries import COLUMNS, build_reference_trie
from tests.support.limits import TINY_LIMITS_CONF, settings
from wattloom.llm.prefix_trie import END_LIST_CHUNK_SIZE, PrefixTrie
from wattloom.sources.staging import create_df_from_rows

TURNS = [
    ("user", "hi there"),
    ("assistant", "hi there"),
    ("", ""),
    ("userhi", " there"),
    ("user", "a\vb\xa0c\n"),
]


def make_turns_df(spark, rows):
    df = create_df_from_rows(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)
    return with_clashing_columns(df).withColumns(
        dict.fromkeys(("depth", "parent", "high"), df["turn"])
    )


def generate_conversations() -> dict[int, tuple]:
    rng = random.Random(0)
    conversations = {
        n: tuple(rng.choices(TURNS, k=rng.randrange(5))) for n in range(-20, 130)
    }
    conversations |= {9000 * n: tuple(TURNS[:2]) for n in range(-40, 40)}
    long_conv = tuple(("user", f"turn {n % 7}") for n in range(300))
    return conversations | {
        2**63 - 1: long_conv,
        -(2**63): long_conv[:200],
        777: (*long_conv[:99], ("user", random_text(1, 60_000))),
    }


def reconstruct_conversations(trie: PrefixTrie, turns_df) -> dict[int, tuple]:
    """Rebuild each conversation by traversing from its terminal node back to the root."""
    nodes = {
        (row.conv_id, row.depth): row for row in trie.with_turns(turns_df).collect()
    }
    conversations = {}
    for conv_id, depth, member_ids in trie.ends.collect():
        node, turns = nodes[conv_id, depth], []
        while node.text is not None:
            turns.append((node.role, node.text))
            node = nodes[node.parent_conv_id, node.depth - 1]
        conversations |= dict.fromkeys(member_ids, tuple(reversed(turns)))
    return conversations


@pytest.mark.parametrize(
    "limits", [{}, TINY_LIMITS_CONF], ids=["whole conversations", "long ones split"]
)
def test_trie_matches_reference_and_round_trips_conversations(spark, limits):
    conversations = generate_conversations()
    rows = [
        (conv_id, None if i == 0 else 3 * i - 7, role or None, text or None)
        for conv_id, turns in conversations.items()
        for i, (role, text) in enumerate(turns)
    ]
    with settings(spark, limits):
        trie = PrefixTrie.of(
            make_turns_df(spark, rows),
            create_df_from_rows(spark, zip(conversations), "conv_id long"),
        )
        assert row_multiset(trie.with_end_digests(), *COLUMNS) == build_reference_trie(
            conversations
        )
        assert (
            reconstruct_conversations(trie, make_turns_df(spark, rows)) == conversations
        )
    id_chunks = [row.conv_ids for row in trie.ends.collect()]
    assert sorted(conv_id for chunk in id_chunks for conv_id in chunk) == sorted(
        conversations
    )
    assert all(
        chunk == sorted(chunk) and chunk[-1] - chunk[0] < 2 * END_LIST_CHUNK_SIZE
        for chunk in id_chunks
    )


def test_tied_turns_sort_deterministically_and_duplicates_are_kept(spark):
    tied_turns = [(0, "user", "one"), (0, "user", "two words"), (0, "user", "one")]
    rows = (
        [(1, *turn) for turn in tied_turns]
        + [(2, *turn) for turn in sorted(tied_turns)]
        + [(None, *tied_turns[0])]
    )
    nodes_df = PrefixTrie.of(make_turns_df(spark, rows)).with_turns(
        make_turns_df(spark, rows[::-1])
    )
    assert row_multiset(nodes_df, "text", "n_words") == Counter(
        [(None, 0), ("one", 1), ("one", 1), ("two words", 2)]
    )
    assert row_multiset(nodes_df, "conv_id", "depth", "n_convs", "n_leaves") == Counter(
        (1, depth, 2, 1) for depth in range(4)
    )


def test_empty_input_has_no_root_node(spark):
    assert PrefixTrie.of(make_turns_df(spark, [])).with_end_digests().collect() == []
