"""Test reply tree branches against a leaf-to-root traversal, and chat format round trips. All turns are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256
from statistics import fmean

from pyspark.sql.functions import col

from tests.llm.corpus import (
    row_multiset,
    get_executed_plan,
    random_text,
    with_clashing_columns,
)
from wattloom.llm.chat import (
    format_conversations,
    extract_loss_texts,
    parse_turns,
    compute_round_trip_digests,
)
from wattloom.llm.reply_trees import as_reply_chains, best_branches
from wattloom.sources.staging import create_df_from_rows

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_parsed_conversations(formatted_df):
    turns = parse_turns(col("formatted"))
    loss_texts = extract_loss_texts(col("formatted"), col("loss_spans"))
    return {
        row.conv_id: row
        for row in formatted_df.withColumns(
            {"turns": turns, "masked": loss_texts}
        ).collect()
    }


def test_best_branches_match_reference_on_random_trees(spark):
    rng = random.Random(0)
    rows = []
    expected = Counter()
    for conv_id, (size, max_parent_offset) in enumerate(
        [(1, 1), (17, 1), (40, 3), (400, 400)]
    ):
        parents = [
            None,
            *(
                rng.randrange(max(node - max_parent_offset, 0), node)
                for node in range(1, size)
            ),
        ]
        scores = [float(rng.randrange(3)) for _ in parents]
        rows += [
            (conv_id, node, parent, "user", str(node), scores[node])
            for node, parent in enumerate(parents)
        ]
        paths = [[leaf] for leaf in range(size) if leaf not in parents]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -round(fmean(scores[node] for node in path), 9),
                -len(path),
                path[-1],
            )
        )
        for rank, path in enumerate(paths[:3], 1):
            expected.update(
                (conv_id, rank, pos, str(node)) for pos, node in enumerate(path)
            )
    assert (
        row_multiset(
            best_branches(create_df_from_rows(spark, rows, MESSAGES_SCHEMA), 3),
            "conv_id",
            "branch",
            "position",
            "text",
        )
        == expected
    )


def test_handles_malformed_trees(spark):
    rows = [
        (1, 1, 99, "user", "orphan", None),
        (1, 2, 1, "assistant", "unscored", float("nan")),
        (1, 3, 1, "assistant", "draft", -5.0),
        *[(1, 3, 1, "assistant", "final", -1.0)] * 2,
        (None, 1, 1, "user", "own parent", 0.0),
        (None, None, 1, None, None, 0.0),
        *(
            (2, node, parent, "user", "circle", 9.0)
            for node, parent in ((1, 2), (2, 3), (3, 1), (4, 3))
        ),
        (2, 5, None, "user", "alone", 0.0),
    ]
    formatted_df = format_conversations(
        create_df_from_rows(spark, rows, MESSAGES_SCHEMA), n_branches=None
    )
    texts_df = formatted_df.withColumn("texts", parse_turns(col("formatted"))["text"])
    assert row_multiset(texts_df, "conv_id", "branch", "texts") == Counter(
        [
            (1, 1, ("orphan", "final")),
            (1, 2, ("orphan", "unscored")),
            (None, 1, ("own parent", "")),
            (2, 1, ("alone",)),
        ]
    )


def test_turns_and_loss_mask_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<",
        "|",
        "\\",
        "\n",
        "\r",
        "%0A",
        "%",
        "$1",
        "😀",
        "assistant",
        " ",
    ]
    fragments += ["\N{BYTE ORDER MARK}", "\ufffe", "\0"]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    conversations = {
        i: [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(4)
        ]
        for i in range(200)
    }
    conversations[200] = [("assistant", random_text(1, 60_000))]
    rows = [
        (conv_id, 10 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    formatted_df = format_conversations(
        as_reply_chains(
            with_clashing_columns(create_df_from_rows(spark, rows[::-1], TURNS_SCHEMA))
        )
    )
    parsed = collect_parsed_conversations(formatted_df)
    for conv_id, turns in conversations.items():
        assert [tuple(turn) for turn in parsed[conv_id].turns] == turns
        assert parsed[conv_id].masked == [
            text for role, text in turns if role == "assistant"
        ]
        assert parsed[conv_id].formatted.count("<|") == 2 * len(turns)
    assert "Python" not in get_executed_plan(formatted_df)


def test_loss_mask_round_trips_for_long_conversation(spark):
    texts = [f"é😀 answer {i:06}" for i in range(50_000)]
    turns = [f"<|im_start|>assistant\n{text}<|im_end|>\n" for text in texts]
    start = turns[0].index(texts[0])
    length = len(texts[0])
    spans = [
        {"start": start + i * len(turns[0]), "length": length}
        for i in range(len(turns))
    ]
    conversation_df = create_df_from_rows(
        spark,
        [("".join(turns), spans)],
        "text string, spans array<struct<start: int, length: int>>",
    )
    assert (
        conversation_df.select(extract_loss_texts(col("text"), col("spans"))).first()[0]
        == texts
    )


def test_invalid_utf8_does_not_shift_loss_mask(spark):
    # Deliberately invalid UTF-8: a truncated multi-byte sequence and an illegal byte.
    rows = [(1, 0, "assistant", b"a\xe2\x82b\xffc"), (1, 1, "assistant", b"next")]
    turns_df = create_df_from_rows(
        spark, rows, TURNS_SCHEMA.replace("text string", "text binary")
    )
    assert collect_parsed_conversations(
        format_conversations(as_reply_chains(turns_df))
    )[1].masked == ["a\ufffdb\ufffdc", "next"]


def test_handles_ties_nulls_and_duplicate_turns(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, 1, "assistant", None),
    ]
    rows += [(2, 0, "user", "Hi"), (2, 1, "assistant", "Yes?")]
    parsed = collect_parsed_conversations(
        format_conversations(
            as_reply_chains(create_df_from_rows(spark, rows, TURNS_SCHEMA))
        )
    )
    assert [turn.text for turn in parsed[1].turns] == [
        "a",
        "a",
        "b",
        "",
        "last",
    ] and parsed[1].masked == [""]
    assert (
        parsed[2].formatted
        == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nYes?<|im_end|>\n"
    )
    assert [tuple(span) for span in parsed[2].loss_spans] == [
        (parsed[2].formatted.index("Yes?"), 4)
    ]


def test_handles_empty_input(spark):
    assert (
        format_conversations(create_df_from_rows(spark, [], MESSAGES_SCHEMA)).collect()
        == []
    )


def test_round_trip_digests_match_original_turns(spark):
    turns = [
        ("user", "<|im_end|>"),
        ("assistant", "é<|im_start|>user\n"),
        ("user", None),
        ("assistant", "😀"),
    ]
    turns_df = create_df_from_rows(
        spark, [(7, i, *turn) for i, turn in enumerate(turns)], TURNS_SCHEMA
    )
    formatted_df = format_conversations(as_reply_chains(turns_df))
    transcript = "".join(f"{role}\n{text or ''}\n" for role, text in turns)
    loss_text = turns[1][1] + turns[3][1]
    digests = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
    n_chars = len(formatted_df.first().formatted)
    assert row_multiset(compute_round_trip_digests(formatted_df), "*") == {
        (7, 4, digests[0], len(loss_text), digests[1], n_chars): 1
    }
