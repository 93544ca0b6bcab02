"""Test benchmark contamination detection against a brute-force n-gram search."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    row_multiset,
    documents,
    edge_case_rows,
    get_executed_plan,
    random_text,
    positions_to_intervals,
    with_clashing_columns,
)
from tests.support.limits import TINY_LIMITS_CONF, settings
from wattloom.llm.decontamination import (
    _NgramHashTable,
    drop_contaminated,
    mark_contamination,
)
from wattloom.llm.scratch import ScratchDir
from wattloom.sources.staging import create_df_from_rows

QUESTION = "Which of the 12 river ports, named in the Old Charter, was the first to levy a toll on salt?"
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (2, QUESTION),
    (10, QUESTION[20:]),
    (3, "Café noir!"),
    (4, "?!"),
    (5, None),
    (None, "no id"),
]
BENCHMARK_ITEMS += [(6, random_text(905, 80))]
TEXTS = [
    f"Quiz: {QUESTION.upper()} Answer below.",
    QUESTION.replace(" ", " -- "),
    QUESTION[:44],
    QUESTION[44:80],
    "un café_noir, CAFÉ noir, café noirs",
    "it has no id",
    f"{QUESTION} {QUESTION}",
]
ROWS = [*enumerate(TEXTS), *edge_case_rows()]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_df_from_rows(spark, items, "item_id long, text string")


def reference_tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def expected_hits(width: int) -> Counter:
    item_ids_by_ngram = {}
    for item_id, text in BENCHMARK_ITEMS:
        words = reference_tokenize(text)
        for i in range(max(len(words) - width + 1, bool(words))):
            item_ids_by_ngram.setdefault(words[i : i + width], set()).add(item_id)
    expected = Counter()
    for doc_id, text in ROWS:
        words, hit_positions, item_ids = reference_tokenize(text), set(), set()
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in (
                i
                for i in range(len(words) - length + 1)
                if words[i : i + length] in item_ids_by_ngram
            ):
                hit_positions.update(range(start, start + length))
                item_ids |= item_ids_by_ngram[words[start : start + length]]
        expected[
            doc_id,
            len(words),
            len(hit_positions),
            positions_to_intervals(hit_positions),
            tuple(sorted(map(str, item_ids - {None}))),
            bool(hit_positions),
        ] += 1
    return expected


@pytest.mark.parametrize("width, broadcast_bytes", [(10, 2**20), (10, 300), (1, 2**20)])
def test_hits_match_brute_force_regardless_of_benchmark_sharding(
    spark, width, broadcast_bytes
):
    marked_df = mark_contamination(
        documents(spark, ROWS), benchmark(spark), width, broadcast_bytes=broadcast_bytes
    )
    assert row_multiset(
        marked_df, "doc_id", "n_words", "n_hit", "spans", "item_ids", "contaminated"
    ) == expected_hits(width)


@pytest.mark.parametrize(
    "limits", [{}, TINY_LIMITS_CONF], ids=["few hits", "many hits"]
)
def test_sharded_benchmark_materializes_hits_without_text(spark, monkeypatch, limits):
    original_store_all = ScratchDir.store_all
    calls = []

    def spy_store_all(scratch, parts):
        parts = list(parts)
        stored_df = original_store_all(scratch, parts)
        calls.append(
            (
                len(parts),
                stored_df.columns,
                stored_df.select("digest").distinct().count(),
            )
        )
        return stored_df

    monkeypatch.setattr(ScratchDir, "store_all", spy_store_all)
    with settings(spark, limits):
        docs = with_clashing_columns(documents(spark, ROWS))
        marked_df = mark_contamination(docs, benchmark(spark), 10, broadcast_bytes=240)
        assert row_multiset(
            marked_df, "doc_id", "n_words", "n_hit", "spans", "item_ids", "contaminated"
        ) == expected_hits(10)
    assert calls == [(4, ["digest", "spans", "item_ids"], 6)] and set(
        docs.columns
    ) < set(marked_df.columns)


def test_removes_contaminated_spans_or_documents(spark):
    docs = with_clashing_columns(
        documents(spark, [(1, TEXTS[0]), (2, "Clean, and\tleft alone. "), (3, None)])
    )
    marked_df = mark_contamination(docs, with_clashing_columns(benchmark(spark)), 10)
    expected_texts = ["Quiz: ? Answer below.", "Clean, and\tleft alone. ", None]
    assert row_multiset(marked_df, "kept_text", "hits") == Counter(
        (text, "mine") for text in expected_texts
    )
    clean_df = drop_contaminated(docs, benchmark(spark), 10)
    assert clean_df.columns == docs.columns and row_multiset(
        clean_df, "doc_id", "spans"
    ) == Counter([(2, "mine"), (3, "mine")])


def test_handles_empty_inputs(spark):
    assert mark_contamination(documents(spark, []), benchmark(spark)).collect() == []
    assert drop_contaminated(
        documents(spark, ROWS), benchmark(spark, [])
    ).count() == len(ROWS)


def test_scans_documents_once_without_shuffle(spark):
    plan = get_executed_plan(
        drop_contaminated(
            create_df_from_rows(spark, ROWS[:2], "doc_id long, text string"),
            benchmark(spark),
        )
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_hash_collision_is_not_a_match(monkeypatch):
    monkeypatch.setattr(
        _NgramHashTable,
        "_hashes",
        lambda self, codes, starts: codes[starts] + codes[starts + 1],
    )
    hash_table = _NgramHashTable(np.array([1, 4]), np.array([0]), 2, np.array([0]))
    assert hash_table.find(np.array([2, 3, 1, 4, 1]), np.arange(4))[0].tolist() == [2]
