"""Test text metrics against a pure Python reference, and the filter audit against applying the filters in every order."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    row_multiset,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from wattloom.llm.filter_audit import audit_filters, evaluate_filters
from wattloom.llm.text_measures import (
    MEASURES,
    SYMBOLS,
    WordHashTable,
    _measure_texts,
    build_transducer_tables,
)
from wattloom.sources.staging import create_df_from_rows

NUMBERED_WORDS = [f"w{i:02}" for i in range(60)]
# Pairs of texts on either side of the word count, distinct word ratio and uppercase ratio thresholds.
BOUNDARY_TEXTS = [" ".join(NUMBERED_WORDS[:n]) for n in (49, 50)] + [
    " ".join((2 * NUMBERED_WORDS[:n])[:60]) for n in (38, 39)
]
BOUNDARY_TEXTS += ["A" + "é" * n for n in (18, 19)]
TEXTS = [
    *BOUNDARY_TEXTS,
    *[random_text(1, 70)] * 300,
    random_text(2, 70).upper(),
    random_text(3, 70) + " 5%",
    "SALE | " * 40,
    "",
    None,
]
ROWS = [
    (doc_id, text, [None, "", "web", "books"][i % 4])
    for i, (doc_id, text) in enumerate([*enumerate(TEXTS), *edge_case_rows()])
]
LABELS = [(doc_id, doc_id % 2, int(doc_id % 3 == 0)) for doc_id in range(0, 310, 5)]
LABELS += [(905, 1, None), (905, 0, 0), (None, 1, 1), (7777, 1, 1)]


def plain_measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return (
        len(words),
        len(set(words)),
        len(text),
        len(re.findall("[A-Z]", text)),
        len(re.findall("[#$%&*|]", text)),
    )


def reference_failed_filters(doc_id: int | None, text: str | None) -> set[str]:
    n_words, n_distinct, n_chars, n_uppercase, n_symbols = plain_measures(text)
    is_duplicate = any(
        None not in (other_id, doc_id)
        and other_id < doc_id
        and (other_text or "") == (text or "")
        for other_id, other_text, _ in ROWS
    )
    failure_flags = (
        n_words < 50,
        100 * n_distinct < 65 * n_words,
        100 * n_uppercase > 5 * n_chars,
        n_symbols,
        is_duplicate,
    )
    return {filter_id for filter_id, failed in zip("ABCDE", failure_flags) if failed}


def compute_text_metrics(texts: list) -> list[tuple]:
    return [
        tuple(row.values())
        for row in _measure_texts(
            *build_transducer_tables(SYMBOLS), pa.array(texts, pa.string())
        ).tolist()
    ]


def tables(spark, doc_rows, label_rows):
    docs = create_df_from_rows(
        spark, doc_rows, "doc_id long, text string, source string"
    ).repartition(3)
    return map(
        with_clashing_columns,
        (
            docs,
            create_df_from_rows(
                spark, label_rows, "doc_id long, quality int, toxic int"
            ),
        ),
    )


TEXT_FRAGMENTS = st.sampled_from(
    [*"aA# \n\v\0\x1c\x85\xa0é漢😀", "abcdefgh", "abcdefghabcdefgh"]
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.text() | st.lists(TEXT_FRAGMENTS, max_size=40).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_transducer_metrics_match_reference(texts):
    assert compute_text_metrics(texts) == list(map(plain_measures, texts))


def test_distinct_word_count_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        WordHashTable,
        "hashes",
        lambda table: np.full(len(table.n_lanes), 2**64 - 1, np.uint64),
    )
    texts = ["a a\0 a b 12345678x 12345678y 12345678x", "a b b"]
    assert compute_text_metrics(texts) == list(map(plain_measures, texts))


def test_audit_matches_reference_for_every_filter_order(spark):
    good_ids, toxic_ids = (
        {row[0] for row in LABELS if row[i] == 1} - {None} for i in (1, 2)
    )
    evaluated = [
        (doc_id, source or "", reference_failed_filters(doc_id, text))
        for doc_id, text, source in ROWS
    ]
    expected_rows = []
    shapley = Counter()
    for source in ("", "web", "books"):
        for order in permutations("ABCDE"):
            remaining, dropped_earlier = [
                (doc_id, failed)
                for doc_id, doc_source, failed in evaluated
                if doc_source == source
            ], []
            for step, filter_id in enumerate(order, 1):
                dropped = [doc for doc in remaining if filter_id in doc[1]]
                remaining = [doc for doc in remaining if filter_id not in doc[1]]
                overlaps = sum(
                    filter_id in failed for _, failed in dropped_earlier
                ), sum(failed == {filter_id} for _, failed in dropped)
                dropped_by_label = (
                    sum(doc_id in labelled_ids for doc_id, _ in dropped)
                    for labelled_ids in (good_ids, toxic_ids)
                )
                expected_rows.append(
                    (
                        filter_id,
                        source,
                        "".join(order),
                        step,
                        len(remaining),
                        len(dropped),
                        *overlaps,
                        *dropped_by_label,
                    )
                )
                shapley[filter_id, source] += len(dropped)
                dropped_earlier += dropped

    docs, labels = tables(spark, ROWS, LABELS)
    failures_df = evaluate_filters(docs)
    assert row_multiset(failures_df, "id", *MEASURES) == Counter(
        (doc_id, *plain_measures(text)) for doc_id, text, _ in ROWS
    )
    assert row_multiset(audit_filters(failures_df, labels), "*") == Counter(
        (*row[1:], shapley[row[:2]]) for row in expected_rows
    )


def test_supports_custom_filters(spark):
    docs, labels = tables(spark, [(1, "a@b", "x"), (2, "@", "x"), (3, "fine", "x")], [])
    failures_df = evaluate_filters(
        docs, {"s": "n_code_points < 2", "m": "n_symbols > 0"}, symbols="@"
    )
    audit_rows = row_multiset(
        audit_filters(failures_df, labels, "sm"),
        "filter_order",
        "step",
        "kept",
        "shapley",
    )
    assert audit_rows == Counter(
        [("sm", 1, 2, 1), ("sm", 2, 1, 3), ("ms", 1, 1, 3), ("ms", 2, 1, 1)]
    )
    with pytest.raises(ValueError, match="one letter"):
        evaluate_filters(docs, {"short": "n_words < 2"})


def test_empty_input_produces_empty_audit(spark):
    docs, labels = tables(spark, [], [])
    assert audit_filters(evaluate_filters(docs), labels).collect() == []
