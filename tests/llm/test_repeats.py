"""Test removal of repeated word windows and byte substrings against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    row_multiset,
    find_repeated_positions,
    documents,
    apply_random_edits,
    edge_case_rows,
    random_text,
    positions_to_intervals,
    with_clashing_columns,
)
from wattloom.llm import repeated_strings
from wattloom.llm.repeated_strings import remove_repeated_strings
from wattloom.llm.repeated_windows import _hash_windows, remove_repeated_windows
from wattloom.llm.suffix_sort import multikey_quicksort
from wattloom.llm.tables import select_keyed_texts

PASSAGE = random_text(1, 70)


def sample_rows() -> list[tuple[int, str]]:
    texts = [
        f"{random_text(10 + n, 5 * n)} {PASSAGE}\n{random_text(100 + n, 40)}"
        for n in range(12)
    ]
    texts += [
        random_text(2, 300),
        *(apply_random_edits(random_text(2, 300), n, 3) for n in range(4)),
        *[random_text(3, 90)] * 5,
    ]
    texts += [
        "ab " * 200,
        "z" * 201,
        "y" * 200,
        random_text(4, 50) + " and again " + random_text(4, 50),
    ]
    # The first two texts would match the passage if matches could span document boundaries.
    texts += [
        PASSAGE[:120],
        PASSAGE[120:300],
        PASSAGE.replace(" ", " \t"),
        PASSAGE.upper(),
    ]
    # The shared substring starts and ends inside a multibyte character.
    texts += [f"{char}{random_text(5, 60)}{char}" for char in ("é", "ê", "©")]
    return list(enumerate(texts))


def expected_word_dedup(rows, width: int) -> Counter:
    sequences = [tuple((text or "").encode().split()) for _, text in rows]
    return Counter(
        (
            doc_id,
            len(words),
            len(removed),
            positions_to_intervals(removed),
            tuple(word for i, word in enumerate(words) if i not in removed),
        )
        for (doc_id, _), words, removed in zip(
            rows, sequences, find_repeated_positions(sequences, width)
        )
    )


def expected_byte_dedup(rows, length: int) -> Counter:
    sequences = [(text or "").encode() for _, text in rows]
    return Counter(
        (
            doc_id,
            len(data),
            len(removed),
            positions_to_intervals(removed),
            bytes(byte for i, byte in enumerate(data) if i not in removed),
        )
        for (doc_id, _), data, removed in zip(
            rows, sequences, find_repeated_positions(sequences, length)
        )
    )


@pytest.mark.parametrize(
    "rows, width",
    [(sample_rows(), 35), (sample_rows(), 1), (sample_rows() + edge_case_rows(), 7)],
)
def test_repeated_windows_match_brute_force(spark, rows, width):
    cleaned_df = remove_repeated_windows(documents(spark, rows), width)
    actual = row_multiset(
        cleaned_df, "doc_id", "n_words", "n_removed", "spans", "kept_text"
    )
    tokenized = Counter(
        (*row[:-1], tuple((row[-1] or "").encode().split()))
        for row in actual.elements()
    )
    assert tokenized == expected_word_dedup(rows, width)


def test_frequent_window_is_emitted_only_twice_per_batch():
    batch = pa.record_batch({"key": range(500), "text": [PASSAGE] * 500})
    known_repeats, candidates = _hash_windows([batch], width=35, n_buckets=8)
    assert len(candidates["hash"].flatten()) == 2 * (70 - 34)
    assert len(known_repeats["hash"].flatten()) == 498 and known_repeats.num_rows == 8


@pytest.mark.parametrize(
    "rows, length, passes, bucket_suffixes",
    [
        (sample_rows(), 200, 2, 25_000),
        (sample_rows(), 9, 1, 100),
        (sample_rows() + edge_case_rows(), 60, 3, 40),
    ],
)
def test_repeated_strings_match_brute_force(
    spark, rows, length, passes, bucket_suffixes
):
    cleaned_df = remove_repeated_strings(
        documents(spark, rows), length, passes=passes, bucket_suffixes=bucket_suffixes
    )
    assert row_multiset(
        cleaned_df, "doc_id", "n_bytes", "n_removed", "spans", "kept_bytes"
    ) == expected_byte_dedup(rows, length)


def test_partial_utf8_characters_are_dropped_from_kept_text(spark):
    cleaned_df = remove_repeated_strings(
        documents(spark, [(1, f"aé{PASSAGE}éb"), (2, f"c©{PASSAGE}êd")])
    )
    assert row_multiset(cleaned_df, "kept_text", "kept_bytes") == Counter(
        [("ab", b"a\xc3\xa9b"), ("cd", b"c\xc2\xaad")]
    )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab\0", max_size=70), min_size=1, max_size=6),
    st.integers(1, 18),
    st.lists(st.text("ab\0", min_size=1, max_size=12), max_size=12),
)
def test_finds_matches_across_bucket_boundaries_for_any_splitters(
    texts, length, splitters
):
    texts = [*texts, texts[0][3:] + texts[-1][:20]]
    frequency = np.random.default_rng(0).integers(3, size=2**20, dtype=np.uint8)
    layout = repeated_strings._BucketLayout(
        length, (length + 1) // 2, frequency, np.unique(np.array(splitters, "S48")), 2
    )
    actual = [set() for _ in texts]
    routed_batches = list(
        layout.route([pa.record_batch({"key": range(len(texts)), "text": texts})], 0, 1)
    )
    for bucket in {
        bucket for batch in routed_batches for bucket in batch["bucket"].to_pylist()
    }:
        bucket_batches = (
            batch.filter(batch["bucket"].to_numpy() == bucket)
            for batch in routed_batches
        )
        for row in pa.Table.from_batches(
            repeated_strings._make_bucket_sorter(length)(bucket_batches)
        ).to_pylist():
            actual[row["key"]].update(range(row["start"], row["end"]))
    assert actual == find_repeated_positions([text.encode() for text in texts], length)


def test_line_shared_by_all_documents_does_not_skew_buckets(spark):
    rows = [
        (n, f"{random_text(n, 20 + n % 60)} {PASSAGE[:150]} {random_text(-n, 40)}")
        for n in range(10, 8010)
    ]
    docs_df = documents(spark, rows)
    layout = repeated_strings._plan_layout(
        select_keyed_texts(docs_df, docs_df.doc_id, "text"), 200, 1, 500
    )
    batch = pa.record_batch(dict(zip(("key", "text"), map(list, zip(*rows)))))
    bucket_sizes = np.bincount(
        pa.Table.from_batches(layout.route([batch], 0, 1))["bucket"].to_numpy()
    )
    assert len(bucket_sizes) > 50 and bucket_sizes.max() < 1500


def test_multikey_quicksort_matches_builtin_sort():
    rng = random.Random(0)
    for n_rows in (0, 1, 2, 500):
        rows = [
            [rng.choice((0, 1, 2**64 - 1)) for _ in range(5)] for _ in range(n_rows)
        ]
        assert [
            rows[i]
            for i in multikey_quicksort(np.array(rows, np.uint64).reshape(-1, 5))
        ] == sorted(rows)


@pytest.mark.parametrize("remove", [remove_repeated_windows, remove_repeated_strings])
def test_preserves_texts_without_repeats_and_other_columns(spark, remove):
    rows = [(1, None), (2, ""), (3, "  two\n words ")]
    cleaned_df = remove(with_clashing_columns(documents(spark, rows)))
    expected = Counter((*row, 0, "mine", "mine", "mine") for row in rows)
    assert (
        row_multiset(
            cleaned_df, "doc_id", "kept_text", "n_removed", "key", "intervals", "result"
        )
        == expected
    )
    assert remove(documents(spark, [])).collect() == []
