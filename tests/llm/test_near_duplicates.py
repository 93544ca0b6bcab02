"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    row_multiset,
    documents,
    apply_random_edits,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from wattloom.llm.arrays import splitmix64
from wattloom.llm.components import connected_components
from wattloom.llm.min_max_hash import SimilarityConfig, compute_signatures
from wattloom.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from wattloom.llm.scratch import ScratchDir
from wattloom.sources.staging import create_df_from_rows


def sample_rows() -> list[tuple[int, str]]:
    texts = [apply_random_edits(random_text(1, 150), n, n % 12) for n in range(60)]
    chain = [random_text(2, 100)]
    for step in range(15):
        chain.append(apply_random_edits(chain[-1], step, 3))
    texts += [
        *chain,
        *[random_text(3, 40)] * 20,
        *(random_text(100 + n, 30) for n in range(20)),
        "One",
        "one ",
        "É",
        "é",
    ]
    # With two-word shingles, the first pair has a Jaccard similarity of exactly 0.8 and the second is just below it.
    texts += ["a b c d e f", "a b c d e", "g h i j k", "g h i j"]
    return list(zip(random.Random(0).sample(range(800), len(texts)), texts))


def expected_groups(rows, width: int) -> Counter:
    shingle_sets = []
    for _, text in rows:
        words = tuple((text or "").encode().lower().split())
        shingle_sets.append(
            {
                words[start : start + width]
                for start in range(max(len(words) - width + 1, bool(words)))
            }
        )
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        n_common = len(shingle_sets[i] & shingle_sets[j])
        if n_common and 100 * n_common >= 80 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - n_common
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    expected = Counter()
    for (doc_id, _), shingles, doc_label in zip(rows, shingle_sets, labels):
        min_id = min(
            (
                member_id
                for (member_id, _), label in zip(rows, labels)
                if label == doc_label and member_id is not None
            ),
            default=None,
        )
        expected[doc_id, len(shingles), min_id, doc_id == min_id] += 1
    return expected


@pytest.mark.parametrize(
    "rows, width, block_shingles",
    [
        (sample_rows(), 2, 2**17),
        (sample_rows(), 2, 200),
        (sample_rows() + edge_case_rows(), 5, 900),
    ],
)
def test_groups_match_brute_force_for_any_tile_size(spark, rows, width, block_shingles):
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(width), block_shingles=block_shingles
    )
    assert row_multiset(
        groups_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == expected_groups(rows, width)


def test_finds_near_duplicates_among_templated_documents(spark):
    """Suffixes use a small vocabulary and vary in length, so some pairs barely reach the similarity threshold."""
    rng = random.Random(1)
    template = random_text(4, 70)
    suffixes = [rng.choices("abcdefghijkl", k=rng.randint(11, 18)) for _ in range(150)]
    rows = [
        (n, " ".join([template, *words]))
        for n, words in enumerate(sorted(suffixes, key=len, reverse=True))
    ]
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(2), block_shingles=900
    )
    expected = expected_groups(rows, 2)
    assert (
        row_multiset(groups_df, "doc_id", "n_shingles", "component_id", "kept")
        == expected
    )
    assert 20 < sum(is_kept for *_, is_kept in expected) < 130


def test_tile_row_count_scales_linearly_with_templated_documents(spark, monkeypatch):
    original_store = ScratchDir.store
    tile_row_counts = Counter()
    template = " ".join(f"t{i}" for i in range(200))

    def store_spy(scratch, df):
        stored_df = original_store(scratch, df)
        tile_row_counts[n_docs] += stored_df.count() if "tile" in df.columns else 0
        return stored_df

    monkeypatch.setattr(ScratchDir, "store", store_spy)
    for n_docs in (2000, 8000):
        rows = [
            (n, " ".join([template, *(f"d{n}w{i}" for i in range(35))]))
            for n in range(n_docs)
        ]
        assert (
            find_near_duplicate_groups(documents(spark, rows), SimilarityConfig(2))
            .where("kept")
            .count()
            == n_docs
        )
    assert (
        tile_row_counts[8000] <= 5 * tile_row_counts[2000]
        and tile_row_counts[8000] < 30 * 8000
    )


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    text = random_text(1, 200)
    expected_rows = [
        (3, apply_random_edits(text, 1, 1)),
        (4, None),
        (5, None),
        (6, ""),
        (7, random_text(2, 50)),
        (None, random_text(3, 50)),
    ]
    docs_df = with_clashing_columns(
        documents(
            spark,
            [
                *expected_rows,
                (8, text),
                (None, text),
                expected_rows[0],
                expected_rows[4],
            ],
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert row_multiset(deduplicated_df, "doc_id", "text", "key", "copy") == Counter(
        (*row, "mine", "mine") for row in expected_rows
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    matches = []
    for trial in range(200):
        hashes = splitmix64(np.arange(1000 * trial, 1000 * trial + 50))
        signature_a, signature_b = compute_signatures(
            np.concatenate([hashes[:45], hashes[5:]]), np.array([0, 45]), 138
        )
        matches.append(signature_a == signature_b)
    assert np.reshape(matches, (200, 2, 138)).mean(axis=(0, 2)) == pytest.approx(
        [0.8, 0.8], abs=0.01
    )
    assert np.reshape(matches, (200, -1, 6)).all(axis=2).mean() == pytest.approx(
        0.8**6, abs=0.02
    )
    assert (1 - 0.8**6) ** (2 * SimilarityConfig().n_permutations // 6) <= 1e-6


def test_connected_components_on_long_path_and_large_star(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (5000, n) for n in range(1000, 3000)
    ]
    with ScratchDir(spark) as scratch:
        roots = dict(
            connected_components(
                create_df_from_rows(spark, edges, "node long, root long"), scratch
            ).collect()
        )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(1001, 3000), 5000], 1000
    )
