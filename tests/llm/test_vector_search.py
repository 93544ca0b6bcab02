"""Test bit-sliced arithmetic against integer arithmetic, and top-k search against brute-force inner products."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import row_multiset, with_clashing_columns
from tests.support.limits import TINY_LIMITS_CONF, settings
from wattloom.llm.bit_slices import (
    add_bitmaps,
    pack_bitmap,
    to_bit_slices,
    top_k_rows,
    gather_values,
)
from wattloom.llm.scratch import ScratchDir
from wattloom.llm.vector_search import BitSlicedIndex, _split_query_blocks
from wattloom.sources.staging import create_df_from_rows

EDGE_CASE_VECTORS = [
    (1000, None),
    (1001, []),
    (1002, [0.5, None]),
    (1003, [math.nan, 1.0]),
    (1004, [-math.inf]),
    (None, [9.0] * 11),
    (1005, [0.0] * 11),
    (1006, [-1e-9] * 11),
    (1007, [0.01] * 5000),
    (1008, [4e6, -5e6]),
    (1009, [0.3] * 11),
    (1009, [0.3] * 11),
    (1009, [-0.3] * 9),
    (2**63 - 1, [0.3] * 11),
    (-(2**63), [0.3] * 11),
]


def make_vectors_df(spark, rows):
    df = create_df_from_rows(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(3)
    return with_clashing_columns(df).withColumns(
        dict.fromkeys(("id", "vector", "number"), df["vec_id"] % 2)
    )


def random_rows(n_rows: int, stddev: float) -> list[tuple]:
    vectors = np.random.default_rng(0).normal(scale=stddev, size=(n_rows, 11))
    vectors[::3] = vectors[0]
    return list(enumerate(vectors.tolist()))


def brute_force_knn(rows, queries, k: int, skip_own: bool = True) -> Counter:
    def quantize(records) -> list[tuple]:
        valid_records = (
            (vec_id, vector)
            for vec_id, vector in records
            if None not in (vec_id, vector)
            and all(x is not None and math.isfinite(x) for x in vector)
        )
        return [
            (vec_id, [math.floor(256 * x) for x in vector])
            for vec_id, vector in valid_records
        ]

    expected, rows = Counter(), quantize(rows)
    for query_id, query in quantize(queries):
        scored = (
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id or not skip_own
        )
        expected.update(
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        )
    return expected


def test_bit_sliced_addition_matches_integer_addition():
    columns = np.random.default_rng(1).integers(0, 2**20, size=(9, 4, 150))
    terms = (
        term
        for shift, column in enumerate(columns)
        for term in enumerate(to_bit_slices(column), 3 * shift)
    )
    expected = sum(column << 3 * shift for shift, column in enumerate(columns))
    assert (
        gather_values(add_bitmaps(terms), np.tile(np.arange(150), (4, 1))) == expected
    ).all()


@pytest.mark.parametrize("n_values", [1, 4, 1000])
def test_top_k_selects_largest_values_and_breaks_ties_by_lowest_index(n_values):
    rng = np.random.default_rng(2)
    values = rng.integers(n_values, size=(40, 200))
    eligible = rng.random((40, 200)) < np.linspace(0, 1, 40)[:, None]
    for scores, mask, top_rows in zip(
        values, eligible, top_k_rows(to_bit_slices(values), pack_bitmap(eligible), 7)
    ):
        assert sorted(top_rows[top_rows >= 0]) == sorted(
            sorted(np.flatnonzero(mask), key=lambda row: -scores[row])[:7]
        )


@pytest.mark.parametrize(
    "spread, k, broadcast_components", [(0.2, 5, 2**20), (0.004, 70, 8000)]
)
def test_search_matches_brute_force_with_ties_and_edge_cases(
    spark, spread, k, broadcast_components
):
    rows = random_rows(900, spread) + EDGE_CASE_VECTORS
    queries = rows[:900:7] + EDGE_CASE_VECTORS
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "130"}):
        index = BitSlicedIndex.build(make_vectors_df(spark, rows))
    result_df = index.search(
        make_vectors_df(spark, queries), k, broadcast_components=broadcast_components
    )
    assert row_multiset(
        result_df, "query_id", "rank", "id", "score"
    ) == brute_force_knn(rows, queries, k)


@pytest.mark.parametrize(
    "limits", [{}, TINY_LIMITS_CONF], ids=["few queries", "very many"]
)
def test_query_blocks_cover_each_query_once_within_size_limit(spark, limits):
    queries = spark.range(0, 60, 1, 3).selectExpr(
        "id % 30 AS id", "array_repeat(1D, int(id % 7)) AS vector"
    )
    with settings(spark, limits), ScratchDir(spark) as scratch:
        blocks = [
            row_multiset(block, "id", "vector")
            for block in _split_query_blocks(queries, 2, 50, scratch)
        ]
    assert sum(blocks, Counter()) == row_multiset(queries, "*")
    assert all(
        sum(len(vector) + 2 for _, vector in block.elements()) < 50 + 8
        for block in blocks
    )


def test_search_handles_query_larger_than_block_size(spark):
    rows = random_rows(2, 1.0)
    result_df = BitSlicedIndex.build(make_vectors_df(spark, rows)).search(
        make_vectors_df(spark, rows), 1, broadcast_components=8
    )
    assert row_multiset(result_df, "*") == brute_force_knn(rows, rows, 1)


def test_reloaded_index_smaller_than_k_returns_all_rows_for_external_query(
    spark, tmp_path
):
    rows = random_rows(3, 1.0)
    queries = [(0, [1.0, -2.0])]
    BitSlicedIndex.build(make_vectors_df(spark, rows)).save(str(tmp_path))
    result_df = BitSlicedIndex.load(spark, str(tmp_path)).search(
        make_vectors_df(spark, queries), skip_own=False
    )
    assert (
        row_multiset(result_df, "*")
        == brute_force_knn(rows, queries, 5, skip_own=False)
        and result_df.count() == 3
    )


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = make_vectors_df(spark, [])
    vectors_df = make_vectors_df(spark, random_rows(3, 1.0))
    assert (
        BitSlicedIndex.build(empty_df).search(vectors_df).count()
        == BitSlicedIndex.build(vectors_df).search(empty_df).count()
        == 0
    )


def test_build_rejects_vectors_that_could_overflow_scores(spark):
    with pytest.raises(Exception, match="too large"):
        BitSlicedIndex.build(make_vectors_df(spark, [(1, [1e30])]))
