"""Exact top-k search by integer inner product, using a bit-sliced index.

The index is a table of blocks of a few thousand rows each. A block stores each quantised component as bit slices, at
about a quarter of the size of the floats. Each task computes the weighted sum of the slices for every query, selects
each block's top k from the bit-sliced scores, and merges the results across its blocks. Only these candidates are
shuffled, never the index.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, zeroifnull

from wattloom.llm.arrays import flatten_lists, segment_ids
from wattloom.llm.bit_slices import (
    BITS_PER_WORD,
    add_bitmaps,
    pack_bitmap,
    to_bit_slices,
    top_k_rows,
    gather_values,
)
from wattloom.llm.scratch import ScratchDir, materialize_result
from wattloom.operators.ranks import with_bounded_running_counts
from wattloom.sources.files import Files

BROADCAST_COMPONENTS = 2**21

_BLOCK_SCHEMA = "ids array<long>, lows array<long>, slices binary"
_MATCH_SCHEMA = "query int, query_id long, id long, score long"
_COMPONENTS_PER_BLOCK = 2**18
# Bitmap words per pass, across a batch of queries. Sized so that the bitmaps stay in the CPU cache while being summed.
_WORDS_PER_PASS = 2**12
_NO_SCORE = np.iinfo(np.int64).min


@dataclass(frozen=True)
class BitSlicedIndex:
    """An index of vectors with each component x quantised to the integer floor(`scale` * x).

    Rows with a null id, a null vector, or a null or non-finite component are ignored in both indexing and querying.
    Vectors may have any length and missing components count as 0, so an empty vector scores 0 against all others.
    Rows are not deduplicated. A vector large enough for its scores to overflow 64 bits raises an error.
    """

    blocks: DataFrame
    scale: float

    @classmethod
    def build(
        cls,
        df: DataFrame,
        scale: float = 256,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> BitSlicedIndex:
        """Build the index in a single scan, without a shuffle."""
        vectors = _select_vectors(df, id_col, vector_col)
        return cls(
            materialize_result(
                vectors.mapInArrow(
                    partial(_build_index_blocks, scale=scale), _BLOCK_SCHEMA
                )
            ),
            scale,
        )

    def save(self, path: str) -> None:
        self.blocks.write.parquet(f"{path}/blocks")
        Files(self.blocks.sparkSession).write_json(
            f"{path}/index.json", {"scale": self.scale}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BitSlicedIndex:
        return cls(
            spark.read.parquet(f"{path}/blocks"),
            **Files(spark).read_json(f"{path}/index.json"),
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        skip_own: bool = True,
        broadcast_components: int = BROADCAST_COMPONENTS,
    ) -> DataFrame:
        """Return up to `k` top matches for each query row, as `query_id`, `rank`, `id` and `score`.

        Ranks start at 1, and ties go to the smaller id. With `skip_own`, rows with the same id as the query are
        excluded. The result is empty if there are no queries or no indexed rows.

        Queries are broadcast in blocks of at most `broadcast_components` values plus one vector. Each block requires
        one scan of the index.
        """
        if k < 1:
            raise ValueError("k must be positive")
        spark = queries.sparkSession
        with ScratchDir(spark) as scratch:
            blocks = _split_query_blocks(
                _select_vectors(queries, id_col, vector_col),
                k,
                broadcast_components,
                scratch,
            )
            return ScratchDir(spark).store_all(self._answers(blocks, k, skip_own))

    def _answers(
        self, query_blocks: Iterable[DataFrame], k: int, skip_own: bool
    ) -> Iterator[DataFrame]:
        rank = row_number().over(
            Window.partitionBy("query").orderBy(desc("score"), "id")
        )
        for queries in query_blocks:
            batches = queries.toArrow().combine_chunks().to_batches()
            bc_queries = queries.sparkSession.sparkContext.broadcast(
                list(_quantise_vectors(batches, self.scale))
            )
            matches = self.blocks.mapInArrow(
                partial(_search_blocks, queries=bc_queries, k=k, skip_own=skip_own),
                _MATCH_SCHEMA,
            )
            yield matches.select("query_id", rank.alias("rank"), "id", "score").where(
                col("rank") <= k
            )
            bc_queries.destroy()


def _select_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    columns = col(id_col).cast("long").alias("id"), col(vector_col).cast(
        "array<double>"
    ).alias("vector")
    return df.select(*columns).dropna()


def _split_query_blocks(
    queries: DataFrame, k: int, limit: int, scratch: ScratchDir
) -> Iterator[DataFrame]:
    """Split the queries into blocks wherever the running total of vector size plus `k` crosses a multiple of `limit`.

    Queries are written in that order, so reading one block skips the other blocks' files.
    """
    size_exprs = (
        "monotonically_increasing_id() AS number",
        f"size(vector) + {k} AS n_numbers",
        "0 AS everything",
    )
    with_sizes = scratch.store(queries.selectExpr("*", *size_exprs))
    n_queries, total = with_sizes.agg(
        count("*"), zeroifnull(F.sum("n_numbers"))
    ).first()
    if total <= limit:
        yield with_sizes
    else:
        with_offsets = scratch.store(
            with_bounded_running_counts(
                with_sizes, n_queries, ["everything"], ["number"], "n_numbers"
            )
        )
        yield from (
            with_offsets.where(col("n_before").between(low, low + limit - 1))
            for low in range(0, total, limit)
        )


def _quantise_vectors(
    batches: Iterable[pa.RecordBatch], scale: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ids and quantised matrices of the valid vectors, bucketed by length to limit zero padding."""
    for batch in batches:
        offsets, values = flatten_lists(batch["vector"])
        values = values.to_numpy(zero_copy_only=False)
        row_idx = segment_ids(offsets)
        lengths = np.diff(offsets)
        is_valid = np.bincount(row_idx, ~np.isfinite(values), len(lengths)) == 0
        buckets = np.where(is_valid, np.frexp(lengths)[1], -1)
        for mask in (buckets == bucket for bucket in np.unique(buckets[is_valid])):
            matrix = np.zeros((mask.sum(), max(lengths[mask].max(), 1)))
            matrix[np.arange(matrix.shape[1]) < lengths[mask, None]] = np.floor(
                scale * values[mask[row_idx]]
            )
            if (np.linalg.norm(matrix, axis=1) > 2**31).any():
                raise ValueError(
                    "a vector is too large for scores of 64 bits; choose a smaller scale"
                )
            yield batch["id"].to_numpy()[mask], matrix.astype(np.int64)


def _build_index_blocks(
    batches: Iterable[pa.RecordBatch], scale: float
) -> Iterator[pa.RecordBatch]:
    """Yield index blocks with rows sorted by id and each component stored as an offset from its block minimum."""
    for ids, matrix in _quantise_vectors(batches, scale):
        n_blocks = min(
            math.ceil(matrix.size / _COMPONENTS_PER_BLOCK),
            math.ceil(len(ids) / BITS_PER_WORD),
        )
        for rows in np.array_split(np.argsort(ids, kind="stable"), n_blocks):
            lows = matrix[rows].min(axis=0)
            slices = to_bit_slices(np.ascontiguousarray((matrix[rows] - lows).T))
            yield pa.record_batch(
                {"ids": [ids[rows]], "lows": [lows], "slices": [slices.tobytes()]}
            )


class _IndexBlock:
    """One index block, with lookup tables sized for about `n_queries` queries.

    A weighted sum decomposes into one plain sum per weight bit, over the components whose weight has that bit set.
    Components are therefore split into small groups, and each group's subset sums are precomputed for all queries.
    """

    def __init__(
        self, ids: np.ndarray, lows: np.ndarray, packed: pa.Buffer, n_queries: int
    ):
        self.ids = ids
        self.lows = lows
        self.rows = pack_bitmap(np.ones(len(ids), bool))
        self.group = min(
            max(n_queries.bit_length() - 3, 1), 8 if len(lows) <= _WORDS_PER_PASS else 1
        )
        slices = np.frombuffer(packed, "<u8").reshape(-1, len(lows), len(self.rows))
        slices = np.pad(slices, [(0, 0), (0, -len(lows) % self.group), (0, 0)])
        grouped = slices.reshape(len(slices), -1, self.group, 1, len(self.rows))
        subsets = np.arange(2**self.group, dtype=np.uint64)[:, None]
        self.subset_sums = add_bitmaps(
            (bit_pos, grouped[bit_pos, :, i] * (subsets >> i & 1))
            for bit_pos in range(len(slices))
            for i in range(self.group)
        )

    def best(
        self, query_ids: np.ndarray, weights: np.ndarray, k: int, skip_own: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the scores and ids of each query's top `k` rows, unsorted."""
        eligible = np.tile(self.rows, (len(weights), 1))
        if skip_own:
            in_range = np.flatnonzero(
                (self.ids[0] <= query_ids) & (query_ids <= self.ids[-1])
            )
            eligible[in_range] = pack_bitmap(self.ids != query_ids[in_range, None])
        sums, offsets = self._weighted_sums(weights[:, : len(self.lows)])
        rows = top_k_rows(sums, eligible, min(k, len(self.ids)))
        return (
            np.where(rows < 0, _NO_SCORE, gather_values(sums, rows) + offsets[:, None]),
            self.ids[rows],
        )

    def _weighted_sums(
        self, weights: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return each query's bit-sliced sums and the constant offset to add to them to get the scores.

        The sign bit of a two's complement weight counts negatively, so its subset sums are added with inverted bits.
        """
        n_groups = len(self.subset_sums[0])
        sign_bit = int(np.maximum(weights, ~weights).max()).bit_length()
        grouped = np.pad(
            weights, [(0, 0), (0, n_groups * self.group - weights.shape[1])]
        )
        grouped = grouped.reshape(len(weights), n_groups, self.group)

        def iter_addends() -> Iterator[tuple[int, np.ndarray]]:
            for bit in range(sign_bit + 1):
                for group, subsets in enumerate(
                    ((grouped >> bit & 1) @ (1 << np.arange(self.group))).T
                ):
                    for bit_pos, sums in enumerate(self.subset_sums, bit):
                        bitmap = sums[group].take(subsets, axis=0)
                        yield bit_pos, ~bitmap if bit == sign_bit else bitmap

        bias = (n_groups * (2 ** len(self.subset_sums) - 1) << sign_bit) % 2**64
        return add_bitmaps(iter_addends()), weights @ self.lows[
            : weights.shape[1]
        ] - np.uint64(bias).view(np.int64)


def _search_blocks(
    batches: Iterable[pa.RecordBatch], queries: Broadcast, k: int, skip_own: bool
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top `k` rows across all index blocks in one partition."""
    query_ids = np.concatenate(
        [np.empty(0, np.int64), *(ids for ids, _ in queries.value)]
    )
    scores, ids = np.full((2, len(query_ids), k), _NO_SCORE)
    for row_ids, lows, packed in (
        row for batch in batches for row in zip(*batch.columns)
    ):
        block = _IndexBlock(
            row_ids.values.to_numpy(),
            lows.values.to_numpy(),
            packed.as_buffer(),
            len(query_ids),
        )
        step, end = max(_WORDS_PER_PASS // len(block.rows), 1), 0
        for weights in (
            matrix[i : i + step]
            for _, matrix in queries.value
            for i in range(0, len(matrix), step)
        ):
            query_slice = slice(end, end := end + len(weights))
            new_scores, new_ids = block.best(
                query_ids[query_slice], weights, k, skip_own
            )
            merged = np.hstack([scores[query_slice], new_scores]), np.hstack(
                [ids[query_slice], new_ids]
            )
            order = np.lexsort((merged[1], ~merged[0]))[:, :k]
            scores[query_slice], ids[query_slice] = (
                np.take_along_axis(values, order, axis=1) for values in merged
            )
    query_idx, rank_idx = np.nonzero(scores != _NO_SCORE)
    columns = [
        query_idx.astype(np.int32),
        query_ids[query_idx],
        ids[query_idx, rank_idx],
        scores[query_idx, rank_idx],
    ]
    yield pa.record_batch(columns, ["query", "query_id", "id", "score"])
