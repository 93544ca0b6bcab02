"""NumPy kernels that operate on square matrix tiles inside Spark tasks.

This module is pickled by value and shipped with each task, so it must not import other wattloom modules.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement, groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_CELLS = 2**21


def _to_tile_batch(i: int, j: int, **matrices: np.ndarray) -> pa.RecordBatch:
    key_columns = {"i": pa.array([i], pa.int32()), "j": pa.array([j], pa.int32())}
    return pa.record_batch(
        key_columns
        | {name: pa.array([matrix.tobytes()]) for name, matrix in matrices.items()}
    )


def _rows(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[tuple]:
    """Yield each row's `i` and `j`, followed by its remaining columns deserialised as matrices."""
    for i, j, *buffers in (row for batch in batches for row in zip(*batch.columns)):
        yield i.as_py(), j.as_py(), *(
            np.frombuffer(buffer.as_py()).reshape(-1, width) for buffer in buffers
        )


def piece(values: np.ndarray, tile_index: int, tile: int) -> np.ndarray:
    """Return the rows of `values` for one tile, zero-padded to the tile size."""
    block = values[tile_index * tile : (tile_index + 1) * tile]
    return np.pad(block, [(0, tile - len(block))] + [(0, 0)] * (block.ndim - 1))


def panel_pairs(
    batches: Iterable[pa.RecordBatch], origin: np.ndarray, tile: int
) -> Iterator[pa.RecordBatch]:
    """Split each chunk of rows into panels one tile wide and yield a panel pair for each upper-triangle tile.

    Non-finite values are replaced with 0, then `origin` is subtracted from every row.
    """
    chunk_size = max(CHUNK_CELLS // len(origin), 1)
    n_tiles = -(-len(origin) // tile)
    for chunk in (
        batch[0][start : start + chunk_size]
        for batch in batches
        for start in range(0, batch.num_rows, chunk_size)
    ):
        values = chunk.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(origin))
        padded = np.zeros((len(values), n_tiles * tile))
        padded[:, : len(origin)] = np.where(np.isfinite(values), values, 0) - origin
        for (i, left), (j, right) in combinations_with_replacement(
            enumerate(np.hsplit(padded, n_tiles)), 2
        ):
            yield _to_tile_batch(i, j, left=left, right=right)


def per_place(
    batches: Iterable[pa.RecordBatch], width: int, combine: Callable
) -> Iterator[pa.RecordBatch]:
    """Reduce consecutive rows with the same (i, j) key to one tile by calling `combine(i, j, row_matrices)`."""
    for tile_key, rows in groupby(_rows(batches, width), lambda row: row[:2]):
        yield _to_tile_batch(
            *tile_key, cells=combine(*tile_key, (row[2:] for row in rows))
        )


def sum_of_products(i: int, j: int, pairs: Iterable[tuple]) -> np.ndarray:
    return sum(left.T @ right for left, right in pairs)


def sum_of_tiles(i: int, j: int, rows: Iterable[tuple]) -> np.ndarray:
    return sum(cells for (cells,) in rows)


def mirrored(batches: Iterable[pa.RecordBatch], tile: int) -> Iterator[pa.RecordBatch]:
    for i, j, cells in _rows(batches, tile):
        yield _to_tile_batch(i, j, cells=cells)
        if i != j:
            yield _to_tile_batch(j, i, cells=cells.T)


def filled(batches: Iterable[pa.RecordBatch], tile: int) -> Iterator[pa.RecordBatch]:
    """Build dense tiles from rows of `i`, `j`, and arrays of the positions and values of non-zero cells."""
    for i, j, positions, values in (
        row for batch in batches for row in zip(*batch.columns)
    ):
        cells = np.bincount(
            positions.values.to_numpy(), values.values.to_numpy(), tile * tile
        )
        yield _to_tile_batch(i.as_py(), j.as_py(), cells=cells)


@dataclass(frozen=True)
class Rescaling:
    """Tile kernel that maps a matrix A to diag(left) @ (A - outer(less, less)) @ diag(right) + diag(plus)."""

    left: np.ndarray
    right: np.ndarray
    less: np.ndarray
    plus: np.ndarray

    def __call__(self, i: int, j: int, rows: Iterable[tuple]) -> np.ndarray:
        ((cells,),) = rows

        def tile_outer_product(
            row_factors: np.ndarray, column_factors: np.ndarray
        ) -> np.ndarray:
            return np.outer(
                piece(row_factors, i, len(cells)), piece(column_factors, j, len(cells))
            )

        scaled = (
            cells - tile_outer_product(self.less, self.less)
        ) * tile_outer_product(self.left, self.right)
        return scaled + np.diag(piece(self.plus, i, len(cells))) if i == j else scaled


@dataclass(frozen=True)
class Sweep:
    """Sweep operator for the `chosen` pivots of tile `k`. `whitener` is the inverse of their Cholesky factor."""

    k: int
    chosen: np.ndarray
    whitener: np.ndarray

    @classmethod
    def of(
        cls, k: int, cells: np.ndarray, free_mask: np.ndarray, tolerance: float
    ) -> Sweep:
        """Run pivoted Cholesky on the free variables until no residual variance exceeds `tolerance`."""
        factor = np.zeros_like(cells)
        pivots = []
        residual_variance = np.where(free_mask, np.diag(cells), 0.0)
        while residual_variance.max() > tolerance:
            pivot = residual_variance.argmax()
            rank = len(pivots)
            factor[rank] = (
                cells[pivot] - factor[:rank, pivot] @ factor[:rank]
            ) / np.sqrt(residual_variance[pivot])
            residual_variance -= factor[rank] ** 2
            residual_variance[pivot] = 0
            pivots.append(pivot)
        return cls(
            k,
            np.array(pivots, int),
            np.linalg.inv(np.tril(factor[: len(pivots), pivots].T)),
        )

    def __call__(self, i: int, j: int, rows: Iterable[tuple]) -> np.ndarray:
        """Compute the updated tile (i, j) from the current tiles (i, j), (k, i) and (k, j)."""
        (current,), (left,), (right,) = rows
        left = self.whitener @ left[self.chosen]
        right = self.whitener @ right[self.chosen]
        cells = current - left.T @ right
        if i == self.k:
            cells[self.chosen] = self.whitener.T @ right
        if j == self.k:
            cells[:, self.chosen] = left.T @ self.whitener
        if i == j == self.k:
            cells[np.ix_(self.chosen, self.chosen)] = -self.whitener.T @ self.whitener
        return cells


def times_vectors(
    vectors: Broadcast, i: int, j: int, rows: Iterable[tuple]
) -> np.ndarray:
    ((cells,),) = rows
    return cells @ piece(vectors.value, j, len(cells))


def squared_images(
    batches: Iterable[pa.RecordBatch], matrix: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Multiply sparse (positions, values) rows by `matrix` and yield the sum of squares (`total`) per `column`."""
    totals = np.zeros(matrix.value.shape[1])
    for positions, values in (row for batch in batches for row in zip(*batch.columns)):
        totals += (
            values.values.to_numpy() @ matrix.value[positions.values.to_numpy()]
        ) ** 2
    yield pa.record_batch({"column": np.arange(len(totals)), "total": totals})
