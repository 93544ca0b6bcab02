"""Local and distributed dense square matrices, and least-squares solvers based on Gram matrices.

A matrix up to `MAX_DIRECT_WIDTH` is held in memory. A larger one is stored as a DataFrame of tiles up to half that
width, so no process holds more than a few tiles and vectors. Both implement the same interface and share one solver.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, lit, spark_partition_id

from wattloom.models import tile_kernels as kernels
from wattloom.models.variables import CONSTANT, FIRST_FEATURE, NOISE_THRESHOLD, TARGET
from wattloom.models.weights import SolverAccuracy
from wattloom.session import MAX_DIRECT_WIDTH
from wattloom.sources.staging import stage

# A feature is treated as linearly dependent if the others leave less than this fraction of its variance unexplained.
RANK_TOLERANCE = 1e-10
# Maximum correlation between a solution's residual and any feature, derived from the error RANK_TOLERANCE allows.
SWEEP_TOLERANCE = 10 * math.sqrt(RANK_TOLERANCE)

_TILE_SCHEMA = "i int, j int, cells binary"
# Partial sums are aggregated in two stages, first into this many buckets, so that no single task reads them all.
_FAN_IN = 32


class SquareMatrix(ABC):
    size: int

    @abstractmethod
    def diagonal(self) -> np.ndarray: ...

    @abstractmethod
    def times(self, vectors: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector, or by a few vectors stacked as columns."""

    @abstractmethod
    def squared(self) -> Self:
        """Return the Gram matrix A.T @ A."""

    @abstractmethod
    def swept(
        self, free_mask: np.ndarray, tolerance: float = RANK_TOLERANCE
    ) -> tuple[Self, np.ndarray]:
        """Sweep a symmetric, unit-diagonal matrix on a maximal linearly independent subset K of the free variables.

        A[K, K] becomes its negated inverse, and A[K, j] becomes the coefficients from regressing any other
        variable j on K (Goodnight, 1979). Returns the swept matrix and K as a boolean mask.
        """

    @abstractmethod
    def _mapped(self, kernel: Callable) -> Self: ...

    def rescaled(
        self,
        left: ArrayLike = 1,
        right: ArrayLike = 1,
        less: ArrayLike = 0,
        plus: ArrayLike = 0,
    ) -> Self:
        """Return diag(left) @ (A - outer(less, less)) @ diag(right) + diag(plus)."""
        return self._mapped(
            kernels.Rescaling(
                *(
                    np.zeros(self.size) + operand
                    for operand in (left, right, less, plus)
                )
            )
        )

    def columns(self, positions: ArrayLike) -> np.ndarray:
        return self.times(np.equal.outer(np.arange(self.size), positions).astype(float))


@dataclass(frozen=True, eq=False)
class LocalMatrix(SquareMatrix):
    cells: np.ndarray

    @property
    def size(self) -> int:
        return len(self.cells)

    def diagonal(self) -> np.ndarray:
        return np.diag(self.cells)

    def times(self, vectors: np.ndarray) -> np.ndarray:
        return self.cells @ vectors

    def squared(self) -> LocalMatrix:
        return LocalMatrix(self.cells.T @ self.cells)

    def swept(
        self, free_mask: np.ndarray, tolerance: float = RANK_TOLERANCE
    ) -> tuple[LocalMatrix, np.ndarray]:
        sweep = kernels.Sweep.of(0, self.cells, free_mask, tolerance)
        return LocalMatrix(sweep(0, 0, [(self.cells,)] * 3)), np.isin(
            np.arange(self.size), sweep.chosen
        )

    def _mapped(self, kernel: Callable) -> LocalMatrix:
        return LocalMatrix(kernel(0, 0, [(self.cells,)]))


@dataclass(frozen=True, eq=False)
class TiledMatrix(SquareMatrix):
    """Distributed block matrix. `tiles` holds the `cells` of every tile (`i`, `j`); edge tiles are zero-padded."""

    tiles: DataFrame
    size: int
    tile: int

    @property
    def _every(self) -> str:
        return f"explode(sequence(0, {(self.size - 1) // self.tile}))"

    def diagonal(self) -> np.ndarray:
        blocks_df = _combine_per_tile(
            self.tiles.where("i = j"),
            self.tile,
            lambda i, j, rows: np.diag(next(rows)[0]),
        )
        return self._collected(blocks_df, ())

    def times(self, vectors: np.ndarray) -> np.ndarray:
        vectors_bc = self.tiles.sparkSession.sparkContext.broadcast(vectors)
        products_df = _combine_per_tile(
            self.tiles, self.tile, partial(kernels.times_vectors, vectors_bc)
        ).withColumn("j", lit(0))
        return self._collected(
            _shuffle_and_combine(products_df, 1, kernels.sum_of_tiles),
            vectors.shape[1:],
        )

    def squared(self) -> TiledMatrix:
        left_df = self.tiles.selectExpr(
            "i AS k", "j AS i", f"{self._every} AS j", "cells AS left"
        )
        right_df = self.tiles.selectExpr(
            "i AS k", f"{self._every} AS i", "j", "cells AS right"
        )
        pairs_df = (
            left_df.where("i <= j")
            .join(right_df.where("i <= j").hint("merge"), ["k", "i", "j"])
            .drop("k")
        )
        return _from_upper_triangle(
            _shuffle_and_combine(pairs_df, self.tile, kernels.sum_of_products),
            self.size,
            self.tile,
        )

    def swept(
        self, free_mask: np.ndarray, tolerance: float = RANK_TOLERANCE
    ) -> tuple[TiledMatrix, np.ndarray]:
        """Sweep one diagonal tile at a time: factor it on the driver, then replicate its block row to all tiles."""
        tiles_df = stage(self.tiles).table
        pivot_mask = np.zeros(self.size, bool)
        for k in np.unique(np.flatnonzero(free_mask) // self.tile).tolist():
            pivot_tile = np.frombuffer(
                tiles_df.where(f"i = {k} AND j = {k}").collect()[0]["cells"]
            ).reshape(-1, self.tile)
            sweep = kernels.Sweep.of(
                k, pivot_tile, kernels.piece(free_mask, k, self.tile), tolerance
            )
            pivot_mask[k * self.tile + sweep.chosen] = True
            if len(sweep.chosen):
                left_df = tiles_df.where(f"i = {k}").selectExpr(
                    "j", self._every, "cells", "1"
                )
                right_df = tiles_df.where(f"i = {k}").selectExpr(
                    self._every, "j", "cells", "2"
                )
                operands_df = (
                    tiles_df.withColumn("role", lit(0)).union(left_df).union(right_df)
                )
                tiles_df = stage(
                    _shuffle_and_combine(operands_df, self.tile, sweep, order=["role"])
                ).table
        return replace(self, tiles=tiles_df), pivot_mask

    def _mapped(self, kernel: Callable) -> TiledMatrix:
        return replace(self, tiles=_combine_per_tile(self.tiles, self.tile, kernel))

    def _collected(self, blocks_df: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
        buffer = b"".join(cells for _, _, cells in sorted(blocks_df.collect()))
        return np.frombuffer(buffer).reshape(-1, *shape)[: self.size]


def _tile_width(spark: SparkSession, size: int) -> int:
    max_width = MAX_DIRECT_WIDTH.of(spark)
    return (
        size
        if size <= max_width
        else math.ceil(size / math.ceil(2 * size / max(max_width, 2)))
    )


def _combine_per_tile(df: DataFrame, width: int, combine: Callable) -> DataFrame:
    return df.mapInArrow(
        partial(kernels.per_place, width=width, combine=combine), _TILE_SCHEMA
    )


def _shuffle_and_combine(
    df: DataFrame,
    width: int,
    combine: Callable,
    order: Sequence[str] = (),
    n_lots: int = 1,
) -> DataFrame:
    """Repartition by tile key, salted with the partition ID modulo `n_lots`, and stream the rows through `combine`."""
    salted_df = df.withColumn("lot", spark_partition_id() % n_lots).repartition(
        "i", "j", "lot"
    )
    return _combine_per_tile(
        salted_df.sortWithinPartitions("i", "j", *order).drop("lot", *order),
        width,
        combine,
    )


def _from_upper_triangle(tiles_df: DataFrame, size: int, tile: int) -> SquareMatrix:
    if tile < size:
        return TiledMatrix(
            stage(
                tiles_df.mapInArrow(partial(kernels.mirrored, tile=tile), _TILE_SCHEMA)
            ).table,
            size,
            tile,
        )
    return LocalMatrix(
        np.frombuffer(tiles_df.collect()[0]["cells"]).reshape(size, size)
    )


def gram_from_rows(df: DataFrame, origin: np.ndarray) -> SquareMatrix:
    """Sum outer(x - origin, x - origin) over the rows x of a non-empty DataFrame with a single array column.

    Up to `MAX_DIRECT_WIDTH`, each task aggregates its own partition. Above it, column panels are sent to the tiles
    they contribute to, so the data is shuffled about once per column of tiles.
    """
    spark = df.sparkSession
    tile = _tile_width(spark, len(origin))
    split_panels = partial(kernels.panel_pairs, origin=origin, tile=tile)
    n_tiles = math.ceil(len(origin) / tile)
    if n_tiles == 1:
        sum_products = partial(
            kernels.per_place, width=tile, combine=kernels.sum_of_products
        )
        sums_df = df.mapInArrow(
            lambda batches: sum_products(split_panels(batches)), _TILE_SCHEMA
        )
    else:
        n_lots = math.ceil(
            8 * int(spark.conf.get("spark.sql.shuffle.partitions")) / n_tiles**2
        )
        pairs_df = df.mapInArrow(
            split_panels, "i int, j int, left binary, right binary"
        )
        sums_df = _shuffle_and_combine(
            pairs_df, tile, kernels.sum_of_products, n_lots=n_lots
        )
    for n_lots in (_FAN_IN, 1):
        sums_df = _shuffle_and_combine(
            sums_df, tile, kernels.sum_of_tiles, n_lots=n_lots
        )
    return _from_upper_triangle(sums_df, len(origin), tile)


def gram_from_entries(entries_df: DataFrame, size: int) -> SquareMatrix:
    """Build a symmetric matrix from the non-zero (`i`, `j`, `total`) entries of its upper triangle."""
    spark = entries_df.sparkSession
    tile = _tile_width(spark, size)
    placeholders_df = spark.range(0, size, tile).selectExpr(
        "id", f"explode(sequence(id, {size - 1}, {tile}))", "0D"
    )
    mirrored_df = entries_df.where(f"i < j AND i DIV {tile} = j DIV {tile}").select(
        "j", "i", "total"
    )
    tile_key_exprs = (f"CAST({axis} DIV {tile} AS INT) AS {axis}" for axis in "ij")
    cells_df = (
        entries_df.select("i", "j", "total").union(mirrored_df).union(placeholders_df)
    )
    cells_df = cells_df.selectExpr(
        *tile_key_exprs,
        f"struct(i % {tile} * {tile} + j % {tile} AS position, total) AS cell",
    )
    sparse_tiles_df = cells_df.groupBy("i", "j").agg(
        collect_list("cell").alias("cells")
    )
    sparse_tiles_df = sparse_tiles_df.select("i", "j", "cells.position", "cells.total")
    tiles_df = sparse_tiles_df.mapInArrow(
        partial(kernels.filled, tile=tile), _TILE_SCHEMA
    )
    return _from_upper_triangle(tiles_df, size, tile)


def varying_features(gram: SquareMatrix) -> np.ndarray:
    """Return a mask of the non-constant features, given the Gram matrix of the constant, label and features."""
    totals = gram.columns(CONSTANT)
    squares = gram.diagonal()
    return (squares - totals**2 / totals[CONSTANT] > NOISE_THRESHOLD * squares) & (
        np.arange(gram.size) >= FIRST_FEATURE
    )


def solve_ridge_from_sums(
    gram: SquareMatrix, penalty: float
) -> tuple[float, np.ndarray, SolverAccuracy]:
    """Return the ridge intercept, weights and accuracy, using the minimum-norm weights if they are not unique."""
    totals = gram.columns(CONSTANT)
    scatter = gram.rescaled(less=totals / math.sqrt(totals[CONSTANT]))
    weights, accuracy = solve_min_norm_weights(scatter, varying_features(gram), penalty)
    return (
        float(totals[TARGET] - totals @ weights) / totals[CONSTANT],
        weights[FIRST_FEATURE:],
        accuracy,
    )


def solve_min_norm_weights(
    scatter: SquareMatrix, free_mask: np.ndarray, penalty: float
) -> tuple[np.ndarray, SolverAccuracy]:
    """Solve for the minimum-norm ridge weights of the variables in `free_mask`.

    A sweep yields weights w for the independent features and expresses the dependent ones as linear combinations C
    of those. Assigning weights z to the dependent features leaves the fit unchanged if w becomes w - Cz, and
    minimising |w - Cz|^2 + |z|^2 is itself a ridge problem.
    """
    scale = 1 / np.sqrt(np.where(free_mask, scatter.diagonal() + penalty, 1))
    swept, independent_mask = scatter.rescaled(
        scale, scale, plus=penalty * scale**2
    ).swept(free_mask)
    dependent_mask = free_mask & ~independent_mask
    label_mask = np.arange(scatter.size) == TARGET
    coefficients = swept.rescaled(
        independent_mask * scale, (dependent_mask | label_mask) / scale
    )
    dependent_weights = (
        solve_min_norm_weights(coefficients.squared(), dependent_mask, 1.0)[0]
        if dependent_mask.any()
        else 0.0
    )
    weights = coefficients.times(label_mask - dependent_weights) + dependent_weights

    lhs, rhs = scatter.times(np.column_stack([weights, label_mask])).T
    residual_norm = np.linalg.norm(
        free_mask * scale * (lhs + penalty * weights - rhs), np.inf
    )
    error = float(residual_norm / math.sqrt(rhs[TARGET])) if rhs[TARGET] > 0 else 0.0
    return weights, SolverAccuracy("sweep", 1, error, SWEEP_TOLERANCE).required()
