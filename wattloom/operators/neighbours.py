"""Exact k-nearest-neighbour search in low dimensions, without comparing all pairs in a group.

Candidates are indexed in a hierarchical grid whose cell size doubles at each level. The smallest cell that
contains a query point and enough candidates gives an upper bound on the neighbour distance. A second search
then reads only the cells within that radius. Both searches are equi-joins on the cell key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, row_number

from wattloom.functions.sql_text import double_literal
from wattloom.operators.lookup import Lookup
from wattloom.sources.staging import stage, stage_with_metrics


def nearest_neighbours(
    points: DataFrame,
    id_col: str,
    group_col: str,
    axes: Sequence[str],
    is_candidate: str,
    k: int,
    min_cell_size: float = 0.25,
) -> DataFrame:
    """Find up to `k` nearest candidates in the same group for each non-candidate point.

    Returns `id_col`, `neighbour_rank`, `neighbour` (the candidate's ID) and the Euclidean `distance`. Ties are
    broken by lowest ID. `min_cell_size` is the side length of the smallest cells and only affects performance.
    """
    extent = expr(
        f"coalesce(max(greatest(0D, {', '.join(f'abs({axis})' for axis in axes)})), 0D)"
    )
    staged, stats = stage_with_metrics(
        points.where(isnotnull(group_col)), extent=extent
    )
    grid = _Grid(group_col, axes, min_cell_size, stats["extent"])
    point_cols = [group_col, *axes]

    # Identical query points are searched once, and at most k identical candidates can be among the nearest.
    queries = staged.table.where(f"NOT ({is_candidate})").select(id_col, *point_cols)
    candidates = _first(staged.table.where(is_candidate), point_cols, [id_col], k)
    candidates = grid.on_all_levels(candidates).selectExpr(
        *grid.cell, f"{id_col} AS neighbour", *(f"{a} AS _to_{a}" for a in axes)
    )
    candidates = stage(candidates).table

    def search_cells(query_cells: DataFrame) -> DataFrame:
        distance = expr(
            f"sqrt({' + '.join(f'({a} - _to_{a}) * ({a} - _to_{a})' for a in axes)})"
        )
        pairs = query_cells.join(candidates, grid.cell).withColumn("distance", distance)
        return _first(pairs, point_cols, ["distance", "neighbour"], k)

    eligible_cells = (
        candidates.groupBy(*grid.cell)
        .count()
        .where(f"count >= {k} OR _level = {grid.top}")
    )
    enclosing_cells = grid.on_all_levels(queries.select(*point_cols).distinct()).join(
        eligible_cells, grid.cell, "left_semi"
    )
    smallest_cells = grid.in_own_cell(
        enclosing_cells.groupBy(*point_cols).agg(F.min("_level").alias("_level"))
    )
    radii = (
        search_cells(smallest_cells)
        .groupBy(*point_cols)
        .agg(F.max("distance").alias("_reach"))
    )
    neighbours = Lookup.of(
        search_cells(grid.in_cells_within_reach(radii)).select(
            *point_cols, "_rank", "neighbour", "distance"
        ),
        *point_cols,
    )
    pairs = neighbours.attach(queries, "inner", ids=[id_col])
    return pairs.select(
        id_col, col("_rank").alias("neighbour_rank"), "neighbour", "distance"
    )


def _first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], k: int
) -> DataFrame:
    """Return the first k rows per key. Spark applies this limit in each task before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).where(col("_rank") <= k)


class _Grid:
    """A hierarchical grid keyed by group, level and cell index. The single top-level cell contains every point."""

    def __init__(
        self, group_col: str, axes: Sequence[str], min_cell_size: float, extent: float
    ):
        self.axes = axes
        self.cell = [group_col, "_level", *(f"_cell_{axis}" for axis in axes)]
        self.top = math.ceil(math.log2(4 * extent / min_cell_size + 1))
        self._finest = double_literal(min_cell_size)
        self._origin = double_literal(extent)
        self._side = f"({self._finest} * pow(2, _level))"

    def _position(self, coordinate: str) -> str:
        return f"floor(({coordinate} + {self._origin}) / {self._side})"

    def in_own_cell(self, points: DataFrame) -> DataFrame:
        return points.selectExpr(
            "*", *(f"{self._position(axis)} AS _cell_{axis}" for axis in self.axes)
        )

    def on_all_levels(self, points: DataFrame) -> DataFrame:
        return self.in_own_cell(
            points.selectExpr("*", f"explode(sequence(0, {self.top})) AS _level")
        )

    def in_cells_within_reach(self, points: DataFrame) -> DataFrame:
        """Return a row for each cell within radius `_reach` of a point, at the level whose cells are about that wide."""
        level = f"least({self.top}, CAST(ceil(log2(greatest(_reach / {self._finest}, 1D))) AS INT)) AS _level"
        # Add a tolerance so that rounding errors cannot drop a candidate exactly on the search boundary.
        query_cells = points.selectExpr(
            "*", level, f"_reach + 1e-9 * (1 + {self._origin}) AS _radius", "0D AS _gap"
        )
        for axis in self.axes:
            min_cell, max_cell = (
                self._position(f"{axis} {sign} _radius") for sign in "-+"
            )
            cell_start = f"(_cell_{axis} * {self._side} - {self._origin})"
            squared_distance = f"_gap + pow(greatest({cell_start} - {axis}, {axis} - {cell_start} - {self._side}, 0D), 2)"
            query_cells = query_cells.selectExpr(
                "*", f"explode(sequence({min_cell}, {max_cell})) AS _cell_{axis}"
            )
            query_cells = query_cells.withColumn("_gap", expr(squared_distance)).where(
                "_gap <= _radius * _radius"
            )
        return query_cells
