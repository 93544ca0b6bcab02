"""Batched ridge regression for one-hot features whose Gram matrix is too large to fit in memory.

Indicators of the same column are mutually exclusive, so the widest column's block of the normal equations
is diagonal and can be eliminated exactly with a Schur complement. If the remaining variables fit in memory,
they are solved directly. Otherwise conjugate gradients are used, with an exact preconditioner for the subset
that does fit, the *core*. Iterations run as Spark jobs, unless the remaining non-zero entries are few enough
to collect to the driver. The weights of the widest column stay in DataFrames throughout.

Without a penalty the system is singular, and conjugate gradients would not find the minimum-norm solution. If
several columns are wide, such a problem uses the sweep operator on dense tiles, at a cost cubic in the width.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit

from wattloom.features.table import Layout
from wattloom.functions.sql_text import double_array_literal
from wattloom.models import kernels
from wattloom.models.tiles import (
    SWEEP_TOLERANCE,
    LocalMatrix,
    gram_from_entries,
    solve_ridge_from_sums,
)
from wattloom.models.variables import (
    CONSTANT,
    FIRST_FEATURE,
    TARGET,
    first_indicator_index,
    in_spans_sql,
    variable_spans,
)
from wattloom.models.vectors import conjugate_gradients, local_conjugate_gradients
from wattloom.models.weights import SolverAccuracy, LinearWeights
from wattloom.operators.lookup import Lookup
from wattloom.session import MAX_DIRECT_WIDTH, SMALL_TABLE_BYTES, run_concurrently
from wattloom.sources.staging import create_df_from_columns, stage

TOLERANCE = 1e-7
# Maximum number of core block entries held in memory at once, across all problems.
MAX_CORE_CELLS = 2**23
# Materialize the Schur complement only if it takes at most MAX_CORE_CELLS products, plus this many per eliminated entry.
MAX_FILL_IN = 16

_BYTES_PER_CELL = 20
_KEYS = ("segment", "variable")


def _split_variables(layout: Layout) -> tuple[list[range], list[range], range]:
    """Return the variable ranges of the core, the other wide columns and the widest column."""
    *others, widest = sorted(
        (variable_spans(layout)[name] for name in layout.vocabulary.sizes), key=len
    )
    n_narrow = sum(
        width <= MAX_DIRECT_WIDTH.of(layout.spark)
        for width in accumulate(map(len, others))
    )
    return (
        [range(first_indicator_index(layout)), *others[:n_narrow]],
        others[n_narrow:],
        widest,
    )


def max_problems_per_batch(layout: Layout) -> int:
    return max(MAX_CORE_CELLS // sum(map(len, _split_variables(layout)[0])) ** 2, 1)


class _ReducedSystem:
    """The normal equations after eliminating the widest column. Core variables also have a zero-based `slot` index."""

    def __init__(self, entries: DataFrame, layout: Layout, penalties: Sequence[float]):
        self.spark = layout.spark
        self.layout = layout
        self.penalties = np.array(penalties, dtype=float)
        self.core_spans, self.wide_spans, widest = _split_variables(layout)
        self.core = np.concatenate(
            [
                np.arange(span.start, span.stop, dtype=np.int32)
                for span in self.core_spans
            ]
        )
        self.penalty = f"IF(variable < {FIRST_FEATURE}, 0D, {double_array_literal(penalties)}[segment])"

        symmetric = entries.union(
            entries.where("i <> j").select("segment", "j", "i", "total")
        )
        symmetric = symmetric.toDF("segment", "other", "variable", "total")
        remaining = symmetric.where(f"NOT {in_spans_sql('variable', [widest])}")
        is_eliminated = in_spans_sql("other", [widest])
        pivots = symmetric.where(f"other = variable AND {is_eliminated}")
        pivots = pivots.selectExpr(
            "segment", "other", f"total + {self.penalty} AS pivot"
        )
        self.inner, self.links = run_concurrently(
            self.spark,
            lambda: stage(remaining.where(f"NOT {is_eliminated}")).table,
            lambda: stage(remaining.join(pivots, ["segment", "other"])).table,
        )

    def _slot(self, column: str) -> str:
        span_ends = zip(self.core_spans, accumulate(map(len, self.core_spans)))
        cases = (
            f"WHEN {in_spans_sql(column, [span])} THEN {column} + {end - span.stop}"
            for span, end in span_ends
        )
        return f"CASE {' '.join(cases)} END"

    def _weighted(self, terms: DataFrame, vector: DataFrame) -> DataFrame:
        """Join the vector's `value` to `terms`. Only core variables are skewed join keys, so those are broadcast."""
        is_core = expr(in_spans_sql("variable", self.core_spans))
        weighted = terms.join(broadcast(vector.where(is_core)), list(_KEYS))
        return (
            weighted.union(terms.where(~is_core).join(vector, list(_KEYS)))
            if self.wide_spans
            else weighted
        )

    def core_vector(self, values: np.ndarray) -> DataFrame:
        """Build a vector DataFrame from an array with one row of core values per problem."""
        segments = np.arange(len(values), dtype=np.int32).repeat(len(self.core))
        columns = [segments, np.tile(self.core, len(values)), values.ravel()]
        return create_df_from_columns(
            self.spark, columns, "segment int, variable int, value double"
        )

    def eliminated_weights(self, vector: DataFrame) -> DataFrame:
        """Back-substitute `vector` to get the optimal `weight` of each eliminated variable, keyed by `other`."""
        optimal_weight = expr("-sum(total * value / pivot) AS weight")
        return (
            self._weighted(self.links, vector)
            .groupBy("segment", "other")
            .agg(optimal_weight)
        )

    def product(self, vector: DataFrame) -> DataFrame:
        """Multiply the reduced matrix by `vector`. The label is not an unknown, so its row is excluded."""
        weighted_links = self.links.join(
            self.eliminated_weights(vector), ["segment", "other"]
        )
        terms = (
            vector.selectExpr(*_KEYS, f"{self.penalty} * value AS value")
            .union(
                self._weighted(self.inner, vector).selectExpr(
                    "segment", "other", "total * value"
                )
            )
            .union(weighted_links.selectExpr(*_KEYS, "total * weight"))
        )
        return (
            terms.where(f"variable <> {TARGET}")
            .groupBy(*_KEYS)
            .agg(F.sum("value").alias("value"))
        )

    def _core_blocks(self, entries: DataFrame) -> np.ndarray:
        """Sum partial upper-triangle entries into one symmetric matrix per problem, indexed by core slot."""
        summed = entries.groupBy("segment", "i", "j").sum("total")
        segment, i, j, total = (
            column.to_numpy() for column in summed.toArrow().columns
        )
        blocks = np.zeros((len(self.penalties), len(self.core), len(self.core)))
        blocks[segment, i, j] = blocks[segment, j, i] = total
        return blocks

    def _own_products(self) -> DataFrame:
        slots = f"{self._slot('other')} AS i", f"{self._slot('variable')} AS j"
        return self.inner.selectExpr("segment", *slots, "total").where("i <= j")

    def _link_products(self, divisor: str) -> DataFrame:
        """Sum v v^T over the eliminated variables, where v is a variable's core cross-products divided by `divisor`."""
        slot = self._slot("variable")
        scaled = self.links.selectExpr(
            "segment", "other", f"{slot} AS slot", f"total / {divisor} AS value"
        ).dropna()
        vectors = scaled.groupBy("segment", "other").agg(
            expr("collect_list(struct(slot, value)) AS v")
        )
        kernel = partial(kernels.sum_outer_products, width=len(self.core))
        return vectors.select("segment", "v.slot", "v.value").mapInArrow(
            kernel, kernels.PRODUCTS_SCHEMA
        )

    def core_problems(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each problem's core block scaled to a unit diagonal, its scaled right-hand side, and the scale."""
        correction = self._link_products("sqrt(pivot)").selectExpr(
            "segment", "i", "j", "-total"
        )
        blocks = self._core_blocks(self._own_products().union(correction))
        blocks += self.penalties[:, None, None] * np.diag(self.core >= FIRST_FEATURE)
        rhs = blocks[:, TARGET] * (self.core != TARGET)
        blocks[:, TARGET] = blocks[:, :, TARGET] = self.core == TARGET
        scale = np.sqrt(np.diagonal(blocks, axis1=1, axis2=2))
        return blocks / (scale[:, :, None] * scale[:, None, :]), rhs / scale, scale

    def solve_directly(self) -> tuple[DataFrame, SolverAccuracy]:
        blocks, rhs, scale = self.core_problems()
        solution = np.linalg.solve(blocks, rhs[..., None])
        residual_norms, rhs_norms = (
            np.linalg.norm(rows, axis=1)
            for rows in ((blocks @ solution)[..., 0] - rhs, rhs)
        )
        accuracy = SolverAccuracy(
            "elimination",
            1,
            float(np.max(residual_norms / np.where(rhs_norms > 0, rhs_norms, 1))),
            TOLERANCE,
        )
        return (
            self.core_vector(solution[..., 0] / scale).where(f"variable <> {TARGET}"),
            accuracy.required(),
        )

    def solve_unpenalised(self) -> tuple[DataFrame, SolverAccuracy]:
        """Find the minimum-norm solution of a single singular problem. The norm includes the eliminated weights."""
        parts = (
            self._own_products(),
            self._link_products("sqrt(pivot)"),
            self._link_products("pivot"),
        )
        (gram,), (correction,), (norm,) = run_concurrently(
            self.spark, *(partial(self._core_blocks, part) for part in parts)
        )
        is_label = self.core == TARGET
        is_free = (self.core != TARGET) & (np.diag(gram) > 0)
        scale = 1 / np.sqrt(np.where(is_free, np.diag(gram), 1))
        swept, is_independent = (
            LocalMatrix(gram - correction).rescaled(scale, scale).swept(is_free)
        )
        # The label's column is a particular solution, and the dependent variables' columns span the null space.
        directions = swept.rescaled(is_independent * scale, 1 / scale, plus=-1).cells
        solution = directions[:, TARGET]
        null_basis = directions[:, is_free & ~is_independent]
        weighted = null_basis.T @ (norm + np.diag(self.core >= FIRST_FEATURE))
        solution = solution - null_basis @ np.linalg.solve(
            weighted @ null_basis, weighted @ solution
        )
        residual = np.abs(is_free * scale * ((gram - correction) @ solution)).max() / (
            np.sqrt(gram[TARGET, TARGET]) or 1
        )
        accuracy = SolverAccuracy("elimination", 1, float(residual), SWEEP_TOLERANCE)
        return (
            self.core_vector((solution + is_label)[None]).where(
                f"variable <> {TARGET}"
            ),
            accuracy.required(),
        )

    def completed(
        self, solution: DataFrame, accuracy: SolverAccuracy
    ) -> list[LinearWeights]:
        """Build the models from a reduced solution, recovering the weights of the eliminated variables."""
        negative_label = self.core_vector(
            -np.ones((len(self.penalties), len(self.core)))
        ).where(f"variable = {TARGET}")
        weights = solution.union(
            self.eliminated_weights(solution.union(negative_label))
        )
        return as_linear_weights(weights, len(self.penalties), self.layout, accuracy)

    def _held_wide_rows(self) -> list[np.ndarray] | None:
        """Collect the non-core rows of the reduced matrix as sparse (segment, row, column, total), or None if too large."""
        is_wide = in_spans_sql("variable", self.wide_spans)
        level_keys = ["segment", "other"]
        counts = self.links.groupBy(*level_keys).agg(
            count("*").alias("n"), expr(f"count_if({is_wide}) AS n_wide")
        )
        if counts.agg(
            expr(f"sum(n * n_wide) > {MAX_CORE_CELLS} + {MAX_FILL_IN} * sum(n)")
        ).first()[0]:
            return None
        factors = self.links.where(is_wide).selectExpr(
            *level_keys, "variable AS wide", "total / pivot AS factor"
        )
        correction = self.links.join(factors, level_keys).selectExpr(
            "segment", "wide", "variable", "-factor * total AS total"
        )
        gram = self.inner.where(in_spans_sql("other", self.wide_spans)).select(
            *level_keys, "variable", "total"
        )
        entries = stage(
            correction.union(gram)
            .groupBy("segment", "wide", "variable")
            .agg(F.sum("total").alias("total"))
        )
        if entries.n_rows * _BYTES_PER_CELL >= SMALL_TABLE_BYTES.of(self.spark):
            return None
        return [column.to_numpy() for column in entries.table.toArrow().columns]

    def _solve_held(
        self, entries: list[np.ndarray]
    ) -> tuple[DataFrame, SolverAccuracy]:
        """Run conjugate gradients on the driver. The core unknowns of all problems come first, then the wide ones."""
        (segment, row, column, total), (blocks, core_rhs, core_scale) = (
            entries,
            self.core_problems(),
        )
        width = np.int64(FIRST_FEATURE + self.layout.width)
        n_core = core_scale.size
        inverses = np.linalg.inv(blocks)
        core_indices = np.add.outer(np.arange(len(blocks)) * width, self.core).ravel()
        unknowns = np.r_[core_indices, np.unique(segment * width + row)]
        order = np.argsort(unknowns)
        sum_by_index = partial(np.bincount, minlength=len(unknowns))
        i, j = (
            order[np.searchsorted(unknowns, segment * width + index, sorter=order)]
            for index in (row, column)
        )
        diagonal = sum_by_index(i, total * (i == j)) + self.penalties[unknowns // width]
        scale = np.r_[core_scale.ravel(), np.sqrt(diagonal[n_core:])]
        rhs = np.r_[
            core_rhs.ravel(),
            (sum_by_index(i, total * (column == TARGET)) / scale)[n_core:],
        ]
        off_diagonal = total * ((column != TARGET) & (i != j)) / (scale[i] * scale[j])
        core_coupling = off_diagonal * (j < n_core)

        def apply_core_blocks(matrices: np.ndarray, vector: np.ndarray) -> np.ndarray:
            return np.r_[
                (matrices @ vector[:n_core].reshape(*core_scale.shape, 1)).ravel(),
                vector[n_core:],
            ]

        def multiply(vector: np.ndarray) -> np.ndarray:
            return (
                apply_core_blocks(blocks, vector)
                + sum_by_index(i, off_diagonal * vector[j])
                + sum_by_index(j, core_coupling * vector[i])
            )

        solution, accuracy = local_conjugate_gradients(
            rhs, multiply, partial(apply_core_blocks, inverses), TOLERANCE
        )
        columns = [
            *(part.astype(np.int32) for part in np.divmod(unknowns, width)),
            solution / scale,
        ]
        vector = create_df_from_columns(
            self.spark, columns, "segment int, variable int, value double"
        )
        return vector.where(f"variable <> {TARGET}"), accuracy

    def solve_iteratively(self) -> tuple[DataFrame, SolverAccuracy]:
        if (entries := self._held_wide_rows()) is not None:
            return self._solve_held(entries)
        blocks, _, scale = self.core_problems()
        inverses = np.linalg.inv(blocks)
        gram_diagonal = self.inner.where("other = variable")
        diagonal = gram_diagonal.selectExpr(*_KEYS, f"total + {self.penalty} AS term")
        diagonal = diagonal.union(
            self.links.selectExpr(*_KEYS, "-total * total / pivot")
        )
        diagonal = diagonal.where(in_spans_sql("variable", self.wide_spans)).groupBy(
            *_KEYS
        )
        diagonal = stage(diagonal.agg(F.sum("term").alias("diagonal"))).table

        def precondition(vector: DataFrame) -> DataFrame:
            core_entries = vector.selectExpr(
                "segment", f"{self._slot('variable')} AS slot", "value"
            ).dropna()
            segment, slot, value = (
                column.to_numpy() for column in core_entries.toArrow().columns
            )
            core_values = np.zeros_like(scale)
            core_values[segment, slot] = value
            scaled_wide = vector.join(diagonal, list(_KEYS)).selectExpr(
                *_KEYS, "value / diagonal"
            )
            return self.core_vector(
                np.einsum("sij,sj->si", inverses, core_values / scale) / scale
            ).union(scaled_wide)

        rhs = stage(
            self.product(
                gram_diagonal.selectExpr(
                    *_KEYS, f"double(variable = {TARGET}) AS value"
                )
            )
        ).table
        return conjugate_gradients(rhs, _KEYS, self.product, precondition, TOLERANCE)


def solve_wide_ridge(
    entries: DataFrame, layout: Layout, penalties: Sequence[float]
) -> list[LinearWeights]:
    """Fit one model per penalty from the upper-triangle `entries` (segment, i, j, total) of its Gram matrix.

    The segment is the index into `penalties`. Spark runs the same jobs for any number of positive penalties.
    """
    if min(penalties) > 0:
        system = _ReducedSystem(entries, layout, penalties)
        return system.completed(
            *(
                system.solve_iteratively()
                if system.wide_spans
                else system.solve_directly()
            )
        )
    if len(penalties) > 1:
        segment_dfs = (
            entries.where(f"segment = {index}").withColumn("segment", lit(0))
            for index in range(len(penalties))
        )
        return [
            solve_wide_ridge(segment_df, layout, [penalty])[0]
            for segment_df, penalty in zip(segment_dfs, penalties)
        ]
    if not _split_variables(layout)[1]:
        system = _ReducedSystem(entries, layout, penalties)
        return system.completed(*system.solve_unpenalised())
    intercept, weights, accuracy = solve_ridge_from_sums(
        gram_from_entries(entries, FIRST_FEATURE + layout.width), 0.0
    )
    values = [range(FIRST_FEATURE + layout.width), [intercept, 0.0, *weights]]
    solution = create_df_from_columns(
        layout.spark, values, "variable int, value double"
    ).selectExpr("0 AS segment", "*")
    return as_linear_weights(solution, 1, layout, accuracy)


def as_linear_weights(
    weights: DataFrame, n_segments: int, layout: Layout, accuracy: SolverAccuracy
) -> list[LinearWeights]:
    """Build one model per segment from a `value` per `variable`. The constant term's value is the intercept."""
    weights = stage(weights).table
    offset = first_indicator_index(layout)
    numeric_weights = np.zeros((n_segments, offset))
    for segment, variable, value in weights.where(col("variable") < offset).collect():
        numeric_weights[segment, variable] = value
    models = []
    for segment, coefficients in enumerate(numeric_weights):
        levels = weights.where(f"segment = {segment} AND variable >= {offset}")
        levels = levels.selectExpr(
            f"variable - {offset} AS position", "value AS weight"
        )
        indicators = Lookup(levels, layout.vocabulary.width, {}, ("position",))
        models.append(
            LinearWeights(
                layout,
                float(coefficients[CONSTANT]),
                coefficients[FIRST_FEATURE:],
                indicators,
                accuracy,
            )
        )
    return models
