"""Normal equations: sums of pairwise products, used to solve least-squares fits without rescanning the data."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import batched, chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, explode_outer, lit, when

from wattloom.features.table import (
    FeatureTable,
    Layout,
    UnjoinedFeatures,
    first_complete_values,
)
from wattloom.functions.sql_text import double_literal, quoted
from wattloom.models import kernels
from wattloom.models.sparse import SparseProblem
from wattloom.models.tiles import LocalMatrix, solve_min_norm_weights
from wattloom.models.variables import (
    CONSTANT,
    FIRST_FEATURE,
    NOISE_THRESHOLD,
    TARGET,
    first_indicator_index,
    in_spans_sql,
    variable_spans,
)
from wattloom.models.weights import SolverAccuracy, LinearWeights
from wattloom.models.wide import (
    as_linear_weights,
    max_problems_per_batch,
    solve_wide_ridge,
)
from wattloom.operators.enrich import with_dwelling_key
from wattloom.operators.readings import labelled
from wattloom.schemas import LABEL_COL, ROOM_KEY
from wattloom.session import MAX_DIRECT_WIDTH
from wattloom.sources.staging import create_df_from_rows, stage

_DIRECT_TOLERANCE = 1e-8


@dataclass(frozen=True)
class RidgeSpec:
    """A ridge problem: minimise Σ(label − b − x·w)² + penalty·Σw² over the given segments (default: all).

    Features are unscaled and b is unpenalised. Constant features, and those listed in `without`, get weight 0.
    If the penalty is 0 and the solution is not unique, the minimum-norm solution (smallest Σw²) is used.
    """

    penalty: float
    segments: Collection[int] | None = None
    without: Collection[str] = ()


@dataclass(frozen=True, eq=False)
class Moments:
    """Row count, means and scatter matrix (centred sums of products) of all variables, held on the driver."""

    n_rows: float
    means: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of_sums(cls, sums: np.ndarray, origin: np.ndarray) -> Moments:
        n_rows = sums[CONSTANT, CONSTANT]
        scatter = sums - np.outer(sums[CONSTANT], sums[CONSTANT]) / n_rows
        has_variance = np.diag(scatter) > NOISE_THRESHOLD * np.diag(sums)
        return cls(
            n_rows,
            origin + sums[CONSTANT] / n_rows,
            scatter * np.outer(has_variance, has_variance),
        )

    @property
    def varying_features(self) -> np.ndarray:
        return FIRST_FEATURE + np.flatnonzero(np.diag(self.scatter)[FIRST_FEATURE:])

    def weights(
        self,
        layout: Layout,
        indices: np.ndarray,
        values: np.ndarray,
        accuracy: SolverAccuracy,
    ) -> LinearWeights:
        """Build weights with `values` at `indices`, zeros elsewhere, and an intercept derived from the means."""
        vector = np.zeros(len(self.means))
        vector[indices] = values
        intercept = self.means[TARGET] - self.means @ vector
        return LinearWeights.of_vector(
            layout, intercept, vector[FIRST_FEATURE:], accuracy
        )


class NormalEquations:
    """Sums of pairwise products of all variables (the Gram matrix), grouped by an integer `segment`.

    The sums are additive, so a single pass over the data supports any penalty, union of segments (folds, months)
    or feature subset. `entries` holds the non-zero upper triangle: segment, i, j, total.
    The label and numeric features are shifted by their value in `origin`, which defaults to 0.
    """

    def __init__(self, entries: DataFrame, layout: Layout, origin: Mapping[str, float]):
        self.layout, self.origin = layout, origin
        self.entries = stage(
            entries.groupBy("segment", "i", "j").agg(F.sum("total").alias("total"))
        )

    @classmethod
    def of(cls, features: FeatureTable) -> NormalEquations:
        """Build the equations from the rows with a finite label, grouped by the `segment` column if present."""
        labelled_df = labelled(features.rows)
        origin = features.origin
        if origin is None:
            origin = first_complete_values(
                labelled_df, (LABEL_COL, *features.layout.numeric)
            )
        if features.unjoined and "segment" not in labelled_df.columns:
            return cls(
                _factorised_product_sums(features.unjoined, features.layout, origin),
                features.layout,
                origin,
            )
        return cls.of_groups(labelled_df, features.layout, origin)

    @classmethod
    def of_groups(
        cls,
        groups_df: DataFrame,
        layout: Layout,
        origin: Mapping[str, float],
        size: str = "1",
        scatter_exprs: Mapping[tuple[str, str], str] | None = None,
    ) -> NormalEquations:
        """Build the equations from pre-aggregated groups, each with a `size` and its label and feature means.

        `scatter_exprs` maps each column pair that varies within a group to SQL for its centred sum of products.
        """
        return cls(
            _partial_product_sums(
                groups_df,
                (LABEL_COL, *layout.numeric),
                origin,
                size,
                scatter_exprs or {},
            ),
            layout,
            origin,
        )

    def _at_origin(self, weights: LinearWeights) -> dict[str, float]:
        return {
            name: w * self.origin.get(name, 0.0)
            for name, w in zip(self.layout.numeric, weights.numeric.tolist())
        }

    @cached_property
    def is_narrow(self) -> bool:
        """Whether the full matrix is small enough to collect and solve on the driver."""
        return self.layout.vocabulary.width <= MAX_DIRECT_WIDTH.of(self.layout.spark)

    @cached_property
    def _held(self) -> list[np.ndarray] | None:
        """The entries of all segments as column arrays, or None if they are too large to collect at once."""
        if not (self.is_narrow and self.entries.is_small):
            return None
        return [column.to_numpy() for column in self.entries.table.toArrow().columns]

    @cached_property
    def sizes(self) -> dict[int, int]:
        """The row count of each non-empty segment, sorted by segment."""
        if self._held:
            segment, _, j, total = self._held
            counts = zip(segment[j == CONSTANT], total[j == CONSTANT])
        else:
            counts = (
                self.entries.table.where(col("j") == CONSTANT)
                .select("segment", "total")
                .collect()
            )
        return {int(segment): int(count) for segment, count in sorted(counts)}

    def n_rows(self, segments: Collection[int] | None = None) -> int:
        return sum(
            self.sizes.get(segment, 0)
            for segment in (self.sizes if segments is None else segments)
        )

    def summed(self, segments: Collection[int] | None = None) -> DataFrame:
        """Sum the entries across the given segments (default: all)."""
        selected_df = self.entries.table.where(
            lit(True) if segments is None else col("segment").isin(*segments)
        )
        return selected_df.groupBy("i", "j").agg(F.sum("total").alias("total"))

    def moments(self, segments: Collection[int] | None = None) -> Moments:
        """Compute the moments of the given segments on the driver. Intended for narrow equations only."""
        if self._held:
            segment, *entries = self._held
            selected = (
                slice(None) if segments is None else np.isin(segment, list(segments))
            )
            i, j, total = (column[selected] for column in entries)
        else:
            i, j, total = (
                column.to_numpy() for column in self.summed(segments).toArrow().columns
            )
        upper = np.zeros((FIRST_FEATURE + self.layout.width,) * 2)
        np.add.at(upper, (i, j), total)
        origin = [
            0.0,
            *(self.origin.get(name, 0.0) for name in (LABEL_COL, *self.layout.numeric)),
        ]
        return Moments.of_sums(
            upper + np.triu(upper, 1).T,
            np.pad(origin, (0, self.layout.vocabulary.width)),
        )

    def ridge(
        self,
        penalty: float,
        segments: Collection[int] | None = None,
        without: Collection[str] = (),
    ) -> LinearWeights | None:
        """Solve a single `RidgeSpec`, or return None if its segments have no rows."""
        return (
            self.ridges([RidgeSpec(penalty, segments, without)])[0]
            if self.n_rows(segments)
            else None
        )

    def ridges(self, specs: Sequence[RidgeSpec]) -> list[LinearWeights]:
        """Solve a batch of ridge problems. A spec with no rows gets an all-zero model."""
        non_empty_specs = [spec for spec in specs if self.n_rows(spec.segments)]
        if self.is_narrow:
            solutions = map(self._narrow_ridge, non_empty_specs)
        else:
            solutions = chain.from_iterable(
                map(
                    self._wide_ridges,
                    batched(non_empty_specs, max_problems_per_batch(self.layout)),
                )
            )
        return [
            (
                next(solutions)
                if self.n_rows(spec.segments)
                else LinearWeights.zeros(self.layout)
            )
            for spec in specs
        ]

    def sparse(
        self, problem: SparseProblem, segments: Collection[int] | None = None
    ) -> LinearWeights:
        """Solve a lasso or non-negative problem over the chosen segments, which must have rows."""
        if not self.is_narrow:
            values, accuracy = problem.solve(
                stage(self.summed(segments).selectExpr("0 AS segment", "*")).table
            )
            return self._from_origin(
                *as_linear_weights(values, 1, self.layout, accuracy)
            )
        moments = self.moments(segments)
        free_indices = moments.varying_features
        hessian = moments.scatter[
            np.ix_(free_indices, free_indices)
        ] + problem.penalty * np.eye(len(free_indices))
        scale = np.sqrt(np.diag(hessian))
        label_scale = np.sqrt(moments.scatter[TARGET, TARGET]) or 1.0
        rhs = moments.scatter[free_indices, TARGET] / (scale * label_scale)
        values, accuracy = problem.minimise(hessian / np.outer(scale, scale), rhs)
        return moments.weights(
            self.layout, free_indices, values * label_scale / scale, accuracy
        )

    def _dropped(self, spec: RidgeSpec) -> list[range]:
        return [variable_spans(self.layout)[name] for name in spec.without]

    def _narrow_ridge(self, spec: RidgeSpec) -> LinearWeights:
        moments = self.moments(spec.segments)
        free_indices = np.setdiff1d(
            moments.varying_features, list(chain.from_iterable(self._dropped(spec)))
        )
        if not spec.penalty:
            is_free = np.isin(range(len(moments.means)), free_indices)
            values, accuracy = solve_min_norm_weights(
                LocalMatrix(moments.scatter), is_free, 0.0
            )
            return moments.weights(
                self.layout, free_indices, values[free_indices], accuracy
            )
        hessian = moments.scatter[
            np.ix_(free_indices, free_indices)
        ] + spec.penalty * np.eye(len(free_indices))
        values, error = _solve_scaled(hessian, moments.scatter[free_indices, TARGET])
        return moments.weights(
            self.layout,
            free_indices,
            values,
            SolverAccuracy("direct", 1, error, _DIRECT_TOLERANCE).required(),
        )

    def _wide_ridges(self, specs: Sequence[RidgeSpec]) -> list[LinearWeights]:
        segment_problems = [
            (segment, idx)
            for idx, spec in enumerate(specs)
            for segment in set(spec.segments or self.sizes)
        ]
        segment_problems = broadcast(
            create_df_from_rows(
                self.layout.spark, segment_problems, "segment int, problem int"
            )
        )
        drop_predicates = (
            f"{in_spans_sql('i', spans)} OR {in_spans_sql('j', spans)}"
            for spans in map(self._dropped, specs)
        )
        filtered_df = self.entries.table.join(segment_problems, "segment").where(
            f"NOT array({', '.join(drop_predicates)})[problem]"
        )
        entries_df = stage(
            filtered_df.groupBy("problem", "i", "j")
            .sum("total")
            .toDF(*self.entries.table.columns)
        ).table
        return list(
            map(
                self._from_origin,
                solve_wide_ridge(
                    entries_df, self.layout, [spec.penalty for spec in specs]
                ),
            )
        )

    def _from_origin(self, shifted_weights: LinearWeights) -> LinearWeights:
        """Adjust the intercept of a model fitted on origin-shifted values so that it applies to raw values."""
        offset = self.origin.get(LABEL_COL, 0.0) - sum(
            self._at_origin(shifted_weights).values()
        )
        return replace(shifted_weights, intercept=shifted_weights.intercept + offset)

    def mean_contributions(self, weights: LinearWeights) -> dict[str, float]:
        """Return the mean contribution of each numeric feature and each encoded column to the prediction."""
        spans = variable_spans(self.layout)
        if self.is_narrow and weights.is_narrow:
            vector = np.concatenate(
                [np.zeros(FIRST_FEATURE), weights.numeric, weights.indicators]
            )
            contributions = self.moments().means * vector
            return {
                name: float(contributions[span].sum()) for name, span in spans.items()
            }
        position = col("j") - first_indicator_index(self.layout)
        sums_df = (
            self.summed().where(col("i") == CONSTANT).withColumn("position", position)
        )
        numeric_weights = dict(zip(self.layout.numeric, weights.numeric.tolist()))
        contributions = (
            F.sum(
                when(
                    F.expr(in_spans_sql("j", [span])),
                    col("total") * numeric_weights.get(name, col("weight")),
                )
            )
            for name, span in spans.items()
        )
        totals = (
            sums_df.join(weights.indicator_table(), "position", "left")
            .agg(*contributions)
            .first()
        )
        offsets = self._at_origin(weights)
        return {
            name: offsets.get(name, 0.0) + (total or 0.0) / self.n_rows()
            for name, total in zip(spans, totals)
        }


def _shifted_column_sql(name: str, origin: Mapping[str, float]) -> str:
    return quoted(name) + (
        f" - {double_literal(origin[name])}" if name in origin else ""
    )


def _partial_product_sums(
    groups_df: DataFrame,
    dense_cols: Sequence[str],
    origin: Mapping[str, float],
    size: str,
    scatter_exprs: Mapping[tuple[str, str], str],
) -> DataFrame:
    """Compute partial sums of products. Variables are indexed in order: the constant, `dense_cols`, the indicators."""
    index_by_name = {name: idx for idx, name in enumerate(dense_cols, TARGET)}
    pairs = [
        tuple(sorted((index_by_name[a], index_by_name[b]))) for a, b in scatter_exprs
    ]
    shifted_exprs = (_shifted_column_sql(name, origin) for name in dense_cols)
    input_df = groups_df.selectExpr(
        f"CAST({'segment' if 'segment' in groups_df.columns else 0} AS INT) AS _segment",
        f"CAST({size} AS DOUBLE) AS _size",
        "indicators",
        *(
            f"{expr} AS _x{idx}"
            for idx, expr in enumerate([*shifted_exprs, *scatter_exprs.values()])
        ),
    )
    kernel = partial(kernels.sum_products, n_dense=len(dense_cols), extra_pairs=pairs)
    return input_df.mapInArrow(kernel, kernels.PRODUCTS_SCHEMA)


def _factorised_product_sums(
    unjoined: UnjoinedFeatures, layout: Layout, origin: Mapping[str, float]
) -> DataFrame:
    """Compute the sums of products over the labelled rows without a row-level join to the dwellings.

    Dwelling features are constant within a dwelling, so they only need joining to aggregates of the row-level features.
    """
    labelled_df = labelled(unjoined.rows)
    dense_cols = (LABEL_COL, *layout.numeric)
    indicator_offset = first_indicator_index(layout)
    dwelling_vars = {
        name: idx
        for idx, name in enumerate(dense_cols, TARGET)
        if name in unjoined.dwellings.table.columns
    }
    row_vars = {
        name: idx
        for idx, name in enumerate(dense_cols, TARGET)
        if name not in dwelling_vars
    }
    row_indices_sql = ", ".join(map(str, [CONSTANT, *row_vars.values()]))
    reindex_exprs = (
        f"coalesce(get(array({row_indices_sql}), {axis}), {axis} + {len(dwelling_vars)}) AS {axis}"
        for axis in "ij"
    )
    row_products_df = _partial_product_sums(
        labelled_df.withColumnRenamed("_own", "indicators"),
        list(row_vars),
        origin,
        "1",
        {},
    )

    key_cols = [col(f"_dwelling.{name}").alias(name) for name in ROOM_KEY]
    mean_cols = (
        F.expr(f"avg({_shifted_column_sql(name, origin)}) AS _mean{idx}")
        for name, idx in row_vars.items()
    )
    means_df = with_dwelling_key(
        labelled_df.groupBy(*key_cols).agg(F.count("*").alias("_rows"), *mean_cols)
    )
    means_df = means_df.selectExpr(
        "_dwelling",
        "_rows",
        *(f"_mean{idx} AS {quoted(name)}" for name, idx in row_vars.items()),
    )
    dwelling_origin = {
        name: value for name, value in origin.items() if name in dwelling_vars
    }
    dwelling_products_df = _partial_product_sums(
        unjoined.dwellings.attach(means_df), dense_cols, dwelling_origin, "_rows", {}
    )

    # Use explode_outer: with explode, Spark would infer a filter that re-evaluates the encoding for every row.
    counts_df = labelled_df.select(
        *key_cols, explode_outer("_own").alias("_level")
    ).dropna(subset="_level")
    counts_df = counts_df.groupBy(*ROOM_KEY, "_level").count()
    counts_df = with_dwelling_key(counts_df).selectExpr(
        "_dwelling", f"_level + {indicator_offset} AS _i", "double(count) AS _rows"
    )
    counts_df = unjoined.dwellings.attach(counts_df)
    levels_df = counts_df.select("_i", "_rows", explode("indicators").alias("_level"))
    level_products_df = levels_df.groupBy(
        "_i", (col("_level") + indicator_offset).alias("_j")
    ).agg(F.sum("_rows").alias("total"))
    if dwelling_vars:
        sums_sql = ", ".join(
            f"{idx}, sum(_rows * ({_shifted_column_sql(name, origin)}))"
            for name, idx in dwelling_vars.items()
        )
        level_sums_df = counts_df.groupBy("_i").agg(
            F.expr(f"map({sums_sql}) AS totals")
        )
        level_products_df = level_products_df.union(
            level_sums_df.select("_i", explode("totals"))
        )
    return (
        row_products_df.selectExpr("segment", *reindex_exprs, "total")
        .unionByName(
            dwelling_products_df.where(
                f"i NOT IN ({row_indices_sql}) OR j NOT IN ({row_indices_sql})"
            )
        )
        .union(
            level_products_df.where("total <> 0").selectExpr(
                "0", "least(_i, _j)", "greatest(_i, _j)", "total"
            )
        )
    )


def _solve_scaled(matrix: np.ndarray, rhs: np.ndarray) -> tuple[np.ndarray, float]:
    """Solve a linear system and return the solution and its relative residual.

    The matrix is first scaled to a unit diagonal, because ids and 0/1 flags differ by many orders of magnitude.
    """
    if not rhs.any():
        return np.zeros(len(rhs)), 0.0
    scale = np.sqrt(np.diag(matrix))
    matrix = matrix / np.outer(scale, scale)
    rhs = rhs / scale
    solution = np.linalg.solve(matrix, rhs)
    return solution / scale, float(
        np.linalg.norm(matrix @ solution - rhs) / np.linalg.norm(rhs)
    )
