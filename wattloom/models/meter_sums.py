"""Fit on physics features without materializing them for each reading.

Most physics features are constant within a meter, so readings are pre-aggregated to per-meter sums of the
few time-varying signals before any wide join. Homes and rooms are then joined to one row per meter, and
the exact normal equations follow from the law of total covariance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count_if, expr, inline, lit

from wattloom.features.physics import (
    TIME_VARYING_FEATURES,
    LinearFeature,
    PhysicsRecipe,
    extra_linear_features,
    signals,
    with_extra_signals,
)
from wattloom.features.vocabulary import count_rows_per_split, split_count_aggs
from wattloom.functions.numbers import is_finite
from wattloom.functions.sql_text import double_literal, quoted
from wattloom.models.equations import NormalEquations
from wattloom.models.variables import CONSTANT, FIRST_FEATURE, first_indicator_index
from wattloom.models.weights import LinearWeights
from wattloom.operators.enrich import SideTables, select_undeclared_columns
from wattloom.operators.readings import labelled, with_parsed_time
from wattloom.schemas import LABEL_COL, METER_KEY, ROOM_KEY
from wattloom.session import run_concurrently
from wattloom.sources.staging import StagedTable, stage_with_metrics


def product_sums(columns: Sequence[str]) -> list[Column]:
    """Build the aggregates `n`, `sum_<a>` and `sum_<a>_<b>` for the columns and their pairwise products."""
    column_sums = (f"sum({name}) AS sum_{name}" for name in columns)
    pair_sums = (
        f"sum({a} * {b}) AS sum_{a}_{b}"
        for a, b in combinations_with_replacement(sorted(columns), 2)
    )
    return [expr(sql) for sql in ("count(*) AS n", *column_sums, *pair_sums)]


def centred_sum_sql(a: str, b: str) -> str:
    """Return SQL for sum((a - mean(a)) * (b - mean(b))), using the columns from `product_sums`."""
    a, b = sorted((a, b))
    return f"(sum_{a}_{b} - sum_{a} * sum_{b} * (1D / n))"


def id_origin_aggregates() -> dict[str, Column]:
    """Build aggregates for the rounded mean home and room IDs. IDs can be huge, so they are centred before squaring."""
    return {name: expr(f"coalesce(rint(avg({name})), 0)") for name in ROOM_KEY}


def labelled_signals(readings: DataFrame, side_tables: SideTables) -> DataFrame:
    """Filter to readings with a finite label, parse their timestamps and add signals for per-meter aggregation."""
    return _with_signals(labelled(readings), side_tables)


def _with_signals(readings: DataFrame, side_tables: SideTables) -> DataFrame:
    signals_df = side_tables.with_weather_near_room_mates(readings).withColumns(
        signals()
    )
    return with_extra_signals(signals_df, select_undeclared_columns(readings).columns)


def get_varying_features(extra_cols: Sequence[str]) -> dict[str, LinearFeature]:
    """Return the label and every feature that varies within a meter."""
    return {
        LABEL_COL: LinearFeature(LABEL_COL),
        **TIME_VARYING_FEATURES,
        **extra_linear_features(extra_cols),
    }


def get_signal_names(extra_cols: Sequence[str]) -> list[str]:
    return list(
        dict.fromkeys(
            feature.signal for feature in get_varying_features(extra_cols).values()
        )
    )


def compute_meter_totals(readings: DataFrame, side_tables: SideTables) -> DataFrame:
    """Aggregate raw readings to per-meter sufficient statistics. Combine batches with `merge_meter_totals`.

    Readings without a finite label are included in the per-split row counts, but not in `n` or any sum.
    """
    signal_names = get_signal_names(select_undeclared_columns(readings).columns)
    has_label = is_finite(LABEL_COL)
    masked_signals = {
        name: F.when(has_label, col(name)).otherwise(0.0) for name in signal_names
    }
    signals_df = _with_signals(readings, side_tables).withColumns(
        {"_has_label": has_label, **masked_signals}
    )
    _, *sum_aggs = product_sums(signal_names)
    return signals_df.groupBy(*METER_KEY).agg(
        count_if("_has_label").alias("n"), *sum_aggs, *split_count_aggs(readings)
    )


def merge_meter_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*METER_KEY).agg(
        *(F.sum(name).alias(name) for name in totals.columns if name not in METER_KEY)
    )


@dataclass(frozen=True, eq=False)
class MeterSums:
    """Readings aggregated by meter and segment, with the physics recipe fitted on them.

    `own` lists the undeclared reading columns that are used as features.
    """

    recipe: PhysicsRecipe
    side: SideTables
    sums: DataFrame
    origin: dict[str, float]
    own: Sequence[str]

    @classmethod
    def of(
        cls,
        readings: DataFrame,
        side_tables: SideTables,
        segment: Column | None = None,
        only: Sequence[str] | None = None,
        when: Column | None = None,
    ) -> MeterSums:
        """Aggregate labelled readings. `segment` may use the parsed timestamp; rows with a null segment are dropped.

        The recipe is fitted on all readings; see `PhysicsRecipe.fit` for `only`. `when` is a predicate on the parsed
        timestamp that filters the readings before any join.
        """
        readings = readings.drop(
            *(
                name
                for name in select_undeclared_columns(readings).columns
                if only and name not in only
            )
        )
        extra_cols = select_undeclared_columns(readings).columns
        if (
            segment is None
            and only is None
            and when is None
            and not side_tables.rooms.is_small
        ):
            # With many rooms, a separate pass to count rows per room costs more than waiting for the sums.
            return cls.of_totals(
                compute_meter_totals(readings, side_tables), side_tables, extra_cols
            )
        filtered_df = (
            readings if when is None else with_parsed_time(readings).where(when)
        )

        def stage_sums() -> tuple[StagedTable, dict]:
            signals_df = labelled_signals(filtered_df, side_tables).withColumn(
                "segment", lit(0) if segment is None else segment
            )
            sums_df = signals_df.groupBy("segment", *METER_KEY).agg(
                *product_sums(get_signal_names(extra_cols))
            )
            return stage_with_metrics(sums_df, **id_origin_aggregates())

        room_counts = count_rows_per_split(readings, *ROOM_KEY)
        recipe, (staged, origin) = run_concurrently(
            side_tables.spark,
            lambda: PhysicsRecipe.of_uses(room_counts, side_tables, only, extra_cols),
            stage_sums,
        )
        return cls(
            recipe,
            side_tables,
            staged.table.where("segment IS NOT NULL"),
            origin,
            extra_cols,
        )

    @classmethod
    def of_totals(
        cls, totals: DataFrame, side_tables: SideTables, extra_cols: Sequence[str] = ()
    ) -> MeterSums:
        """Build from the output of `compute_meter_totals`. Equivalent to building from the underlying readings."""
        staged, origin = stage_with_metrics(totals, **id_origin_aggregates())
        recipe = PhysicsRecipe.of_uses(
            staged.table.select(*ROOM_KEY, "n_train", "n_score"),
            side_tables,
            own=extra_cols,
        )
        return cls(recipe, side_tables, staged.table.where("n > 0"), origin, extra_cols)

    @property
    def lines(self) -> dict[str, LinearFeature]:
        return get_varying_features(self.own)

    def mean_rows(self) -> DataFrame:
        """Return one row per meter and segment with the mean features and label of its `n` readings."""
        mean_exprs = (
            f"{feature.at(f'sum_{feature.signal} / n')} AS {quoted(name)}"
            for name, feature in self.lines.items()
        )
        return self.recipe.with_fixed_features(self.sums, self.side).selectExpr(
            "*", *mean_exprs
        )

    def equations(self) -> NormalEquations:
        """Build the normal equations for the recipe's features."""
        scatter = {
            (
                a,
                b,
            ): f"{feature_a.slope} * {feature_b.slope} * {centred_sum_sql(feature_a.signal, feature_b.signal)}"
            for (a, feature_a), (b, feature_b) in combinations_with_replacement(
                self.lines.items(), 2
            )
        }
        return NormalEquations.of_groups(
            self.mean_rows(), self.recipe.layout, self.origin, "n", scatter
        )

    def errors_by_location(self, weights: LinearWeights) -> DataFrame:
        """Compute a linear model's `rmse` and `bias` per location from the sums, without clipping predictions at 0."""
        slopes = _residual_slopes_sql(weights, self.lines)
        scatter_sql = " + ".join(
            f"{1 + (a != b)} * {slopes[a]} * {slopes[b]} * {centred_sum_sql(a, b)}"
            for a, b in combinations_with_replacement(slopes, 2)
        )
        meters = weights.score(
            replace(self, sums=self.side.with_location(self.sums)).mean_rows(),
            "estimate",
        )
        meters = meters.selectExpr(
            "location",
            "n",
            f"estimate - {LABEL_COL} AS error",
            f"{scatter_sql} AS scatter",
        )
        return meters.groupBy("location").agg(
            expr(
                "sqrt(greatest(sum(n * error * error + scatter), 0D) / sum(n)) AS rmse"
            ),
            expr("sum(n * error) / sum(n) AS bias"),
        )

    def residual_products(self, weights: LinearWeights) -> DataFrame:
        """Compute sum(residual * (variable - origin)) as `value` per meter and `variable`, with the home ID as `group`."""
        layout = self.recipe.layout
        slopes = _residual_slopes_sql(weights, self.lines)
        meters = replace(
            self, sums=self.sums.withColumn("group", col("homeid"))
        ).mean_rows()
        scatter_exprs = (
            f"{' + '.join(f'{slope} * {centred_sum_sql(a, b)}' for b, slope in slopes.items())} AS error_with_{a}"
            for a in slopes
        )
        meters = weights.score(meters, "estimate").selectExpr(
            "*", f"n * ({LABEL_COL} - estimate) AS residual", *scatter_exprs
        )
        product_exprs = {
            name: f"residual * ({quoted(name)} - {double_literal(self.origin.get(name, 0))})"
            for name in layout.numeric
        }
        for name in product_exprs.keys() & self.lines.keys():
            product_exprs[
                name
            ] += f" - {self.lines[name].slope} * error_with_{self.lines[name].signal}"
        indicator_offset = first_indicator_index(layout)
        indicators_sql = f"transform(indicators, at -> at + {indicator_offset})"
        variables_sql = f"array({CONSTANT}), sequence({FIRST_FEATURE}, {indicator_offset - 1}), {indicators_sql}"
        values_sql = f"array(residual, {', '.join(product_exprs.values())}), array_repeat(residual, size(indicators))"
        arrays_df = meters.selectExpr(
            "group",
            f"concat({variables_sql}) AS variable",
            f"concat({values_sql}) AS value",
        )
        return arrays_df.select("group", inline(arrays_zip("variable", "value")))

    def lines_of(self, meters: DataFrame, weights: LinearWeights) -> DataFrame:
        """Add each meter's prediction intercept (`base`) and slopes (`per_<signal>`), ignoring undeclared reading columns."""
        baseline_exprs = (
            f"{feature.at('0D')} AS {quoted(name)}"
            for name, feature in self.lines.items()
        )
        slope_exprs = (
            f"{slope} AS per_{signal}"
            for signal, slope in _residual_slopes_sql(
                weights, TIME_VARYING_FEATURES
            ).items()
        )
        features_df = self.recipe.with_fixed_features(meters, self.side).selectExpr(
            "*", *baseline_exprs, *slope_exprs
        )
        return weights.score(features_df, "base")


def _residual_slopes_sql(
    weights: LinearWeights, features: Mapping[str, LinearFeature]
) -> dict[str, str]:
    """Return SQL for the slope of a meter's error (prediction minus label) with respect to each signal."""
    coefficients = {
        LABEL_COL: -1.0,
        **dict(zip(weights.layout.numeric, weights.numeric)),
    }
    terms_by_signal = defaultdict(list)
    for name, feature in features.items():
        terms_by_signal[feature.signal].append(
            f"{double_literal(coefficients[name])} * {feature.slope}"
        )
    return {
        signal: f"({' + '.join(terms)})" for signal, terms in terms_by_signal.items()
    }
