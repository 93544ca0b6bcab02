"""Score raw rows with linear physics models without materializing wide feature rows.

A linear prediction is the sum of a home partial score, a room partial score and a few row-level terms. Partial scores
are precomputed on the side tables for any number of models at once, so each join carries only one small array.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, explode, expr, get, lit

from wattloom.features.physics import (
    TIME_VARYING_FEATURES,
    PhysicsRecipe,
    numeric_feature_names,
    extra_linear_features,
    with_extra_signals,
    with_time_varying_features,
)
from wattloom.features.side import SideFeatures
from wattloom.functions.numbers import at_least_zero
from wattloom.functions.sql_text import (
    double_array_literal,
    double_literal,
    finite_double_sql,
    quoted,
)
from wattloom.models.variables import in_spans_sql
from wattloom.models.weights import LinearWeights
from wattloom.operators.enrich import SideTables, enrich_per_dwelling
from wattloom.operators.lookup import Lookup, KeyCountsProvider
from wattloom.schemas import METER_KEY, PREDICTION_COL


class PhysicsScorer:
    """Scorer for linear models that share one physics recipe. Models are indexed in the order given."""

    def __init__(
        self,
        recipe: PhysicsRecipe,
        side_tables: SideTables,
        models: Sequence[LinearWeights],
    ):
        self.recipe = recipe
        self.side = side_tables
        self.models = models
        self._numeric = dict(
            zip(recipe.layout.numeric, np.array([model.numeric for model in models]).T)
        )
        self._levels = (
            _InlineIndicatorWeights(models)
            if all(model.is_narrow for model in models)
            else _LookupIndicatorWeights(models)
        )
        standard_features = numeric_feature_names((), side_tables)
        self._own = [
            name for name in recipe.layout.numeric if name not in standard_features
        ]

    def prepare(
        self,
        rows: DataFrame,
        keep_cols: Sequence[str] = (),
        source_df: DataFrame | None = None,
    ) -> DataFrame:
        """Add the inputs for `estimate`, the `location`, and the home or room string columns in `keep_cols`.

        The timestamp is parsed; other columns are unchanged. Partial scores grow with the number of models, so they
        are joined after the weather and, with multiple models, are never shuffled with the rows. If `rows` is an
        expensive subset of `source_df`, the joins are planned on `source_df` to avoid recomputing that subset.
        """
        source_df = rows if source_df is None else source_df
        (homes, rooms), sizes = self.recipe.side_features(
            self.side.of_dwellings(source_df)
        ), self.side.key_sizes(source_df)
        room_scores = self._parts(rooms, "_room_parts", "floorarea", keep_cols)
        home_scores = self._parts(
            homes,
            "_home_parts",
            "num_residents",
            [name for name in keep_cols if name != "location"],
        )
        with_weather_df = self.side.with_weather(rows, sizes)
        if len(self.models) == 1 or home_scores.lookup.is_broadcast:
            joined_df = home_scores.attach(
                room_scores.attach(with_weather_df, sizes), sizes
            )
        else:
            joined_df = enrich_per_dwelling(
                with_weather_df,
                lambda dwellings: home_scores.attach(room_scores.attach(dwellings)),
                source_df,
            )
        return with_extra_signals(with_time_varying_features(joined_df), self._own)

    def estimate(self, model_index: int | str) -> Column:
        """Build the raw, possibly negative, prediction for prepared rows. `model_index` may be a SQL expression."""
        feature_exprs = {
            name: f"coalesce({finite_double_sql(name, is_text=name == 'type')}, 0D)"
            for name in METER_KEY
        }
        feature_exprs |= {name: name for name in TIME_VARYING_FEATURES} | {
            name: feature.signal
            for name, feature in extra_linear_features(self._own).items()
        }
        active_features = (name for name in feature_exprs if self._numeric[name].any())
        terms = [
            f"{double_array_literal(self._numeric[name])}[{model_index}] * {feature_exprs[name]}"
            for name in active_features
        ]
        score_arrays = (
            double_array_literal([model.intercept for model in self.models]),
            "_home_parts",
            "_room_parts",
        )
        return expr(
            " + ".join(
                [*(f"{scores}[{model_index}]" for scores in score_arrays), *terms]
            )
        )

    def predict(
        self,
        prepared_df: DataFrame,
        model_index: int | str = 0,
        output_col: str = PREDICTION_COL,
    ) -> DataFrame:
        """Add a model's prediction, clipping negative values to 0."""
        return prepared_df.withColumn(
            output_col, self.estimate(model_index)
        ).withColumn(output_col, at_least_zero(col(output_col)))

    def _parts(
        self,
        features: SideFeatures,
        output_col: str,
        factor_col: str,
        keep_cols: Sequence[str],
    ) -> _PartialScores:
        """Compute each model's weighted sum of one side table's features, keeping `factor_col` for a physics term."""
        feature_names = [
            name
            for name in features.defaults
            if name == factor_col or self._numeric[name].any()
        ]
        weights = np.array([self._numeric[name] for name in feature_names]).T
        numeric_sum_sql = " + ".join(
            f"w[{i}] * {quoted(name)}" for i, name in enumerate(feature_names)
        )
        side_df, indicator_sum_sql = self._levels.summed(features)
        scores_sql = f"transform({double_array_literal(weights)}, (w, model) -> {numeric_sum_sql} + {indicator_sum_sql})"
        default_scores = weights @ [
            features.defaults[name] for name in feature_names
        ] + self._levels.total(features.null_indicators)
        if (active_index := self._sole_user(features, weights)) is None:
            output_sql = (
                f"coalesce({output_col}, {double_array_literal(default_scores)})"
            )
            n_bytes = 16 + 9 * len(self.models)
        else:
            # All other partial scores are 0. Joining a scalar lets far more homes or rooms fit in a broadcast.
            active_score_sql = f"coalesce({output_col}, {double_literal(default_scores[active_index])})"
            elements_sql = ", ".join(
                active_score_sql if i == active_index else "0D"
                for i in range(len(self.models))
            )
            scores_sql = f"{scores_sql}[{active_index}]"
            output_sql = f"array({elements_sql})"
            n_bytes = 0
        passthrough_cols = (name for name in side_df.columns if name in keep_cols)
        scores_df = side_df.selectExpr(
            *features.lookup.keys,
            *passthrough_cols,
            factor_col,
            f"{scores_sql} AS {output_col}",
        )
        post_join_cols = {
            output_col: expr(output_sql),
            factor_col: coalesce(factor_col, lit(features.defaults[factor_col])),
        }
        return _PartialScores(
            features.lookup.derive(scores_df, **{output_col: n_bytes}), post_join_cols
        )

    def _sole_user(self, features: SideFeatures, weights: np.ndarray) -> int | None:
        """Return the index of the only model with non-zero weights for these features (0 if none, None if several)."""
        is_active = weights.any(axis=1)
        spans = [
            span
            for span in self.recipe.layout.vocabulary.spans.values()
            if span[-1] in features.null_indicators
        ]
        if spans and len(self.models) > 1 and is_active.sum() <= 1:
            is_active |= self._levels.any_within(spans)
        return int(is_active.argmax()) if is_active.sum() <= 1 else None


class _PartialScores(NamedTuple):
    """A lookup of home or room partial scores. `finished` holds post-join expressions that fill in unmatched rows."""

    lookup: Lookup
    finished: dict[str, Column]

    def attach(
        self, rows: DataFrame, sizes: KeyCountsProvider | None = None
    ) -> DataFrame:
        return self.lookup.attach(rows, sizes=sizes).withColumns(self.finished)


class _InlineIndicatorWeights:
    """Indicator weights of narrow models, inlined in the query plan as a literal."""

    def __init__(self, models: Sequence[LinearWeights]):
        self.weights = np.array([model.indicators for model in models])

    def total(self, positions: list[int]) -> np.ndarray:
        return self.weights[:, positions].sum(axis=1)

    def any_within(self, spans: list[range]) -> np.ndarray:
        """Return whether each model has a non-zero weight at any position in `spans`."""
        return self.weights[:, list(chain(*spans))].any(axis=1)

    def summed(self, features: SideFeatures) -> tuple[DataFrame, str]:
        """Return the side table and SQL that sums a row's indicator weights for the model at SQL index `model`."""
        weight_sql = f"{double_array_literal(self.weights)}[model][at]"
        return (
            features.lookup.table,
            f"aggregate(indicators, 0D, (total, at) -> total + {weight_sql})",
        )


class _LookupIndicatorWeights:
    """Indicator weights of models too wide to inline, stored as a lookup from position to per-model weights."""

    def __init__(self, models: Sequence[LinearWeights]):
        self.n_models = len(models)
        weight_dfs = (
            model.indicator_table().withColumn("model", lit(i))
            for i, model in enumerate(models)
        )
        weights_by_model = expr(
            "map_from_entries(collect_list(struct(model, weight))) AS weights"
        )
        self.lookup = Lookup.of(
            reduce(DataFrame.union, weight_dfs)
            .groupBy("position")
            .agg(weights_by_model),
            "position",
        )

    def total(self, positions: list[int]) -> np.ndarray:
        matched_rows = self.lookup.table.where(
            col("position").isin(positions)
        ).collect()
        return np.array(
            [
                sum(row["weights"].get(i, 0.0) for row in matched_rows)
                for i in range(self.n_models)
            ]
        )

    def any_within(self, spans: list[range]) -> np.ndarray:
        weights_df = self.lookup.table.where(in_spans_sql("position", spans)).select(
            explode("weights")
        )
        (active_models,) = (
            weights_df.where("value <> 0").agg(collect_set("key")).first()
        )
        return np.isin(range(self.n_models), active_models)

    def summed(self, features: SideFeatures) -> tuple[DataFrame, str]:
        side_df = features.lookup.table
        slots = range(len(features.null_indicators))
        for slot in slots:
            side_df = self.lookup.attach(
                side_df.withColumn("position", get("indicators", slot))
            )
            side_df = side_df.withColumnRenamed("weights", f"_weights_{slot}")
        return side_df, " + ".join(
            f"coalesce(try_element_at(_weights_{slot}, model), 0D)" for slot in slots
        )
