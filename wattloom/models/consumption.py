"""End-to-end model that predicts consumption from raw readings."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession

from wattloom.features.physics import (
    NUMERIC_FEATURES,
    SIDE_INPUTS,
    PhysicsRecipe,
    build_physics_side_tables,
)
from wattloom.features.table import FeatureTable, Layout
from wattloom.models.linear import LeastSquares, Ridge
from wattloom.models.meter_sums import MeterSums
from wattloom.models.regressor import Regressor
from wattloom.models.scoring import PhysicsScorer
from wattloom.models.weights import LinearWeights
from wattloom.operators.columns import numeric_columns, with_backup_columns
from wattloom.operators.enrich import SideTables, select_undeclared_columns
from wattloom.operators.readings import with_parsed_time
from wattloom.operators.side_store import SideStore
from wattloom.operators.weather import MEASURES
from wattloom.schemas import LABEL_COL, METER_KEY, PREDICTION_COL, REQUEST_SCHEMA
from wattloom.sources.csv_files import rename_columns_by_position
from wattloom.sources.files import Files
from wattloom.sources.inputs import find_missing_inputs, read_inputs

_NON_FEATURE_COLUMNS = ("row_id", "id", PREDICTION_COL, LABEL_COL)
# Per-meter sums need a column per pair of signals. Above this many undeclared signals, summing full rows is cheaper.
_MAX_EXTRA_SIGNALS = 12

log = logging.getLogger(__name__)


def load_available_side_tables(
    spark: SparkSession,
    input_dir: str,
    unavailable: Sequence[str] = (),
    df: DataFrame | None = None,
) -> SideTables | None:
    """Load the physics side tables, or log a warning and return None if any is missing or listed in `unavailable`.

    A table that exists but cannot be read raises an error instead of triggering the fallback. A store configured on
    the session takes precedence over `input_dir`. If `df` is given, only the weather needed for its rows is included.
    """
    if not unavailable and (store := SideStore.of_session(spark, SIDE_INPUTS)):
        return store.side_tables(MEASURES, df)
    missing = sorted(
        {*find_missing_inputs(spark, input_dir, *SIDE_INPUTS), *unavailable}
    )
    if missing:
        log.warning(
            "side tables unavailable: %s; using only the rows' own numeric columns",
            ", ".join(missing),
        )
        return None
    return build_physics_side_tables(
        read_inputs(spark, input_dir, *SIDE_INPUTS, extra=True), df
    )


def build_fallback_features(df: DataFrame) -> FeatureTable:
    """Build features without side tables, using all numeric columns except row IDs, the prediction and the label."""
    return FeatureTable.from_columns(
        df, [name for name in numeric_columns(df) if name not in _NON_FEATURE_COLUMNS]
    )


class ConsumptionModel:
    """Combines the physics recipe with a regressor (ridge by default). `only` selects a subset of numeric features.

    Without `side_tables`, it falls back to the input's numeric columns. An unfitted model predicts 0.
    """

    def __init__(
        self,
        side_tables: SideTables | None = None,
        regressor: Regressor | None = None,
        only: Sequence[str] | None = None,
    ):
        self.side, self.only = side_tables, only
        self.regressor = regressor or Ridge()
        self.recipe: PhysicsRecipe | None = None

    @classmethod
    def of_parts(
        cls,
        side_tables: SideTables | None,
        recipe: PhysicsRecipe | None,
        regressor: Regressor,
    ) -> ConsumptionModel:
        """Create a model from a recipe and a regressor already fitted on that recipe's features."""
        model = cls(side_tables, regressor)
        model.recipe = recipe
        return model

    def fit(self, readings_df: DataFrame, time_filter: Column | None = None) -> Self:
        """Fit the recipe on all raw readings, and the regressor on those whose parsed time matches `time_filter`."""
        train_df = (
            readings_df
            if time_filter is None
            else with_parsed_time(readings_df).where(time_filter)
        )
        if self.side is None:
            self.regressor.fit(build_fallback_features(train_df))
        elif (
            self._works_from_sums(self.only or NUMERIC_FEATURES)
            and len(select_undeclared_columns(readings_df).columns)
            <= _MAX_EXTRA_SIGNALS
        ):
            meter_sums = MeterSums.of(
                readings_df, self.side, only=self.only, when=time_filter
            )
            self.recipe = meter_sums.recipe
            self.regressor.fit_equations(meter_sums.equations())
        else:
            self.recipe = PhysicsRecipe.fit(readings_df, self.side, self.only)
            self.regressor.fit(self.recipe.transform(train_df, self.side))
        return self

    def predict(
        self,
        df: DataFrame,
        keep: Sequence[str] = (),
        source_df: DataFrame | None = None,
    ) -> DataFrame:
        """Add or replace the `predicted` column on raw batch or streaming rows, leaving other columns unchanged.

        `keep` lists home or room string columns to add for grouping the results. If the input has exactly four columns
        and no recognised column name, they are mapped by position to time, home, room and circuit. `source_df` is
        passed to `PhysicsScorer.prepare`.
        """
        known_columns = {
            *REQUEST_SCHEMA.names,
            *(self.regressor.layout.names if self.regressor.layout else ()),
        }
        if len(df.columns) == len(REQUEST_SCHEMA) and known_columns.isdisjoint(
            df.columns
        ):
            df = rename_columns_by_position(df)
        is_linear = self.recipe is not None and self._works_from_sums(
            self.recipe.layout.numeric
        )
        df, restore_exprs = with_backup_columns(
            df.drop(PREDICTION_COL), METER_KEY if is_linear else ()
        )
        return self._scored(df, keep, source_df).selectExpr(
            *restore_exprs, *keep, PREDICTION_COL
        )

    def _works_from_sums(self, numeric_features: Sequence[str]) -> bool:
        """Return whether per-meter sums and per-home and per-room terms can replace row-level features."""
        return isinstance(self.regressor, LeastSquares) and set(
            numeric_features
        ) >= set(NUMERIC_FEATURES)

    def _scored(
        self, df: DataFrame, keep: Sequence[str], source_df: DataFrame | None
    ) -> DataFrame:
        regressor = self.regressor
        if self.recipe is None:
            layout = regressor.layout or Layout.of_numbers(df.sparkSession, ())
            return regressor.predict(FeatureTable.in_layout(df, layout))
        if self._works_from_sums(self.recipe.layout.numeric):
            scorer = PhysicsScorer(
                self.recipe,
                self.side,
                [regressor.weights or LinearWeights.zeros(regressor.layout)],
            )
            return scorer.predict(scorer.prepare(df, keep, source_df))
        return regressor.predict(self.recipe.transform(df, self.side, keep))

    def save(self, path: str) -> None:
        """Save the regressor, vocabulary and median floor area to a new directory."""
        self.regressor.save(path)
        if self.recipe:
            self.recipe.save(f"{path}/recipe")

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, side_tables: SideTables | None
    ) -> ConsumptionModel:
        """Load a saved model. Requires the current side tables, but no training data."""
        return cls.around(Regressor.load(spark, path), path, side_tables)

    @classmethod
    def around(
        cls, regressor: Regressor, path: str, side_tables: SideTables | None
    ) -> ConsumptionModel:
        """Load a saved model, reusing its already loaded regressor."""
        spark = regressor.layout.spark
        if not Files(spark).exists(f"{path}/recipe"):
            return cls(None, regressor)
        if side_tables is None:
            raise ValueError(
                f"the model in {path} was fitted with side tables and cannot score without them"
            )
        return cls.of_parts(
            side_tables, PhysicsRecipe.load(spark, f"{path}/recipe"), regressor
        )
