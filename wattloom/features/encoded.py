"""Cyclic and calendar feature recipes: numeric columns, one-hot encoded string columns and time features."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import NumericType, StringType

from wattloom.features.side import build_dwelling_feature_table
from wattloom.features.table import FeatureTable, Layout, first_complete_values
from wattloom.features.vocabulary import Vocabulary, count_rows_per_split
from wattloom.functions.times import calendar_categories, cyclic_coordinates
from wattloom.operators.columns import numeric_columns, text_columns
from wattloom.operators.enrich import SideTables, with_forward_filled_weather
from wattloom.operators.homes import HOME_TOTALS
from wattloom.operators.weather import MEASURES
from wattloom.schemas import METER_KEY, ROOM_KEY, TIME_COL, get_attribute_columns
from wattloom.session import submit_in_background

DWELLING_CATEGORICAL_COLUMNS = (
    "type",
    *get_attribute_columns("homes", StringType),
    *get_attribute_columns("rooms", StringType),
)
SHARED_NUMERIC_COLUMNS = (
    *ROOM_KEY,
    *get_attribute_columns("homes", NumericType),
    *get_attribute_columns("rooms", NumericType),
    *HOME_TOTALS,
    *sorted(MEASURES),
)
# High cardinality: nearly every home has a distinct start time, so the one-hot width grows with the number of homes.
PERIOD_COLUMNS = ("starttime", "endtime")


@dataclass(frozen=True)
class EncodedRecipe:
    """A feature recipe that fits its vocabulary on both training and scoring rows, so they share the same features."""

    time_columns: Callable[[str], dict[str, Column]]
    numeric: tuple[str, ...]
    encoded: tuple[str, ...]

    def without(self, columns: Sequence[str]) -> EncodedRecipe:
        """Return a copy that excludes `columns` from one-hot encoding."""
        return replace(
            self, encoded=tuple(name for name in self.encoded if name not in columns)
        )

    def with_extras(self, extra_dfs: Sequence[DataFrame]) -> EncodedRecipe:
        """Return a copy that adds the columns of `extra_dfs`: numeric ones as is, string ones one-hot encoded."""
        numeric_cols, string_cols = (
            [name for df in extra_dfs for name in selector(df)]
            for selector in (numeric_columns, text_columns)
        )
        time_cols = self.time_columns(TIME_COL)
        encoded = sorted(
            (*self.encoded, *string_cols), key=lambda name: name in time_cols
        )
        return replace(
            self, numeric=(*self.numeric, *numeric_cols), encoded=tuple(encoded)
        )

    def learn_layout(
        self,
        df: DataFrame,
        side_tables: SideTables,
        with_weather_df: DataFrame | None = None,
    ) -> Layout:
        """Fit the feature layout to the category levels in `df`, whose rows are tagged with their split.

        Rows are pre-aggregated per meter before the dwelling's string columns are joined.
        Pass `with_weather_df` to reuse the same rows with timestamps already parsed and weather joined.
        """
        time_features_df = (
            with_weather_df or side_tables.with_weather(df)
        ).withColumns(self.time_columns(TIME_COL))
        meter_counts_df = side_tables.with_dwelling(
            count_rows_per_split(df, *METER_KEY)
        )
        time_varying_cols = [
            name for name in self.encoded if name not in meter_counts_df.columns
        ]
        count_dfs = (
            [
                meter_counts_df,
                count_rows_per_split(time_features_df, *time_varying_cols),
            ]
            if time_varying_cols
            else [meter_counts_df]
        )
        return Layout(self.numeric, Vocabulary.fit(self.encoded, *count_dfs))

    def from_raw(self, df: DataFrame, side_tables: SideTables) -> FeatureTable:
        """Build features from split-tagged raw rows, including undeclared columns of the rows, homes and rooms."""
        filled_future = submit_in_background(
            side_tables.spark, lambda: with_forward_filled_weather(df, side_tables)
        )
        origin = first_complete_values(df, ROOM_KEY)
        recipe = self.with_extras(side_tables.extra_columns(df))
        # Recomputing broadcast joins is faster than waiting for the forward fill; recomputing shuffle joins is not.
        layout = recipe.learn_layout(
            df,
            side_tables,
            None if side_tables.is_weather_broadcast else filled_future.result(),
        )
        return replace(
            recipe.from_carried(filled_future.result(), side_tables, layout.vocabulary),
            origin=origin,
        )

    def from_carried(
        self, filled_df: DataFrame, side_tables: SideTables, vocabulary: Vocabulary
    ) -> FeatureTable:
        """Build features from rows with forward-filled weather.

        `vocabulary` must begin with this recipe's encoded columns.
        """
        layout = Layout(self.numeric, vocabulary.leading(self.encoded))
        time_features_df = filled_df.withColumns(self.time_columns(TIME_COL))
        return build_dwelling_feature_table(
            time_features_df,
            side_tables,
            layout,
            [name for name in self.numeric if name in time_features_df.columns],
        )


CYCLIC_RECIPE = EncodedRecipe(
    cyclic_coordinates,
    numeric=(*SHARED_NUMERIC_COLUMNS, "hour_sin", "hour_cos", "month_sin", "month_cos"),
    encoded=(*DWELLING_CATEGORICAL_COLUMNS, "conditions"),
)
CALENDAR_RECIPE = EncodedRecipe(
    calendar_categories,
    numeric=SHARED_NUMERIC_COLUMNS,
    encoded=(
        *DWELLING_CATEGORICAL_COLUMNS,
        "conditions",
        "hour_cat",
        "month_cat",
        "weekday_cat",
    ),
)
ENCODED_RECIPES = {"cyclic": CYCLIC_RECIPE, "calendar": CALENDAR_RECIPE}
