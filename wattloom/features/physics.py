"""Physics feature pipeline: heat loss and occupant activity, with fill values and categories fitted on training data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, hour, lit

from wattloom.features.encoded import PERIOD_COLUMNS
from wattloom.features.side import SideFeatures
from wattloom.features.table import FeatureTable, Layout
from wattloom.features.vocabulary import Vocabulary, count_rows_per_split
from wattloom.functions.physics import (
    INDOOR_TEMPERATURE,
    active_residents,
    is_active,
    room_heat_loss,
    temperature_or_default,
)
from wattloom.functions.sql_text import quoted
from wattloom.operators.columns import cast_and_fill_features
from wattloom.operators.enrich import (
    SideTables,
    enrich_per_dwelling,
    select_undeclared_columns,
)
from wattloom.operators.homes import fill_missing_counts
from wattloom.operators.lookup import Lookup, KeyCountsProvider
from wattloom.operators.ranks import overall_median
from wattloom.operators.readings import with_parsed_time
from wattloom.operators.side_store import SideStore
from wattloom.operators.weather import MEASURES, attach_weather
from wattloom.schemas import METER_KEY, ROOM_KEY, TIME_COL, get_attribute_columns
from wattloom.session import run_concurrently
from wattloom.sources.files import Files
from wattloom.sources.inputs import read_input, read_inputs
from wattloom.sources.staging import stage

SIDE_INPUTS = ("homes", "rooms", "persons", "appliances", "weather")
CATEGORICAL_COLUMNS = ("room_type", "location", "hometype")

_SIDE_TABLE_FEATURES = (
    *(
        name
        for name in (*get_attribute_columns("homes"), *get_attribute_columns("rooms"))
        if name not in (*CATEGORICAL_COLUMNS, *PERIOD_COLUMNS)
    ),
    "num_residents",
    "num_appliances",
)
# Features that are constant across all readings of a meter.
STATIC_FEATURES = (*METER_KEY, *_SIDE_TABLE_FEATURES)


class LinearFeature(NamedTuple):
    """A feature equal to `slope * (signal - root)` within a meter. `slope` is a SQL expression over static features."""

    signal: str
    slope: str = "1D"
    root: float = 0.0

    def at(self, signal_value: str) -> str:
        return f"{self.slope} * ({signal_value} - {self.root}D)"


# Each remaining feature is linear in one of the `signals`, so models can be fitted from per-meter sums.
TIME_VARYING_FEATURES = {
    "humidity": LinearFeature("humidity"),
    "temperature": LinearFeature("temperature"),
    "windspeed": LinearFeature("windspeed"),
    "hour": LinearFeature("hour"),
    "physics_heat_loss": LinearFeature("temperature", "-floorarea", INDOOR_TEMPERATURE),
    "is_active": LinearFeature("is_active"),
    "physics_activity": LinearFeature("is_active", "num_residents"),
}
NUMERIC_FEATURES = (*STATIC_FEATURES, *TIME_VARYING_FEATURES)


def build_physics_side_tables(
    tables: Mapping[str, DataFrame], df: DataFrame | None = None
) -> SideTables:
    """Build only the side tables this recipe needs, optionally restricted to the rows of `df`."""
    return SideTables(
        {name: tables[name] for name in SIDE_INPUTS}, MEASURES, ages=None, rows=df
    )


def load_physics_inputs(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, SideTables]:
    """Load the readings and side tables, keeping undeclared columns.

    Side tables come from the session's store if there is one, otherwise from `input_dir`.
    """
    if store := SideStore.of_session(spark, SIDE_INPUTS):
        return read_input(spark, input_dir, "readings", extra=True), store.side_tables(
            MEASURES
        )
    tables = read_inputs(spark, input_dir, "readings", *SIDE_INPUTS, extra=True)
    return tables["readings"], build_physics_side_tables(tables)


def numeric_feature_names(
    own: Sequence[str], side_tables: SideTables
) -> tuple[str, ...]:
    """Return `NUMERIC_FEATURES` followed by the undeclared columns of the readings (`own`), homes and rooms.

    All undeclared columns are treated as numeric.
    """
    return (
        *NUMERIC_FEATURES,
        *own,
        *select_undeclared_columns(side_tables.homes.table).columns,
        *select_undeclared_columns(side_tables.rooms.table).columns,
    )


def extra_linear_features(own: Sequence[str]) -> dict[str, LinearFeature]:
    """Map each undeclared readings column to a separate signal, with an alias that needs no SQL quoting."""
    return {name: LinearFeature(f"own{i}") for i, name in enumerate(own)}


def with_extra_signals(df: DataFrame, own: Sequence[str]) -> DataFrame:
    """Add the signal columns of `extra_linear_features`, filling missing or non-finite values with 0."""
    linear_features = extra_linear_features(own).items()
    signal_cols = {
        feature.signal: col(quoted(name)) if name in df.columns else lit(0.0)
        for name, feature in linear_features
    }
    return (
        cast_and_fill_features(
            df.withColumns(signal_cols), dict.fromkeys(signal_cols, 0.0)
        )
        if signal_cols
        else df
    )


def signals() -> dict[str, Column]:
    """Return the time-varying signal expressions, with nulls filled. Requires parsed time and weather columns."""
    return {
        "humidity": coalesce("humidity", lit(0.0)),
        "temperature": temperature_or_default("temperature"),
        "windspeed": coalesce("windspeed", lit(0.0)),
        "hour": coalesce(hour(TIME_COL), lit(0.0)),
        "is_active": is_active(hour(TIME_COL)).cast("double"),
    }


def _physics_terms(floorarea: Column) -> dict[str, Column]:
    return {
        "physics_heat_loss": room_heat_loss(floorarea, col("temperature")),
        "physics_activity": active_residents(col("num_residents"), hour(TIME_COL)),
    }


def with_time_varying_features(df: DataFrame) -> DataFrame:
    """Add the signals, plus the physics terms if their inputs are present. Requires parsed time and weather columns."""
    terms = (
        _physics_terms(col("floorarea"))
        if {"floorarea", "num_residents"} <= set(df.columns)
        else {}
    )
    return cast_and_fill_features(
        df.withColumns(signals()).withColumns(terms), dict.fromkeys(terms, 0.0)
    )


def median_floorarea(room_counts: DataFrame, rooms: Lookup) -> float | None:
    """Return the exact median floor area over training readings, given `count_rows_per_split` output per room."""
    return overall_median(
        rooms.only("floorarea").attach(room_counts), "floorarea", weight="n_train"
    )


def with_physics_terms(
    df: DataFrame, side_tables: SideTables, default_floorarea: float | None = None
) -> DataFrame:
    """Add only the two physics terms and their input columns. No fitting is required.

    A missing floor area falls back to `default_floorarea`; without a default, the row's heat loss is null.
    """
    sizes = side_tables.key_sizes(df)
    with_homes_df = fill_missing_counts(
        side_tables.homes.only("location", "num_residents").attach(
            with_parsed_time(df), sizes=sizes
        )
    )
    with_weather_df = attach_weather(
        with_homes_df, side_tables.weather.only("temperature"), sizes=sizes
    )
    joined_df = side_tables.rooms.only("room_type", "floorarea").attach(
        with_weather_df, sizes=sizes
    )
    filled_df = joined_df.withColumn(
        "temperature", temperature_or_default("temperature")
    )
    return filled_df.withColumns(
        _physics_terms(coalesce("floorarea", lit(default_floorarea)))
    )


@dataclass(frozen=True, eq=False)
class PhysicsRecipe:
    """Feature layout and fill value fitted on training data. Once fitted, each row is transformed independently."""

    layout: Layout
    floorarea: float | None

    @classmethod
    def fit(
        cls,
        readings: DataFrame,
        side_tables: SideTables,
        feature_subset: Sequence[str] | None = None,
    ) -> PhysicsRecipe:
        """Fit on raw readings. Pass `feature_subset` for a cheaper recipe limited to those numeric features.

        The physics terms require both `floorarea` and `num_residents` in the subset.
        """
        return cls.of_uses(
            count_rows_per_split(readings, *ROOM_KEY),
            side_tables,
            feature_subset,
            select_undeclared_columns(readings).columns,
        )

    @classmethod
    def of_uses(
        cls,
        room_counts: DataFrame,
        side_tables: SideTables,
        feature_subset: Sequence[str] | None = None,
        own: Sequence[str] = (),
    ) -> PhysicsRecipe:
        """Fit from per-room `count_rows_per_split` output and the readings' undeclared column names (`own`).

        Nothing else from the readings affects the fit.
        """
        if feature_subset is not None:
            median = (
                median_floorarea(room_counts, side_tables.rooms)
                if "floorarea" in feature_subset
                else None
            )
            return cls(Layout.of_numbers(side_tables.spark, feature_subset), median)
        room_counts = stage(room_counts).table
        categorical_df = side_tables.rooms.only("room_type").attach(
            side_tables.homes.only("location", "hometype").attach(room_counts)
        )
        vocabulary, median = run_concurrently(
            side_tables.spark,
            lambda: Vocabulary.fit(CATEGORICAL_COLUMNS, categorical_df),
            lambda: median_floorarea(room_counts, side_tables.rooms),
        )
        return cls(Layout(numeric_feature_names(own, side_tables), vocabulary), median)

    def save(self, path: str) -> None:
        self.layout.save(path)
        Files(self.layout.spark).write_json(
            f"{path}/fill_values.json", {"floorarea": self.floorarea}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PhysicsRecipe:
        return cls(
            Layout.load(spark, path),
            **Files(spark).read_json(f"{path}/fill_values.json"),
        )

    def side_features(
        self, side_tables: SideTables
    ) -> tuple[SideFeatures, SideFeatures]:
        """Return the home features and the room features."""
        homes = side_tables.homes.derive(
            side_tables.homes.table.withColumnRenamed(
                "num_electric_appliances", "num_appliances"
            )
        )
        rooms = SideFeatures.of(
            side_tables.rooms, self.layout, {"floorarea": self.floorarea or 0.0}
        )
        return SideFeatures.of(homes, self.layout), rooms

    def transform(
        self, df: DataFrame, side_tables: SideTables, keep_cols: Sequence[str] = ()
    ) -> FeatureTable:
        """Compute features for raw batch or streaming rows, retaining `location` and the side-table string columns in `keep_cols`."""
        (homes, rooms), sizes = self.side_features(side_tables), side_tables.key_sizes(
            df
        )
        if _needs_room_join(rooms, keep_cols):
            homes, rooms = self.side_features(side_tables.of_dwellings(df))

        def join_side_features(
            input_df: DataFrame, sizes: KeyCountsProvider | None = None
        ) -> DataFrame:
            with_homes_df = homes.attach(
                input_df, [name for name in keep_cols if name != "location"], sizes
            )
            return _join_room_features(with_homes_df, rooms, keep_cols, sizes)

        # Join home and room features last so they are never shuffled.
        with_weather_df = side_tables.with_weather(df, sizes)
        use_direct_join = (
            df.isStreaming
            or not _needs_room_join(rooms, keep_cols)
            or rooms.packed(keep_cols).is_broadcast
        )
        joined_df = (
            join_side_features(with_weather_df, sizes)
            if use_direct_join
            else enrich_per_dwelling(with_weather_df, join_side_features, df)
        )
        joined_df = cast_and_fill_features(joined_df, dict.fromkeys(METER_KEY, 0.0))
        if extra_defaults := dict.fromkeys(
            (name for name in self.layout.numeric if name not in NUMERIC_FEATURES), 0.0
        ):
            missing_cols = {
                name: lit(0.0)
                for name in extra_defaults
                if name not in joined_df.columns
            }
            joined_df = cast_and_fill_features(joined_df, extra_defaults).withColumns(
                missing_cols
            )
        return FeatureTable(with_time_varying_features(joined_df), self.layout)

    def with_fixed_features(
        self, meters: DataFrame, side_tables: SideTables
    ) -> DataFrame:
        """Add `STATIC_FEATURES` and `indicators` to rows with the meter key columns, which are cast to double."""
        homes, rooms = self.side_features(side_tables.of_dwellings(meters))
        return cast_and_fill_features(
            _join_room_features(homes.attach(meters), rooms),
            dict.fromkeys(METER_KEY, 0.0),
        )


def _join_room_features(
    df: DataFrame,
    rooms: SideFeatures,
    keep_cols: Sequence[str] = (),
    sizes: KeyCountsProvider | None = None,
) -> DataFrame:
    return (
        rooms.attach(df, keep_cols, sizes) if _needs_room_join(rooms, keep_cols) else df
    )


def _needs_room_join(rooms: SideFeatures, keep_cols: Sequence[str]) -> bool:
    return bool(rooms.defaults or rooms.null_indicators or keep_cols)
