"""Steps that expose the fitted state of the feature recipes and the layout of their feature tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from wattloom.features.encoded import CYCLIC_RECIPE, DWELLING_CATEGORICAL_COLUMNS
from wattloom.features.physics import (
    CATEGORICAL_COLUMNS,
    PhysicsRecipe,
    median_floorarea,
    load_physics_inputs,
)
from wattloom.features.side import with_dwelling_features
from wattloom.features.table import Layout
from wattloom.features.vocabulary import Vocabulary, count_rows_per_split
from wattloom.operators.columns import cast_and_fill_features
from wattloom.operators.enrich import SideTables
from wattloom.operators.readings import union_train_and_scoring
from wattloom.schemas import METER_KEY, ROOM_KEY
from wattloom.sources.inputs import read_inputs
from wattloom.sources.staging import create_df_from_rows


def _load_readings_and_side_tables(
    spark: SparkSession, input_dir: str, *side_inputs: str
) -> tuple[DataFrame, SideTables]:
    tables = read_inputs(spark, input_dir, "readings", *side_inputs)
    return tables["readings"], SideTables(tables)


def exact_median(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact median floor area used to impute missing values."""
    readings, side_tables = _load_readings_and_side_tables(spark, input_dir, "rooms")
    median = median_floorarea(
        count_rows_per_split(readings, *ROOM_KEY), side_tables.rooms
    )
    return create_df_from_rows(spark, [(median,)], "median_floorarea double")


def impute_median(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each reading's floor area, imputing missing values with the median."""
    readings, side_tables = _load_readings_and_side_tables(spark, input_dir, "rooms")
    floor_areas = (
        side_tables.rooms.only("floorarea")
        .attach(readings)
        .select("row_id", "floorarea")
    )
    return cast_and_fill_features(
        floor_areas,
        {
            "floorarea": median_floorarea(
                count_rows_per_split(readings, *ROOM_KEY), side_tables.rooms
            )
            or 0.0
        },
    )


def category_levels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the indexed levels of room type, location and home type that occur in the readings."""
    readings, side_tables = _load_readings_and_side_tables(
        spark, input_dir, "homes", "rooms"
    )
    return Vocabulary.fit(
        CATEGORICAL_COLUMNS,
        side_tables.with_dwelling(count_rows_per_split(readings, *ROOM_KEY)),
    ).table.drop("n_score")


def _one_hot_encode(
    spark: SparkSession, input_dir: str, columns: Sequence[str]
) -> DataFrame:
    readings, side_tables = _load_readings_and_side_tables(
        spark, input_dir, "homes", "rooms"
    )
    layout = Layout(
        (),
        Vocabulary.fit(
            columns,
            side_tables.with_dwelling(count_rows_per_split(readings, *METER_KEY)),
        ),
    )
    return with_dwelling_features(
        readings.select("row_id", *METER_KEY), side_tables, layout
    ).select("row_id", "indicators")


def one_hot_listed(spark: SparkSession, input_dir: str) -> DataFrame:
    """One-hot encode each reading's room type, location and home type."""
    return _one_hot_encode(spark, input_dir, CATEGORICAL_COLUMNS)


def one_hot_all_strings(spark: SparkSession, input_dir: str) -> DataFrame:
    """One-hot encode each reading's circuit type and all string columns of its home and room."""
    return _one_hot_encode(spark, input_dir, DWELLING_CATEGORICAL_COLUMNS)


def table_shape(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the row and feature counts of the cyclic feature tables without building them."""
    tables = read_inputs(
        spark, input_dir, "readings", "scoring_rows", "weather", "homes", "rooms"
    )
    combined_df = union_train_and_scoring(tables["readings"], tables["scoring_rows"])
    n_features = CYCLIC_RECIPE.learn_layout(
        combined_df, SideTables(tables, ["conditions"])
    ).width
    return combined_df.groupBy("split").agg(
        count("*").alias("n_rows"), lit(n_features).cast("bigint").alias("n_features")
    )


def design_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each reading's physics features as sparse `positions` and `values`, with a leading 1 for the intercept."""
    readings, side_tables = load_physics_inputs(spark, input_dir)
    return (
        PhysicsRecipe.fit(readings, side_tables)
        .transform(readings, side_tables)
        .design()
        .select("row_id", "positions", "values")
    )
