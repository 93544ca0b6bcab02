"""Steps that read, filter and reshape the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.features.physics import SIDE_INPUTS
from wattloom.features.table import FeatureTable
from wattloom.models.consumption import load_available_side_tables
from wattloom.operators.columns import cast_to_doubles, numeric_columns, text_columns
from wattloom.operators.homes import electric, with_room_type
from wattloom.operators.readings import (
    to_readings_schema,
    filter_split,
    union_train_and_scoring,
    with_split_column,
)
from wattloom.operators.weather import filter_metrics
from wattloom.schemas import REQUESTS_DATASET, ROOM_KEY, SCORE, TRAIN
from wattloom.session import run_concurrently
from wattloom.sources.deliveries import parse_deliveries, parse_requests
from wattloom.sources.inputs import find_missing_inputs, read_input, read_inputs
from wattloom.sources.staging import create_df_from_rows


def csv_scan(
    spark: SparkSession, input_dir: str, dataset: str = "readings"
) -> DataFrame:
    """Parse the delivered CSV lines of one dataset into typed rows."""
    return parse_deliveries(
        read_input(spark, input_dir, "csv_lines"), [dataset]
    ).accepted(dataset)


def positional_readings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the lines of headerless request files into four named, typed columns."""
    return parse_requests(read_input(spark, input_dir, "csv_lines")).accepted(
        REQUESTS_DATASET
    )


def side_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each side table's availability and row count. The physics model uses them only if all five exist."""
    missing_inputs = find_missing_inputs(spark, input_dir, *SIDE_INPUTS)
    tables = read_inputs(
        spark, input_dir, *(name for name in SIDE_INPUTS if name not in missing_inputs)
    )
    is_used = load_available_side_tables(spark, input_dir) is not None
    row_counts = dict(
        zip(
            tables, run_concurrently(spark, *(table.count for table in tables.values()))
        )
    )
    rows = [
        (name, name in row_counts, row_counts.get(name), is_used)
        for name in SIDE_INPUTS
    ]
    return create_df_from_rows(
        spark,
        rows,
        "side_table string, is_available boolean, n_rows bigint, is_used boolean",
    )


def filter_electric(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the appliances classified as electric."""
    return electric(read_input(spark, input_dir, "appliances"))


def filter_weather_types(spark: SparkSession, input_dir: str) -> DataFrame:
    """Filter the weather rows to the four metrics used as features."""
    return filter_metrics(read_input(spark, input_dir, "weather"))


def rename_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the rooms table with its post-join column names."""
    return with_room_type(read_input(spark, input_dir, "rooms"))


def drop_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Drop the placeholder prediction column from the scoring rows; it must never be used as a feature."""
    return to_readings_schema(read_input(spark, input_dir, "scoring_rows"))


def tag_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Tag the readings as the training split."""
    return with_split_column(read_input(spark, input_dir, "readings"), TRAIN)


def union_by_name(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union the training and scoring rows into one table with a `split` column."""
    return union_train_and_scoring(
        **read_inputs(spark, input_dir, "readings", "scoring_rows")
    )


def split_by_tag(spark: SparkSession, input_dir: str, split: str = SCORE) -> DataFrame:
    """Filter the unioned table to one split and drop the `split` column."""
    return filter_split(union_by_name(spark, input_dir), split).drop("split")


def select_string_columns(
    spark: SparkSession, input_dir: str, table: str = "homes"
) -> DataFrame:
    """Select an input table's key and the string columns to be encoded."""
    df = read_input(spark, input_dir, table)
    return df.select(df.columns[0], *text_columns(df))


def select_numeric_columns(
    spark: SparkSession, input_dir: str, table: str = "rooms"
) -> DataFrame:
    """Select an input table's numeric columns, which can be used as features without encoding."""
    df = read_input(spark, input_dir, table)
    return df.select(*numeric_columns(df))


def cast_double(spark: SparkSession, input_dir: str, table: str = "rooms") -> DataFrame:
    """Cast every column of an input table to double. Non-numeric and non-finite values become null."""
    df = read_input(spark, input_dir, table)
    return cast_to_doubles(df, df.columns)


def carry_label(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a minimal feature table in its storage layout: imputed features, with the unmodified label last."""
    return (
        FeatureTable.from_columns(tag_split(spark, input_dir), ROOM_KEY)
        .published()
        .drop("indicators")
    )
