"""Steps that reduce each side table to one row per join key and join it to the readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wattloom.operators.enrich import SideTables, with_forward_filled_weather
from wattloom.operators.homes import (
    compute_home_totals,
    with_room_type,
    fill_missing_counts,
)
from wattloom.operators.lookup import Lookup
from wattloom.operators.readings import with_split_column
from wattloom.operators.side_store import SideStore
from wattloom.operators.weather import MEASURES, METRICS, get_first_observations
from wattloom.schemas import ROOM_KEY, TRAIN, get_attribute_columns
from wattloom.sources.inputs import read_input, read_inputs


def resident_count(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the listed residents per home."""
    return compute_home_totals(**read_inputs(spark, input_dir, "persons"), ages=None)


def mean_resident_age(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the resident count and mean age per home, ignoring unparseable ages."""
    return compute_home_totals(**read_inputs(spark, input_dir, "persons"))


def electric_appliance_total(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the electric appliances in each home that has at least one appliance record."""
    return compute_home_totals(**read_inputs(spark, input_dir, "appliances"))


def other_appliance_total(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the small appliances in each home that appears in `other_appliances`."""
    return compute_home_totals(**read_inputs(spark, input_dir, "other_appliances"))


def weather_pivot(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the pivoted hourly weather with the source `row_id` of each value."""
    return get_first_observations(read_input(spark, input_dir, "weather"))


def _join_side_table(
    spark: SparkSession, input_dir: str, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Join `columns` from one side table to the readings, using the session's side table store if available."""
    if store := SideStore.of_session(spark, [table_name]):
        side_tables = store.side_tables()
        lookup = side_tables.rooms if table_name == "rooms" else side_tables.homes
    elif table_name == "rooms":
        lookup = Lookup.of(
            with_room_type(read_input(spark, input_dir, table_name)), *ROOM_KEY
        )
    else:
        side_df = read_input(spark, input_dir, table_name)
        lookup = Lookup.of(
            (
                side_df
                if table_name == "homes"
                else compute_home_totals(**{table_name: side_df})
            ),
            "homeid",
        )
    readings = read_input(spark, input_dir, "readings")
    return fill_missing_counts(lookup.only(*columns).attach(readings)).select(
        *readings.columns, *columns
    )


def join_homes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join home attributes to each reading."""
    return _join_side_table(spark, input_dir, "homes", get_attribute_columns("homes"))


def join_rooms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join room attributes to each reading, matching on both `homeid` and `roomid`."""
    return _join_side_table(spark, input_dir, "rooms", get_attribute_columns("rooms"))


def join_residents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join the home's resident count and mean resident age to each reading."""
    return _join_side_table(
        spark, input_dir, "persons", ["num_residents", "avg_resident_age"]
    )


def join_electric_appliances(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join the home-level electric appliance count to each reading."""
    return _join_side_table(spark, input_dir, "appliances", ["num_electric_appliances"])


def join_other_appliances(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join the home-level small appliance count to each reading."""
    return _join_side_table(
        spark, input_dir, "other_appliances", ["num_other_appliances"]
    )


def join_weather_nearest_hour(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join weather to each reading by location and nearest hour, without filling missing values."""
    tables = read_inputs(spark, input_dir, "readings", "homes", "weather")
    joined_df = SideTables.for_weather(
        tables, METRICS, tables["readings"]
    ).with_weather(tables["readings"])
    return joined_df.select(*tables["readings"].columns, "location", *METRICS)


def forward_fill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each reading's weather, forward-filling missing values in arrival order."""
    tables = read_inputs(spark, input_dir, "readings", "homes", "weather")
    filled_df = with_forward_filled_weather(
        with_split_column(tables["readings"], TRAIN),
        SideTables.for_weather(tables, MEASURES),
    )
    return filled_df.select("row_id", *MEASURES)
