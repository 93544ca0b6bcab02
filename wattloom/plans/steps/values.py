"""Column-level transformation steps that return source values alongside the derived columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hour

from wattloom.features.physics import signals, with_physics_terms
from wattloom.functions.household import band_age, open_ended_count
from wattloom.functions.numbers import at_least_zero, from_tenths, parse_decimal
from wattloom.functions.physics import is_active
from wattloom.functions.times import (
    calendar_categories,
    calendar_parts,
    cyclic_coordinates,
    nearest_hour,
)
from wattloom.operators.enrich import SideTables
from wattloom.operators.readings import with_parsed_time
from wattloom.operators.weather import MEASURES, filter_metrics
from wattloom.schemas import LABEL_COL, TIME_COL
from wattloom.sources.inputs import read_input, read_inputs


def age_band_value(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert each resident's age band to the numeric age used in features."""
    age = band_age(col("ageband")).alias("age")
    return read_input(spark, input_dir, "persons").select("personid", "ageband", age)


def capped_count(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse each small appliance's count as a number."""
    count = open_ended_count(col("number")).alias("n_appliances")
    return read_input(spark, input_dir, "other_appliances").select(
        "otherapplianceid", "number", count
    )


def coerce_numeric(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse each weather value as a number, returning null if it is not numeric."""
    parsed_value = parse_decimal(col("value")).alias("number")
    return read_input(spark, input_dir, "weather").select(
        "row_id", "value", parsed_value
    )


def scale_tenths(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert temperature, humidity and wind speed from tenths to whole units."""
    measures = filter_metrics(read_input(spark, input_dir, "weather"), MEASURES)
    return measures.select(
        "row_id",
        "weather_type",
        from_tenths(parse_decimal(col("value"))).alias("measure"),
    )


def parse_timestamp(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse each reading's timestamp, returning null if it is invalid."""
    return with_parsed_time(read_input(spark, input_dir, "readings")).select(
        "row_id", TIME_COL
    )


def round_to_hour(spark: SparkSession, input_dir: str) -> DataFrame:
    """Round each reading's timestamp to the nearest hour for the weather join."""
    return parse_timestamp(spark, input_dir).withColumn(
        "date_hour", nearest_hour(TIME_COL)
    )


def time_parts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract each reading's hour, month and weekday."""
    return parse_timestamp(spark, input_dir).withColumns(calendar_parts(TIME_COL))


def time_categories(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive the calendar recipe's categorical time features for each reading."""
    return parse_timestamp(spark, input_dir).withColumns(calendar_categories(TIME_COL))


def cyclic_time(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive the cyclic recipe's time features for each reading."""
    return parse_timestamp(spark, input_dir).withColumns(cyclic_coordinates(TIME_COL))


def active_hours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag readings taken during active hours, when residents are awake."""
    return parse_timestamp(spark, input_dir).withColumn(
        "is_active", is_active(hour(TIME_COL))
    )


def fill_constant(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fill each reading's missing weather with the physics recipe's defaults: 10 for temperature, otherwise 0."""
    tables = read_inputs(spark, input_dir, "readings", "homes", "weather")
    joined_df = SideTables.for_weather(tables, MEASURES).with_weather(
        tables["readings"]
    )
    return joined_df.withColumns(signals()).select("row_id", *MEASURES)


def _compute_physics_terms(spark: SparkSession, input_dir: str) -> DataFrame:
    tables = read_inputs(
        spark, input_dir, "readings", "homes", "rooms", "persons", "weather"
    )
    return with_physics_terms(
        tables["readings"], SideTables(tables, ["temperature"], ages=None)
    )


def heat_loss(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each reading's heat loss term: floor area times heating degrees."""
    return _compute_physics_terms(spark, input_dir).select(
        "row_id", "floorarea", "temperature", "physics_heat_loss"
    )


def occupant_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each reading's activity term: the number of residents awake at that time."""
    return _compute_physics_terms(spark, input_dir).select(
        "row_id", TIME_COL, "num_residents", "physics_activity"
    )


def clip_negative(spark: SparkSession, input_dir: str) -> DataFrame:
    """Clip negative consumption to 0, the same lower bound applied to all predictions."""
    clipped = at_least_zero(col(LABEL_COL)).alias("clipped_wh")
    return read_input(spark, input_dir, "readings").select("row_id", LABEL_COL, clipped)
