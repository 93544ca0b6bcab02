"""Weather time series per location. Window partitions hold one row per hour or day, so the time span bounds their size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lead,
    max_by,
    min_by,
    to_date,
    year,
)

from wattloom.functions.numbers import parse_decimal
from wattloom.functions.physics import INDOOR_TEMPERATURE, heating_degrees
from wattloom.functions.times import SECONDS_PER_HOUR, hour_start, time_bucket_index
from wattloom.operators.weather import (
    STATION_TIME_KEYS,
    hourly_temperatures,
    observations,
)
from wattloom.sources.inputs import read_input


def interpolate_weather_gaps(
    spark: SparkSession, input_dir: str, max_missing: int = 6
) -> DataFrame:
    """Linearly interpolate hourly temperatures across gaps of up to `max_missing` hours. Longer gaps are not filled."""
    temperatures = hourly_temperatures(read_input(spark, input_dir, "weather"))
    observed_df = temperatures.withColumn(
        "hour", time_bucket_index("date_hour", SECONDS_PER_HOUR)
    )
    location_window = Window.partitionBy("locationid").orderBy("hour")
    intervals = observed_df.withColumns(
        {
            "length": lead("hour").over(location_window) - col("hour"),
            "rise": lead("temperature").over(location_window) - col("temperature"),
        }
    )
    exploded_df = intervals.selectExpr(
        "*",
        f"explode(sequence(0L, IF(length <= {max_missing + 1}, length - 1, 0))) AS step",
    )
    return exploded_df.select(
        "locationid",
        hour_start(col("hour") + col("step")).alias("date_hour"),
        expr(
            "IF(step = 0, temperature, temperature + rise * step / length) AS temperature"
        ),
        expr("step > 0 AS interpolated"),
    )


def heating_degree_days(
    spark: SparkSession, input_dir: str, base: float = INDOOR_TEMPERATURE
) -> DataFrame:
    """Compute each location's daily temperature stats, and its daily and year-to-date degree days below `base`."""
    daily_stats = (
        hourly_temperatures(read_input(spark, input_dir, "weather"))
        .groupBy("locationid", to_date("date_hour").alias("day"))
        .agg(
            count("*").cast("int").alias("n_hours"),
            F.min("temperature").alias("min_temperature"),
            avg("temperature").alias("mean_temperature"),
            F.max("temperature").alias("max_temperature"),
            avg(heating_degrees(col("temperature"), base)).alias("degree_days"),
        )
    )
    ytd_window = Window.partitionBy("locationid", year("day")).orderBy("day")
    return daily_stats.withColumn("year_to_date", F.sum("degree_days").over(ytd_window))


def weather_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find observations reported with conflicting raw values.

    `junk_first` flags numeric metrics where an unparseable first value masks a later valid one.
    """
    group_keys = [*STATION_TIME_KEYS, "weather_type"]
    value_counts = (
        observations(read_input(spark, input_dir, "weather"))
        .groupBy(*group_keys, "value")
        .agg(
            count("*").alias("n"),
            F.min("row_id").alias("first"),
            F.max("row_id").alias("last"),
        )
        .withColumn("is_number", parse_decimal(col("value")).isNotNull())
    )
    conflicts = value_counts.groupBy(*group_keys).agg(
        F.sum("n").alias("n_rows"),
        count("*").alias("n_values"),
        min_by("value", "first").alias("first_text"),
        max_by("value", "last").alias("last_text"),
        expr(
            "weather_type <> 'conditions' AND any(is_number) AND NOT min_by(is_number, first) AS junk_first"
        ),
    )
    return conflicts.where("n_values > 1")
