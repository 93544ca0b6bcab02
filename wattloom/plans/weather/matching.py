"""Join weather to readings without leakage from other locations or future observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, floor, last, struct

from wattloom.functions.times import (
    SECONDS_PER_HOUR,
    epoch_seconds,
    from_epoch_seconds,
    nearest_epoch_hour,
)
from wattloom.operators.enrich import SideTables
from wattloom.operators.homes import build_home_lookup
from wattloom.operators.lookup import Lookup
from wattloom.operators.readings import with_parsed_time
from wattloom.operators.weather import MEASURES, attach_weather, hourly
from wattloom.schemas import TIME_COL
from wattloom.session import run_concurrently
from wattloom.sources.inputs import read_inputs
from wattloom.sources.staging import stage


def fill_weather_by_location(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each reading's weather, forward-filled from earlier readings at the same location.

    Readings with the same location and nearest hour share their weather, so the fill runs over the distinct
    hours that have readings. The time span bounds their number, and the readings themselves are never sorted.
    """
    tables = read_inputs(spark, input_dir, "readings", "homes", "weather")
    side_tables = SideTables.for_weather(tables, MEASURES)
    readings = side_tables.with_location(with_parsed_time(tables["readings"]))
    distinct_keys = readings.select(
        "location", nearest_epoch_hour(TIME_COL).alias("weather_hour")
    ).distinct()
    location_hours = stage(distinct_keys).table.dropna()
    fill_window = (
        Window.partitionBy("location")
        .orderBy("weather_hour")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    n_non_null = expr(" + ".join(f"IF({name} IS NULL, 0, 1)" for name in MEASURES))
    filled_df = (
        side_tables.weather.attach(location_hours)
        .withColumn("n_observed", n_non_null)
        .withColumns(
            {name: last(name, ignorenulls=True).over(fill_window) for name in MEASURES}
        )
        .withColumn("n_filled", n_non_null - col("n_observed"))
    )
    joined_df = attach_weather(
        readings, Lookup.of(filled_df, *side_tables.weather.keys)
    )
    return joined_df.selectExpr(
        "row_id", "location", TIME_COL, *MEASURES, "coalesce(n_filled, 0) AS n_filled"
    )


def weather_as_of(
    spark: SparkSession, input_dir: str, max_age_hours: int = 6
) -> DataFrame:
    """Return the latest temperature observed at or before each reading, if it is at most `max_age_hours` old.

    Each location and hour gets an array of its observations, plus the latest earlier observation. This turns
    the as-of join into an equi-join, and each array holds at most one entry per second.
    """
    tables = read_inputs(spark, input_dir, "readings", "homes", "weather")
    temperatures = hourly(tables["weather"], ["temperature"]).where(
        "temperature IS NOT NULL"
    )
    observation = struct(epoch_seconds("date_hour").alias("second"), "temperature")
    hourly_candidates = (
        temperatures.select(
            col("locationid").alias("location"), observation.alias("seen")
        )
        .selectExpr("*", f"explode(sequence(0, {max_age_hours})) AS later")
        .groupBy(
            "location", expr(f"floor(seen.second / {SECONDS_PER_HOUR}) + later AS hour")
        )
        .agg(
            expr("max(IF(later > 0, seen, NULL)) AS before"),
            expr(
                "sort_array(collect_list(IF(later = 0, seen, NULL)), false) AS during"
            ),
        )
    )
    location_lookup, candidate_lookup = run_concurrently(
        spark,
        lambda: build_home_lookup(tables["homes"], "location"),
        lambda: Lookup.of(hourly_candidates, "location", "hour"),
    )
    readings = location_lookup.attach(
        with_parsed_time(tables["readings"]).withColumn("now", epoch_seconds(TIME_COL))
    )
    joined_df = (
        candidate_lookup.attach(
            readings.withColumn("hour", floor(col("now") / SECONDS_PER_HOUR))
        )
        .withColumn(
            "latest",
            expr(
                "coalesce(get(filter(during, seen -> seen.second <= now), 0), before)"
            ),
        )
        .withColumn(
            "fresh",
            expr(
                f"IF(now - latest.second <= {max_age_hours * SECONDS_PER_HOUR}, latest, NULL)"
            ),
        )
    )
    observed_at = from_epoch_seconds("fresh.second").alias("observed_at")
    age_seconds = expr("now - fresh.second AS age_seconds")
    return joined_df.select(
        "row_id", "location", observed_at, "fresh.temperature", age_seconds
    )
