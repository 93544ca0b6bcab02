"""Extrapolate a few weeks of readings to a full year by running the physics model over a location's weather history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, count, expr, lit, month
from pyspark.sql.pandas.types import from_arrow_schema

from wattloom.features.physics import load_physics_inputs, signals
from wattloom.functions.times import hour_start
from wattloom.models import kernels
from wattloom.models.linear import DEFAULT_PENALTY
from wattloom.models.meter_sums import MeterSums
from wattloom.models.weights import LinearWeights
from wattloom.operators.lookup import Lookup
from wattloom.operators.readings import filter_valid_readings
from wattloom.schemas import METER_KEY, TIME_COL
from wattloom.session import run_concurrently
from wattloom.sources.staging import stage

HOURS_PER_YEAR = 8760
# A location's homes are hashed into partitions of about this many meters, and its weather hours are replicated to each.
# A home with more meters than this is itself split across partitions.
METERS_PER_PART = 2048


def annual_consumption_estimate(
    spark: SparkSession,
    input_dir: str,
    min_readings: int = 48,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Estimate each home's annual and peak hourly consumption by scoring its meters for every hour with a temperature.

    Meters with fewer than `min_readings` valid readings are excluded. A meter's prediction is linear in a few hourly
    signals, so only the coefficients and signals are shuffled. Their product is computed in blocks within each task.
    """
    readings, side_tables = load_physics_inputs(spark, input_dir)
    eligible_meters = (
        filter_valid_readings(readings)
        .groupBy(*METER_KEY)
        .count()
        .where(col("count") >= min_readings)
    )
    meter_sums, meters = run_concurrently(
        spark,
        lambda: MeterSums.of(readings, side_tables),
        lambda: stage(
            side_tables.with_location(
                eligible_meters.selectExpr(*METER_KEY, "homeid AS _home")
            )
        ).table,
    )
    weights = meter_sums.equations().ridge(penalty) or LinearWeights.zeros(
        meter_sums.recipe.layout
    )
    location_partitions = _count_partitions_by_key(meters, "location", "n_parts")
    home_partitions = _count_partitions_by_key(meters, "_home", "n_pieces")

    salt_expr = f"pmod(hash({', '.join(METER_KEY)}), n_pieces)"
    salted_meters = home_partitions.attach(
        location_partitions.attach(meters, "inner", ids=METER_KEY), ids=METER_KEY
    )
    salted_meters = salted_meters.selectExpr(
        "*",
        f"pmod(hash(_home, {salt_expr}), n_parts) AS part",
        "n_pieces > 1 AS is_split",
    )
    coefficients_expr = (
        f"array(base, {', '.join(f'per_{name}' for name in signals())}) AS line"
    )
    coefficients = meter_sums.lines_of(salted_meters, weights).selectExpr(
        "location", "part", "_home AS homeid", "is_split", coefficients_expr
    )

    weather_hours = side_tables.weather.table.where(
        "temperature IS NOT NULL"
    ).withColumn(TIME_COL, hour_start("weather_hour"))
    weather_hours = location_partitions.attach(weather_hours, "inner").withColumn(
        "part", expr("explode(sequence(0, n_parts - 1))")
    )
    hourly_cols = month(TIME_COL).alias("month"), array(
        lit(1.0), *signals().values()
    ).alias("signals")
    weather_hours = weather_hours.select(
        "location", "part", "weather_hour", *hourly_cols
    )

    cogrouped = coefficients.groupBy("location", "part").cogroup(
        weather_hours.groupBy("location", "part")
    )
    loads = cogrouped.applyInArrow(
        kernels.home_loads, from_arrow_schema(kernels.HOME_LOADS_SCHEMA)
    )
    group_cols = ("homeid", "location", "n_hours", "n_months")
    value_cols = ("n_meters", "mean", "peak_wh")
    loads = loads.selectExpr("*", "posexplode(peaks) AS (hour, peak_wh)").groupBy(
        *group_cols, "hour"
    )
    loads = loads.agg(*(F.sum(name).alias(name) for name in value_cols)).groupBy(
        *group_cols
    )
    return loads.agg(*(F.max(name).alias(name) for name in value_cols)).selectExpr(
        *group_cols[:2],
        "n_meters",
        *group_cols[2:],
        f"mean * {HOURS_PER_YEAR} / 1000 AS annual_kwh",
        "peak_wh",
    )


def _count_partitions_by_key(meters: DataFrame, key: str, output_col: str) -> Lookup:
    return Lookup.of(
        meters.groupBy(key).agg(ceil(count("*") / METERS_PER_PART).alias(output_col)),
        key,
    )
