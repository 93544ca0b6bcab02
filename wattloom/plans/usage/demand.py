"""Consumption aggregates by time, location and room type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    expr,
    floor,
    hour,
    percentile_approx,
    row_number,
    stddev_pop,
    to_date,
)

from wattloom.functions.physics import is_active
from wattloom.functions.sketches import distinct_sketch
from wattloom.functions.times import (
    SECONDS_PER_HOUR,
    calendar_parts,
    hour_start,
    month_start,
    time_bucket_index,
)
from wattloom.operators.enrich import SideTables
from wattloom.operators.homes import build_home_lookup, with_room_type
from wattloom.operators.lookup import stage_if_shuffled
from wattloom.operators.ranks import (
    grouped_median,
    null_safe_join,
    median_from_value_counts,
    count_values,
)
from wattloom.operators.readings import clean_readings, labelled, filter_valid_readings
from wattloom.operators.weather import attach_weather
from wattloom.schemas import LABEL_COL, METER_KEY, ROOM_KEY, TIME_COL
from wattloom.session import run_concurrently
from wattloom.sources.inputs import read_input, read_inputs
from wattloom.sources.staging import stage

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY within each group.
QUANTILE_ACCURACY = 5000
TRAILING_WINDOW_DAYS = (1, 7, 28)


def weekly_load_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute mean and exact median consumption by home type, circuit type, weekday and hour."""
    tables = read_inputs(spark, input_dir, "readings", "homes")
    group_keys = ["hometype", "type", "weekday", "hour"]
    home_type_lookup = build_home_lookup(tables["homes"], "hometype")
    readings = filter_valid_readings(tables["readings"]).withColumns(
        calendar_parts(TIME_COL)
    )
    enriched_df = stage_if_shuffled(
        home_type_lookup.attach(readings).select(*group_keys, "homeid", LABEL_COL),
        home_type_lookup,
    )
    stats = enriched_df.groupBy(*group_keys).agg(
        count("*").alias("n_readings"),
        count_distinct("homeid").alias("n_homes"),
        avg(LABEL_COL).alias("mean_wh"),
    )
    stats, medians = run_concurrently(
        spark,
        lambda: stage(stats),
        lambda: grouped_median(enriched_df, group_keys, LABEL_COL, "median_wh"),
    )
    return null_safe_join(stats.table, medians, group_keys)


def consumption_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up consumption by month, location and room type. `depth` is the number of columns a row is grouped by."""
    tables = read_inputs(spark, input_dir, "readings", "homes", "rooms")
    room_totals = (
        clean_readings(tables["readings"])
        .groupBy(month_start(TIME_COL).alias("month"), *ROOM_KEY)
        .agg(count("*").alias("n"), F.sum(LABEL_COL).alias("wh"))
        .join(tables["homes"].select("homeid", "location"), "homeid", "left")
        .join(
            with_room_type(tables["rooms"]).select(*ROOM_KEY, "room_type"),
            list(ROOM_KEY),
            "left",
        )
    )
    totals = room_totals.rollup("month", "location", "room_type").agg(
        expr("3 - bit_count(grouping_id()) AS depth"),
        count_distinct("homeid").alias("n_homes"),
        F.sum("n").alias("n_readings"),
        F.sum("wh").alias("total_wh"),
    )
    return totals.select(
        "depth", "month", "location", "room_type", "n_homes", "n_readings", "total_wh"
    )


def room_energy_intensity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute mean and median consumption per metered hour and unit of floor area, by build era and room type."""
    tables = read_inputs(spark, input_dir, "readings", "rooms", "homes")
    group_keys = ["build_era", "room_type"]
    room_totals = (
        clean_readings(tables["readings"])
        .groupBy(*ROOM_KEY)
        .agg(
            F.sum(LABEL_COL).alias("wh"),
            count_distinct(time_bucket_index(TIME_COL, SECONDS_PER_HOUR)).alias(
                "n_hours"
            ),
        )
        .join(with_room_type(tables["rooms"]).where("floorarea > 0"), list(ROOM_KEY))
        .join(tables["homes"].select("homeid", "build_era"), "homeid", "left")
    )
    intensity_counts = count_values(
        room_totals, group_keys, expr("wh / n_hours / floorarea")
    )
    means = intensity_counts.table.groupBy(*group_keys).agg(
        F.sum("n").alias("n_rooms"), expr("sum(n * value) / sum(n) AS mean_intensity")
    )
    return null_safe_join(
        means,
        median_from_value_counts(intensity_counts, group_keys, "median_intensity"),
        group_keys,
    )


def temperature_response(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute consumption mean and standard deviation by circuit, active/idle hours and 1-degree outdoor temperature bin."""
    tables = read_inputs(spark, input_dir, "readings", "homes", "weather")
    side_tables = SideTables.for_weather(tables, ["temperature"])
    # Round before flooring: floating-point error from scaling tenths by 0.1 can give a value just below a whole degree.
    temperatures = side_tables.weather.table.where("temperature IS NOT NULL")
    degree_lookup = side_tables.weather.derive(
        temperatures.withColumn("degree", floor(F.round("temperature", 6)))
    )
    return (
        attach_weather(
            side_tables.with_location(filter_valid_readings(tables["readings"])),
            degree_lookup,
            "inner",
        )
        .groupBy("type", is_active(hour(TIME_COL)).alias("is_active"), "degree")
        .agg(
            count("*").alias("n_readings"),
            avg(LABEL_COL).alias("mean_wh"),
            stddev_pop(LABEL_COL).alias("stddev_wh"),
        )
    )


def location_peak_hours(
    spark: SparkSession, input_dir: str, n_peaks: int = 3
) -> DataFrame:
    """Return the top `n_peaks` demand hours per location and month, with the highest-consuming home in each.

    Sums are rounded to three decimals so that floating-point summation order does not affect tie-breaking.
    """
    tables = read_inputs(spark, input_dir, "readings", "homes")
    location_lookup = build_home_lookup(
        tables["homes"].where("location IS NOT NULL"), "location"
    )
    readings = clean_readings(tables["readings"]).withColumn(
        "hour", time_bucket_index(TIME_COL, SECONDS_PER_HOUR)
    )
    home_totals = readings.groupBy("homeid", "hour").agg(F.sum(LABEL_COL).alias("wh"))
    hourly_demand = (
        location_lookup.attach(home_totals, "inner")
        .groupBy("location", "hour")
        .agg(
            F.round(F.sum("wh"), 3).alias("total_wh"),
            count("*").alias("n_homes"),
            expr(
                "max(struct(round(wh, 3) AS wh, ~homeid AS preference, homeid)) AS top"
            ),
        )
        .withColumn("hour_start", hour_start("hour"))
        .withColumn("month", month_start("hour_start"))
    )
    rank = row_number().over(
        Window.partitionBy("location", "month").orderBy(desc("total_wh"), "hour")
    )
    peaks = hourly_demand.withColumn("peak_rank", rank).where(
        col("peak_rank") <= n_peaks
    )
    top_home_exprs = ("top.homeid AS top_homeid", "top.wh AS top_home_wh")
    return peaks.selectExpr(
        "location",
        "month",
        "peak_rank",
        "hour_start",
        "total_wh",
        "n_homes",
        *top_home_exprs,
    )


def approx_consumption_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the approximate median, 90th and 99th percentiles of consumption per location and room type."""
    tables = read_inputs(spark, input_dir, "readings", "homes", "rooms")
    homes = tables["homes"].select("homeid", "location")
    rooms = tables["rooms"].select(*ROOM_KEY, "type")
    side_tables = SideTables({"homes": homes, "rooms": rooms})
    quantiles = percentile_approx(LABEL_COL, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        side_tables.with_dwelling(labelled(tables["readings"]))
        .groupBy("location", "room_type")
        .agg(count("*").alias("n_readings"), quantiles.alias("q"))
        .selectExpr(
            "location",
            "room_type",
            "n_readings",
            "q[0] AS p50",
            "q[1] AS p90",
            "q[2] AS p99",
        )
    )


def approx_active_meters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the distinct count of reporting meters per day and over trailing 7- and 28-day windows.

    Readings are aggregated into one HyperLogLog sketch per day, and these are merged for the longer windows.
    """
    daily_sketches = (
        filter_valid_readings(read_input(spark, input_dir, "readings"))
        .groupBy(to_date(TIME_COL).alias("seen"))
        .agg(count("*").alias("n"), distinct_sketch(*METER_KEY).alias("meters"))
    )
    estimates = (
        expr(
            f"hll_sketch_estimate(hll_union_agg(IF(age < {days}, meters, NULL))) AS meters_{days}d"
        )
        for days in TRAILING_WINDOW_DAYS
    )
    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {max(TRAILING_WINDOW_DAYS) - 1})) AS age"
        )
        .groupBy(date_add("seen", "age").alias("day"))
        .agg(expr("sum(IF(age = 0, n, 0)) AS n_readings"), *estimates)
        .where("n_readings > 0")
    )
