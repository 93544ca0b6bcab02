"""Detect meter outages, stuck values, consumption spikes and excessive reading volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    lag,
    lead,
    lit,
)

from wattloom.functions.times import (
    SECONDS_PER_HOUR,
    epoch_day,
    epoch_seconds,
    from_epoch_seconds,
    parse_period_time,
)
from wattloom.operators.lookup import Lookup
from wattloom.operators.ranks import median_from_value_counts, count_values
from wattloom.operators.readings import clean_readings, filter_valid_readings
from wattloom.schemas import LABEL_COL, METER_KEY, TIME_COL
from wattloom.sources.inputs import read_input, read_inputs
from wattloom.sources.staging import stage_with_metrics


def meter_outages(
    spark: SparkSession, input_dir: str, max_gap_seconds: int = 3 * SECONDS_PER_HOUR
) -> DataFrame:
    """Find gaps longer than `max_gap_seconds` between a meter's consecutive valid readings.

    A time bucket of that length cannot contain an outage, so only each bucket's first and last timestamps are sorted.
    """
    readings = filter_valid_readings(
        read_input(spark, input_dir, "readings")
    ).withColumn("second", epoch_seconds(TIME_COL))
    buckets = readings.groupBy(*METER_KEY, floor(col("second") / max_gap_seconds)).agg(
        F.min("second").alias("first"), F.max("second").alias("last")
    )
    gaps = buckets.withColumn(
        "next", lead("first").over(Window.partitionBy(*METER_KEY).orderBy("first"))
    )
    return gaps.where(f"next - last > {max_gap_seconds}").select(
        *METER_KEY,
        from_epoch_seconds("last").alias("last_seen"),
        from_epoch_seconds("next").alias("next_seen"),
        expr("next - last AS gap_seconds"),
    )


def stuck_meter_runs(
    spark: SparkSession, input_dir: str, min_readings: int = 6
) -> DataFrame:
    """Find runs of at least `min_readings` consecutive readings in which a meter repeats the same non-zero value.

    Runs are detected within each day. Only each day's first and last segments are then compared across days.
    """
    readings = clean_readings(read_input(spark, input_dir, "readings")).withColumn(
        "day", epoch_day(TIME_COL)
    )
    day_window = Window.partitionBy(*METER_KEY, "day").orderBy(TIME_COL)
    value_changed = ~col(LABEL_COL).eqNullSafe(lag(LABEL_COL).over(day_window))
    segments = (
        readings.withColumns(
            {
                "changed": value_changed,
                "closes_day": lead(LABEL_COL).over(day_window).isNull(),
            }
        )
        .withColumn(
            "piece",
            count_if("changed").over(
                day_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*METER_KEY, "day", "piece", col(LABEL_COL).alias("stuck_wh"))
        .agg(
            F.min(TIME_COL).alias("first"),
            F.max(TIME_COL).alias("last"),
            count("*").alias("n"),
            bool_or("closes_day").alias("closes"),
        )
        .withColumn("inside_day", expr("IF(piece = 1 OR closes, NULL, day)"))
        .where(f"inside_day IS NULL OR n >= {min_readings}")
    )
    segment_window = Window.partitionBy(*METER_KEY, "inside_day").orderBy("first")
    is_run_start = (col("piece") > 1) | ~col("stuck_wh").eqNullSafe(
        lag("stuck_wh").over(segment_window)
    )
    return (
        segments.withColumn("begins", is_run_start)
        .withColumn(
            "run",
            count_if("begins").over(
                segment_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*METER_KEY, "inside_day", "run", "stuck_wh")
        .agg(
            F.min("first").alias("run_start"),
            F.max("last").alias("run_end"),
            F.sum("n").alias("n_readings"),
        )
        .where(f"n_readings >= {min_readings} AND stuck_wh <> 0")
        .select(*METER_KEY, "run_start", "run_end", "n_readings", "stuck_wh")
    )


def consumption_spikes(
    spark: SparkSession,
    input_dir: str,
    deviations: float = 10.0,
    min_excess: float = 1000.0,
    min_readings: int = 24,
) -> DataFrame:
    """Find readings over `min_excess` Wh and `deviations` median absolute deviations above their meter's exact median."""
    readings = filter_valid_readings(read_input(spark, input_dir, "readings"))
    # Skip the median for meters whose range is at most `min_excess`, as they cannot have a spike.
    ranges = readings.groupBy(*METER_KEY).agg(
        expr("count(*) AS n"), expr(f"max({LABEL_COL}) - min({LABEL_COL}) AS span")
    )
    candidates = Lookup.of(
        ranges.where(f"n >= {min_readings} AND span > {min_excess}").select(*METER_KEY),
        *METER_KEY,
    )
    value_counts = count_values(
        candidates.attach(readings, "left_semi"), METER_KEY, LABEL_COL
    )
    medians = Lookup.of(
        median_from_value_counts(value_counts, METER_KEY, "median_wh"), *METER_KEY
    )
    keys = [*METER_KEY, "median_wh"]
    deviation_counts = count_values(
        medians.attach(value_counts.table, ids=["value"]),
        keys,
        expr("abs(value - median_wh)"),
        weight="n",
    )
    baselines = Lookup.of(
        median_from_value_counts(deviation_counts, keys, "mad_wh"), *METER_KEY
    )
    return (
        baselines.attach(readings, "inner")
        .where(
            col(LABEL_COL) - col("median_wh")
            > greatest(col("mad_wh") * deviations, lit(min_excess))
        )
        .select("row_id", *METER_KEY, TIME_COL, LABEL_COL, "median_wh", "mad_wh")
    )


def monitoring_completeness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the fraction of clock hours with a reading in each home's monitoring period; null without a valid period."""
    tables = read_inputs(spark, input_dir, "homes", "readings")
    period_bounds = {
        name: epoch_seconds(parse_period_time(name))
        for name in ("starttime", "endtime")
    }
    homes = tables["homes"].withColumns(period_bounds).select("homeid", *period_bounds)
    periods = Lookup.of(homes.where("starttime <= endtime"), "homeid")
    hour_in_period = f"IF(second BETWEEN starttime AND endtime, floor(second / {SECONDS_PER_HOUR}), NULL) AS hour"
    observed_df = (
        periods.attach(
            filter_valid_readings(tables["readings"]).withColumn(
                "second", epoch_seconds(TIME_COL)
            ),
            "inner",
        )
        .groupBy("homeid", expr(hour_in_period))
        .count()
        .groupBy("homeid")
        .agg(
            count("hour").alias("covered_hours"),
            expr("sum(IF(hour IS NULL, count, 0)) AS n_outside"),
        )
    )
    expected_hours = expr(
        f"floor(endtime / {SECONDS_PER_HOUR}) - floor(starttime / {SECONDS_PER_HOUR}) + 1"
    )
    coverage = (
        periods.table.join(observed_df, "homeid", "left")
        .fillna(0)
        .withColumn("expected_hours", expected_hours)
    )
    columns = (
        "expected_hours",
        "covered_hours",
        "covered_hours / expected_hours AS completeness",
        "n_outside",
    )
    return (
        homes.select("homeid")
        .join(coverage, "homeid", "left")
        .selectExpr("homeid", *columns)
    )


def dominant_homes(
    spark: SparkSession, input_dir: str, percent: float = 1.0
) -> DataFrame:
    """Find homes with at least `percent`% of all readings, which would dominate an unweighted fit. Counts are exact."""
    readings = read_input(spark, input_dir, "readings").where("homeid IS NOT NULL")
    home_counts = readings.groupBy("homeid").agg(count("*").alias("n_readings"))
    staged_counts, metrics = stage_with_metrics(home_counts, total=F.sum("n_readings"))
    counts_with_total = staged_counts.table.withColumn(
        "n_total", lit(metrics["total"]).cast("bigint")
    )
    return counts_with_total.where(col("n_readings") * 100 >= col("n_total") * percent)
