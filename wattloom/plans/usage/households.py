"""Per-home consumption reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    pmod,
    row_number,
)

from wattloom.functions.physics import is_active
from wattloom.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    epoch_day,
    epoch_seconds,
    time_bucket_index,
)
from wattloom.operators.homes import compute_home_totals, fill_missing_counts
from wattloom.operators.ranks import (
    null_safe_join,
    median_from_running_counts,
    with_running_counts,
    count_values,
)
from wattloom.operators.readings import clean_readings
from wattloom.schemas import LABEL_COL, TIME_COL
from wattloom.sources.inputs import read_input, read_inputs
from wattloom.sources.staging import stage


def home_peer_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank each home's consumption per metered day among homes of the same type and resident count.

    The highest consumption has rank 1. Homes that are equal to six decimals share a rank.
    """
    tables = read_inputs(spark, input_dir, "readings", "homes", "persons")
    peer_keys = ["hometype", "num_residents"]
    daily_mean = F.sum(LABEL_COL) / count_distinct(epoch_day(TIME_COL))
    homes = (
        clean_readings(tables["readings"])
        .groupBy("homeid")
        .agg(daily_mean.alias("daily_wh"))
        .join(tables["homes"].select("homeid", "hometype"), "homeid")
        .join(compute_home_totals(tables["persons"], ages=None), "homeid", "left")
    )
    homes = stage(
        fill_missing_counts(homes).withColumn("level", F.round("daily_wh", 6))
    ).table
    running_counts = with_running_counts(
        count_values(homes, peer_keys, "daily_wh"), peer_keys, [desc("value")], "n"
    )
    ranks = running_counts.groupBy(*peer_keys, F.round("value", 6).alias("level")).agg(
        F.max("n_group").alias("n_peers"), (F.min("n_before") + 1).alias("peer_rank")
    )
    ranks = null_safe_join(
        ranks,
        median_from_running_counts(running_counts, peer_keys, "peer_median_wh"),
        peer_keys,
    )
    ranked_homes = null_safe_join(homes, ranks, [*peer_keys, "level"])
    return ranked_homes.select(
        "homeid", *peer_keys, "daily_wh", "n_peers", "peer_rank", "peer_median_wh"
    )


def standby_load(spark: SparkSession, input_dir: str, min_hours: int = 24) -> DataFrame:
    """Compute each home's standby load (10th percentile of hourly consumption) and its active- and idle-hour means.

    Only hourly totals are sorted, so window partition size depends on the time span, not the number of readings.
    """
    readings = clean_readings(read_input(spark, input_dir, "readings"))
    hourly_totals = readings.groupBy(
        "homeid", time_bucket_index(TIME_COL, SECONDS_PER_HOUR).alias("hour")
    ).agg(F.sum(LABEL_COL).alias("wh"))
    rank_window = Window.partitionBy("homeid").orderBy("wh")
    ranked_hours = hourly_totals.withColumns(
        {
            "position": row_number().over(rank_window),
            "n_hours": count("*").over(
                rank_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
            "is_active": is_active(pmod("hour", lit(24))),
        }
    )
    return (
        ranked_hours.where(col("n_hours") >= min_hours)
        .groupBy("homeid", "n_hours")
        .agg(
            expr("max(IF(position = ceil(n_hours / 10), wh, NULL)) AS standby_wh"),
            expr("avg(IF(is_active = 1, wh, NULL)) AS active_mean_wh"),
            expr("avg(IF(is_active = 0, wh, NULL)) AS idle_mean_wh"),
        )
    )


def rolling_day_consumption(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each reading, compute its home's reading count and consumption over the trailing 24 hours.

    The period is split into the current day up to the reading and the previous day after that time of day.
    Both are running sums over the home's per-second totals, so the cost is linear and each window partition
    holds at most two days of per-second rows.
    """
    readings = stage(
        clean_readings(read_input(spark, input_dir, "readings")).select(
            "row_id", "homeid", TIME_COL, LABEL_COL
        )
    ).table
    per_second_totals = readings.groupBy("homeid", TIME_COL).agg(
        count("*").alias("n"), F.sum(LABEL_COL).alias("wh")
    )
    exploded_df = per_second_totals.withColumn(
        "second", epoch_seconds(TIME_COL)
    ).selectExpr("*", "explode(array(0, 1)) AS days_ago")
    day_aligned_df = exploded_df.selectExpr(
        "*",
        f"floor(second / {SECONDS_PER_DAY}) + days_ago AS day",
        f"pmod(second, {SECONDS_PER_DAY}) AS clock",
    )
    running_window = Window.partitionBy("homeid", "day").rowsBetween(
        Window.unboundedPreceding, 0
    )

    def sum_trailing_24h(column: str):
        current_day_sum = F.sum(expr(f"IF(days_ago = 0, {column}, 0)")).over(
            running_window.orderBy("clock")
        )
        previous_day_sum = F.sum(expr(f"IF(days_ago = 1, {column}, 0)")).over(
            running_window.orderBy(desc("clock"), "days_ago")
        )
        return current_day_sum + previous_day_sum

    rolling_totals = day_aligned_df.withColumns(
        {"n_readings": sum_trailing_24h("n"), "rolling_wh": sum_trailing_24h("wh")}
    ).where("days_ago = 0")
    return readings.join(rolling_totals, ["homeid", TIME_COL]).select(
        "row_id", "homeid", TIME_COL, "n_readings", "rolling_wh"
    )
