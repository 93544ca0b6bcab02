"""Forecast each meter's next-day consumption from its history.

Meters of the same circuit type share a pooled model: one linear regression on room heat loss per hour of the day.
Each meter's history then adjusts that model with an overall scale factor and an offset for each hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, to_date

from wattloom.features.physics import (
    median_floorarea,
    load_physics_inputs,
    with_physics_terms,
)
from wattloom.features.vocabulary import count_rows_per_split
from wattloom.functions.numbers import at_least_zero, finite_or_null
from wattloom.operators.lookup import Lookup
from wattloom.operators.readings import filter_valid_readings
from wattloom.schemas import LABEL_COL, METER_KEY, PREDICTION_COL, ROOM_KEY, TIME_COL
from wattloom.sources.staging import stage, stage_columnar

# Training readings are clipped at this many standard deviations above the circuit's mean.
SPIKE_STDDEV_THRESHOLD = 8
# Shrinkage strength: a meter's hourly offset gets half weight when estimated from this many readings.
SHRINKAGE_PRIOR_READINGS = 30


def day_ahead_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each meter's last day of readings from its earlier readings, room attributes and that day's weather."""
    readings, side_tables = load_physics_inputs(spark, input_dir)
    df = filter_valid_readings(readings).withColumn("day", to_date(TIME_COL))
    last_day_lookup = Lookup.of(
        df.groupBy(*METER_KEY).agg(F.max("day").alias("last_day")), *METER_KEY
    )
    df = with_physics_terms(
        last_day_lookup.attach(df),
        side_tables,
        median_floorarea(count_rows_per_split(df, *ROOM_KEY), side_tables.rooms),
    )
    feature_exprs = (
        f"hour({TIME_COL}) AS hour",
        "greatest(physics_heat_loss, 0D) AS loss",
    )
    df = stage_columnar(
        df.selectExpr(
            "row_id",
            *METER_KEY,
            LABEL_COL,
            *feature_exprs,
            "day = last_day AS is_held_out",
        )
    )
    scored = forecast_from_history(df.where("is_held_out"), df.where("NOT is_held_out"))
    return scored.selectExpr(
        "row_id", f"{LABEL_COL} AS actual", "n_history", "history_mean", PREDICTION_COL
    )


def forecast_from_history(scoring_df: DataFrame, history: DataFrame) -> DataFrame:
    """Score rows whose meter appears in `history`. Both inputs need the meter key, `hour` and `loss` (heat loss)."""
    upper_bound = F.expr(
        f"avg({LABEL_COL}) + {SPIKE_STDDEV_THRESHOLD} * stddev_pop({LABEL_COL}) AS ceiling"
    )
    clipped = Lookup.of(history.groupBy("type").agg(upper_bound), "type").attach(
        history
    )
    clipped = clipped.withColumn(
        "y", F.expr(f"greatest(least({LABEL_COL}, ceiling), 0D)")
    )
    sum_exprs = {
        "n": "1",
        "wh": LABEL_COL,
        "y": "y",
        "x": "loss",
        "xy": "loss * y",
        "xx": "loss * loss",
    }
    hourly_stats = stage(
        clipped.groupBy(*METER_KEY, "hour").agg(
            *(F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items())
        )
    )

    pooled_stats = hourly_stats.table.groupBy("type", "hour").agg(
        *(F.sum(name).alias(name) for name in sum_exprs)
    )
    pooled_stats = pooled_stats.withColumn(
        "slope", F.expr("(xy - x * y / n) / (xx - x * x / n + 1e-3 * xx + 1)")
    )
    coefficient_lookup = Lookup.of(
        pooled_stats.selectExpr("type", "hour", "slope", "(y - slope * x) / n AS base"),
        "type",
        "hour",
    )
    hourly_stats = stage(
        coefficient_lookup.attach(hourly_stats.table, ids=ROOM_KEY).withColumn(
            "expected", F.expr("n * base + slope * x")
        )
    ).table

    history_exprs = ("sum(n) AS n_history", "sum(wh) / sum(n) AS history_mean")
    scale_expr = "IF(sum(expected) > 0, sum(y) / sum(expected), NULL) AS level"
    meter_lookup = Lookup.of(
        hourly_stats.groupBy(*METER_KEY).agg(
            *map(F.expr, (*history_exprs, scale_expr))
        ),
        *METER_KEY,
    )
    offset_expr = f"(y - level * expected) / (n + {SHRINKAGE_PRIOR_READINGS}) AS habit"
    offset_lookup = Lookup.of(
        meter_lookup.attach(hourly_stats).selectExpr(*METER_KEY, "hour", offset_expr),
        *METER_KEY,
        "hour",
    )

    joined = offset_lookup.attach(
        coefficient_lookup.attach(meter_lookup.attach(scoring_df, "inner"))
    )
    estimate = finite_or_null(
        F.expr("level * (base + slope * loss) + coalesce(habit, 0D)")
    )
    return joined.withColumn(
        PREDICTION_COL, at_least_zero(coalesce(estimate, "history_mean"))
    )
