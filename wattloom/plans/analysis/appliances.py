"""Estimate appliance-level consumption from aggregate socket meter readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, hour, lit

from wattloom.models.linear import DEFAULT_PENALTY
from wattloom.models.loads import fit_unit_loads
from wattloom.operators.homes import electric, with_room_type
from wattloom.operators.readings import clean_readings, labelled
from wattloom.schemas import LABEL_COL, ROOM_KEY, TIME_COL
from wattloom.sources.inputs import read_inputs
from wattloom.sources.staging import stage

SOCKETS_FILTER = "type = 'sockets'"


def _count_appliance_units(appliances: DataFrame, keys: Sequence[str]) -> DataFrame:
    return appliances.groupBy(*keys, "appliancetype").agg(
        F.sum("number").alias("units")
    )


def appliance_load_estimates(
    spark: SparkSession, input_dir: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Estimate the non-negative Wh that one unit of each electric appliance type adds to a home's mean socket reading."""
    tables = read_inputs(spark, input_dir, "readings", "appliances")
    socket_readings = labelled(tables["readings"]).where(
        f"{SOCKETS_FILTER} AND homeid IS NOT NULL"
    )
    home_means = stage(
        socket_readings.groupBy("homeid", lit(0).alias("segment")).agg(
            avg(LABEL_COL).alias(LABEL_COL)
        )
    ).table
    appliances = electric(tables["appliances"]).where("appliancetype IS NOT NULL")
    unit_counts = stage(
        _count_appliance_units(appliances, ["homeid"]).join(
            home_means, "homeid", "left_semi"
        )
    ).table
    unit_loads, base_loads = fit_unit_loads(
        home_means, unit_counts, ["homeid"], "appliancetype", penalty
    )
    home_counts = unit_counts.groupBy("appliancetype").agg(
        expr("count_if(units > 0) AS n_homes")
    )
    estimates = home_counts.join(unit_loads, "appliancetype").join(
        base_loads, "segment"
    )
    return estimates.selectExpr(
        "appliancetype", "n_homes", "load AS wh_per_unit", "base AS base_wh"
    )


def appliance_disaggregation(
    spark: SparkSession, input_dir: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Split each room's socket consumption among the electric appliances listed for that room.

    For each hour of the day, a regression across rooms estimates the load per appliance type and a base load
    for unlisted appliances. A room's consumption in that hour is allocated in proportion to these loads. The row
    with a null `applianceid` holds the base load's share, so `attributed_wh` sums to `room_wh`.
    """
    tables = read_inputs(spark, input_dir, "readings", "appliances", "rooms")
    hourly_usage = (
        clean_readings(tables["readings"].where(SOCKETS_FILTER))
        .groupBy(*ROOM_KEY, hour(TIME_COL).alias("segment"))
        .agg(avg(LABEL_COL).alias(LABEL_COL), F.sum(LABEL_COL).alias("wh"))
        .join(
            with_room_type(tables["rooms"]).select(*ROOM_KEY, "room_type"),
            list(ROOM_KEY),
        )
    )
    hourly_usage = stage(hourly_usage).table
    appliances = electric(tables["appliances"]).where(
        "appliancetype IS NOT NULL AND number > 0"
    )
    unit_counts = stage(
        _count_appliance_units(appliances, ROOM_KEY).join(
            hourly_usage, list(ROOM_KEY), "left_semi"
        )
    ).table
    unit_loads, base_loads = fit_unit_loads(
        hourly_usage, unit_counts, ROOM_KEY, "appliancetype", penalty
    )

    room_hour_key = [*ROOM_KEY, "segment"]
    appliance_loads = unit_counts.join(unit_loads, "appliancetype")
    rates = stage(
        hourly_usage.join(
            appliance_loads.groupBy(*room_hour_key).agg(
                expr("sum(units * load) AS listed")
            ),
            room_hour_key,
            "left",
        )
        .join(base_loads, "segment")
        .withColumn(
            "rate", expr("coalesce(try_divide(wh, listed + greatest(base, 0D)), 0D)")
        )
    ).table
    unit_usage = (
        appliance_loads.join(rates, room_hour_key)
        .groupBy(*ROOM_KEY, "appliancetype")
        .agg(expr("sum(load * rate) AS each"))
    )
    appliance_usage = appliances.join(
        unit_usage, [*ROOM_KEY, "appliancetype"]
    ).withColumn("attributed_wh", expr("number * each"))
    room_totals = rates.groupBy(*ROOM_KEY, "room_type").agg(
        F.sum("wh").alias("room_wh"),
        expr("sum(wh - coalesce(listed * rate, 0D)) AS attributed_wh"),
    )
    allocations = appliance_usage.join(
        room_totals.drop("attributed_wh"), list(ROOM_KEY)
    ).unionByName(room_totals, allowMissingColumns=True)
    share_expr = "try_divide(attributed_wh, room_wh) AS share"
    return allocations.selectExpr(
        *ROOM_KEY,
        "room_type",
        "applianceid",
        "appliancetype",
        "attributed_wh",
        "room_wh",
        share_expr,
    )
