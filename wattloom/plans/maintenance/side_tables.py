"""Merge delivered files into the homes and hourly weather tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull, max_by, struct, when

from wattloom.functions.times import nearest_hour
from wattloom.operators.current import split_arrival_batches
from wattloom.operators.homes import build_home_lookup
from wattloom.operators.readings import filter_valid_time
from wattloom.operators.weather import (
    MEASURES,
    METRICS,
    STATION_TIME_KEYS,
    attach_weather,
    get_first_observations,
    first_value_aggregates,
    build_weather_lookup,
)
from wattloom.schemas import TIME_COL, get_attribute_columns
from wattloom.session import run_concurrently
from wattloom.sources.deliveries import LINE_KEY, parse_deliveries
from wattloom.sources.inputs import read_inputs
from wattloom.sources.outputs import OutputStore
from wattloom.sources.versioned import MergeSpec, PartitionSpec, VersionedTable

# Precedence of weather values: the weather table by row ID, then deliveries by file name and line number.
_STORED_ARRIVAL_ORDER_SQL = (
    "named_struct('delivered', false, 'file_name', '', 'position', {row_id})"
)
_DELIVERED_ARRIVAL_ORDER_SQL = (
    "named_struct('delivered', true, 'file_name', file_name, 'position', line_no)"
)
_FIRST_VALUE_MERGE_SPEC = MergeSpec(STATION_TIME_KEYS, first_value_aggregates())


def upsert_homes(homes: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest delivered row for each home, recording the outcome in the `action` column."""
    attrs = struct(*get_attribute_columns("homes"))
    latest_df = (
        updates.where("homeid IS NOT NULL")
        .groupBy("homeid")
        .agg(max_by(attrs, struct(*LINE_KEY)).alias("new"))
    )
    action = "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL OR new <=> old THEN 'unchanged' ELSE 'updated' END"
    return (
        homes.select("homeid", attrs.alias("old"))
        .join(latest_df, "homeid", "full")
        .selectExpr("homeid", "coalesce(new, old) AS kept", f"{action} AS action")
        .select("homeid", "kept.*", "action")
    )


def merge_home_surveys(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest delivered row for each home and write the resulting homes table.

    The `action` column records the outcome. Rejected lines and rows without a `homeid` are quarantined.
    """
    tables = read_inputs(spark, input_dir, "homes", "csv_lines")
    output = OutputStore(spark, output_dir, "merge_home_surveys")
    deliveries = parse_deliveries(tables["csv_lines"], ["homes"])
    updates = deliveries.accepted("homes")
    merged_df, *_ = run_concurrently(
        spark,
        lambda: output.write("homes", upsert_homes(tables["homes"], updates)),
        lambda: output.set_aside(
            "rejected", deliveries.rejected(), "home lines were rejected"
        ),
        lambda: output.set_aside(
            "without_homeid", updates.where("homeid IS NULL"), "home rows have no id"
        ),
    )
    return merged_df


def _with_stored_arrival_order(weather: DataFrame) -> DataFrame:
    """Return the weather table's first observations, with arrival sort keys comparable to those of deliveries."""
    arrival_cols = (f"{metric}_arrival" for metric in METRICS)
    sort_keys = {
        name: when(isnotnull(name), expr(_STORED_ARRIVAL_ORDER_SQL.format(row_id=name)))
        for name in arrival_cols
    }
    return get_first_observations(weather).withColumns(sort_keys)


def merge_weather(weather: DataFrame, updates: DataFrame) -> DataFrame:
    """Backfill missing hourly weather from delivered rows. Existing first observations are never overwritten."""
    late_observations = get_first_observations(
        updates, arrival=_DELIVERED_ARRIVAL_ORDER_SQL
    )
    return _FIRST_VALUE_MERGE_SPEC.merged(
        _with_stored_arrival_order(weather).unionByName(late_observations)
    )


def get_backfilled_hours(merged_df: DataFrame) -> DataFrame:
    """Return the hours with measures backfilled from a delivery, counting those measures in `n_gained`."""
    count_sql = " + ".join(
        f"IF({name}_arrival.delivered AND {name} IS NOT NULL, 1, 0)"
        for name in MEASURES
    )
    return merged_df.selectExpr(
        *STATION_TIME_KEYS, *MEASURES, f"{count_sql} AS n_gained"
    ).where("n_gained > 0")


def backfill_late_weather(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving weather files into the stored hourly table, and return readings with backfilled weather.

    Existing first observations are never overwritten. `n_gained` counts each reading's backfilled measures.
    """
    tables = read_inputs(spark, input_dir, "readings", "homes", "weather", "csv_lines")
    output = OutputStore(spark, output_dir, "backfill_late_weather")
    table = VersionedTable(
        spark,
        output.path("hourly_weather"),
        PartitionSpec.by_period("date_hour"),
        _FIRST_VALUE_MERGE_SPEC,
    )

    def append_new_weather() -> None:
        for weather, high_water_mark in split_arrival_batches(
            tables["weather"], 1, after=table.mark
        ):
            table.append(_with_stored_arrival_order(weather), high_water_mark)

    _, updates, location_lookup = run_concurrently(
        spark,
        append_new_weather,
        lambda: parse_deliveries(tables["csv_lines"], ["weather"]).accepted("weather"),
        lambda: build_home_lookup(tables["homes"], "location"),
    )
    # The merge is idempotent because the table stores only first observations, not counts.
    table.append(get_first_observations(updates, arrival=_DELIVERED_ARRIVAL_ORDER_SQL))

    backfilled_df = get_backfilled_hours(table.read())
    affected_df = attach_weather(
        location_lookup.attach(filter_valid_time(tables["readings"])),
        build_weather_lookup(backfilled_df),
        "inner",
    )
    return affected_df.select(
        "row_id",
        "location",
        nearest_hour(TIME_COL).alias("date_hour"),
        *MEASURES,
        "n_gained",
    )
