"""Incrementally refresh stored predictions as new home surveys and late weather data arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json, when, xxhash64

from wattloom.features.physics import SIDE_INPUTS, build_physics_side_tables
from wattloom.functions.times import nearest_epoch_hour, parse_time
from wattloom.models.consumption import ConsumptionModel
from wattloom.operators.enrich import SideTables
from wattloom.operators.homes import build_home_lookup
from wattloom.operators.weather import MEASURES, STATION_TIME_KEYS, build_weather_lookup
from wattloom.plans.forecasting.physics import saved_model
from wattloom.plans.maintenance.side_tables import (
    get_backfilled_hours,
    upsert_homes,
    merge_weather,
)
from wattloom.schemas import PREDICTION_COL, TIME_COL, get_attribute_columns
from wattloom.sources.deliveries import parse_deliveries
from wattloom.sources.inputs import read_inputs
from wattloom.sources.outputs import OutputStore
from wattloom.sources.staging import stage
from wattloom.sources.versioned import MergeSpec, PartitionSpec, VersionedTable


def refresh_stored_forecasts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Rescore only the stored predictions affected by delivered home or weather changes, without retraining.

    The first run stores the physics model and its predictions. Each row stores hashes of the delivered values used
    to score it, so out-of-order and duplicate deliveries are safe, and later runs rescore only stale rows.
    """
    tables = read_inputs(
        spark, input_dir, "scoring_rows", "csv_lines", *SIDE_INPUTS, extra=True
    )
    output = OutputStore(spark, output_dir, "refresh_stored_forecasts")
    model = saved_model(output, input_dir, build_physics_side_tables(tables), model_dir)
    forecasts = VersionedTable(
        spark, output.path("predictions"), PartitionSpec(), MergeSpec(["id"])
    )
    if forecasts.mark is None:
        null_versions = dict.fromkeys(
            ("home_version", "weather_version"), lit(None).cast("bigint")
        )
        forecasts.append(
            model.predict(tables["scoring_rows"]).withColumns(
                {"before": col(PREDICTION_COL), **null_versions}
            ),
            0,
        )

    deliveries = parse_deliveries(tables["csv_lines"], ["homes", "weather"])
    homes = stage(upsert_homes(tables["homes"], deliveries.accepted("homes"))).table
    weather = stage(
        merge_weather(tables["weather"], deliveries.accepted("weather"))
    ).table
    stale = stage(_find_stale_forecasts(forecasts.read(), homes, weather))
    if stale.n_rows:
        extra_attrs = tables["homes"].drop(*get_attribute_columns("homes"))
        updated_tables = {name: tables[name] for name in SIDE_INPUTS} | {
            "homes": homes.join(extra_attrs, "homeid", "left")
        }
        side_tables = SideTables(
            updated_tables, MEASURES, ages=None, hourly_weather=weather
        ).needed_by(stale.table)
        rescored_df = ConsumptionModel.of_parts(
            side_tables, model.recipe, model.regressor
        ).predict(stale.table)
        forecasts.append(rescored_df)
    output.report("refresh", n_rescored=stale.n_rows)
    change_flags = (
        f"{source}_version IS NOT NULL AS {source}_changed"
        for source in ("home", "weather")
    )
    return forecasts.read().selectExpr(
        "id", *change_flags, "before AS predicted_before", PREDICTION_COL
    )


def _find_stale_forecasts(
    forecasts: DataFrame, homes: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return forecasts whose home or weather data has changed since scoring, with updated version hashes."""
    surveys = homes.withColumn(
        "_home",
        when(col("action") != "unchanged", _version(*get_attribute_columns("homes"))),
    )
    lookup = build_weather_lookup(
        get_backfilled_hours(weather).select(
            *STATION_TIME_KEYS, _version(*MEASURES).alias("_weather")
        )
    )
    enriched_df = build_home_lookup(surveys, "location", "_home").attach(forecasts)
    df = lookup.attach(
        enriched_df.withColumn("weather_hour", nearest_epoch_hour(parse_time(TIME_COL)))
    )
    df = df.where("NOT (home_version <=> _home AND weather_version <=> _weather)")
    versions = {"home_version": col("_home"), "weather_version": col("_weather")}
    return df.withColumns(versions).select(forecasts.columns)


def _version(*columns: str) -> Column:
    return xxhash64(to_json(struct(*columns)))
