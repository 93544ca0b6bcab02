"""Streaming jobs that enrich incoming rows using a snapshot of the side tables taken at stream startup."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from wattloom.features.physics import with_physics_terms
from wattloom.functions.numbers import from_tenths, parse_decimal
from wattloom.functions.times import epoch_day, nearest_hour
from wattloom.models.consumption import ConsumptionModel, load_available_side_tables
from wattloom.operators.enrich import SideTables
from wattloom.operators.homes import build_home_lookup
from wattloom.operators.lookup import sample_by_hash
from wattloom.operators.readings import filter_valid_time
from wattloom.operators.weather import observations
from wattloom.plans.forecasting.physics import saved_model
from wattloom.schemas import LABEL_COL, METER_KEY, PREDICTION_COL, TIME_COL
from wattloom.sources.inputs import (
    read_stream_snapshot,
    read_input,
    read_inputs,
    stream_input,
)
from wattloom.sources.outputs import OutputStore
from wattloom.sources.versioned import PartitionSpec, VersionedTable
from wattloom.streaming.bundles import bundle_rows, explode_matching_pairs
from wattloom.streaming.running import (
    StreamRelay,
    append_stream,
    use_rocksdb_state_store,
    write_stream_to_table,
)

LIVE_FEATURES = (
    "floorarea",
    "num_residents",
    "temperature",
    "physics_heat_loss",
    "physics_activity",
)
_LOCATION_DAY_KEY = ("location", "day")


def make_batch_enricher(
    spark: SparkSession, input_dir: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds the physics features to a batch of readings."""
    side_tables = SideTables(
        read_inputs(spark, input_dir, "homes", "rooms", "persons", "weather"),
        ["temperature"],
        ages=None,
    )
    columns = (
        "row_id",
        TIME_COL,
        *METER_KEY,
        "location",
        "room_type",
        *LIVE_FEATURES,
        LABEL_COL,
    )
    return lambda readings: with_physics_terms(
        readings, side_tables.needed_by(readings)
    ).select(*columns)


def stream_enrich_readings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Enrich incoming readings with home, room, temperature, heat loss and activity, and append them to a table."""
    readings = stream_input(spark, input_dir, "readings", files_per_batch)
    enrich = make_batch_enricher(spark, input_dir)
    output = OutputStore(spark, output_dir, "stream_enrich_readings")
    table = VersionedTable(spark, output.path("enriched"), PartitionSpec())
    return write_stream_to_table(readings, output, table, interval, enrich)


def stream_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Append a prediction for each incoming scoring row. Without `model_dir`, the first run trains a model."""
    scoring_rows = stream_input(
        spark, input_dir, "scoring_rows", files_per_batch, extra=True
    )
    output = OutputStore(spark, output_dir, "stream_forecast")
    saved = saved_model(
        output, input_dir, load_available_side_tables(spark, input_dir), model_dir
    )

    def predict(batch_df: DataFrame) -> DataFrame:
        model = ConsumptionModel.of_parts(
            saved.side and saved.side.needed_by(batch_df), saved.recipe, saved.regressor
        )
        return model.predict(batch_df).select("id", PREDICTION_COL)

    table = VersionedTable(spark, output.path("predictions"), PartitionSpec())
    return write_stream_to_table(scoring_rows, output, table, interval, predict)


def stream_match_weather(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    salts: int = 8,
) -> DataFrame:
    """Join the reading and temperature streams on location and nearest hour, regardless of arrival order.

    Both sides are buffered in on-disk state, bundled by location and day. A large location's current day is a hot
    key, so reading bundles are salted across `salts` keys and temperatures are replicated for each salt. If the homes
    lookup is too large to broadcast, a separate upstream query adds locations, looking up only the homes in each
    batch. The first run in an output directory pins both the salt count and the lookup strategy.
    """
    locations = build_home_lookup(
        read_input(spark, input_dir, "homes").where("location IS NOT NULL"), "location"
    )
    readings = filter_valid_time(
        stream_input(spark, input_dir, "readings", files_per_batch)
    )
    weather = stream_input(spark, input_dir, "weather", files_per_batch)
    output = OutputStore(spark, output_dir, "stream_match_weather")
    salts = output.pinned("salts", salts)

    readings = readings.select(
        "homeid", nearest_hour(TIME_COL).alias("date_hour"), "row_id", LABEL_COL
    )
    relay = None
    if output.pinned("locates_per_batch", not locations.is_broadcast):
        schema = readings.withColumn("location", lit(None).cast("string")).schema
        relay = StreamRelay(
            readings,
            lambda df: locations.needed_by(df).attach(df, "inner"),
            schema,
            output,
            "located",
        )
        readings = relay.stream
    else:
        readings = locations.attach(
            readings,
            "inner",
            sizes=lambda: sample_by_hash(
                read_stream_snapshot(spark, input_dir, "readings")
            ),
        )
    temperatures = (
        observations(weather, ["temperature"])
        .withColumn("temperature", from_tenths(parse_decimal(col("value"))))
        .where("temperature IS NOT NULL")
        .selectExpr(
            "locationid AS location",
            "date_hour AS observed",
            "row_id AS weather_row_id",
            "temperature",
        )
    )
    with use_rocksdb_state_store(spark):
        return append_stream(
            _join_temperatures(readings, temperatures, salts),
            output,
            "pairs",
            interval,
            relay,
        )


def _join_temperatures(
    readings: DataFrame, temperatures: DataFrame, salts: int
) -> DataFrame:
    """Join bundles on location, day and salt, then match the rows within them by hour."""
    readings = readings.select(
        "location",
        epoch_day("date_hour").alias("day"),
        "date_hour",
        "row_id",
        LABEL_COL,
    )
    readings = bundle_rows(readings, _LOCATION_DAY_KEY).withColumn(
        "salt", expr(f"pmod(hash(row_id), {salts})")
    )
    temperatures = bundle_rows(
        temperatures.withColumn("day", epoch_day("observed")), _LOCATION_DAY_KEY
    )
    salted_temperatures = temperatures.withColumn(
        "salt", expr(f"explode(sequence(0, {salts - 1}))")
    )
    pairs = explode_matching_pairs(
        readings.join(salted_temperatures, [*_LOCATION_DAY_KEY, "salt"]),
        ["location"],
        ["date_hour", "row_id", LABEL_COL],
        ["observed", "weather_row_id", "temperature"],
    )
    return pairs.select(
        "row_id", "weather_row_id", "location", "date_hour", "temperature", LABEL_COL
    )
