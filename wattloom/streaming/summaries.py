"""Streaming aggregations that maintain summary tables. Results are independent of arrival order and batch size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    isnull,
    lit,
    pmod,
    shiftleft,
    when,
    xxhash64,
)

from wattloom.functions.numbers import is_finite
from wattloom.functions.times import (
    SECONDS_PER_DAY,
    truncate_to_hour,
    epoch_seconds,
    from_epoch_seconds,
    parse_time,
)
from wattloom.operators.homes import build_home_lookup
from wattloom.operators.lookup import Lookup
from wattloom.operators.readings import filter_complete_meter_key, filter_valid_readings
from wattloom.operators.weather import (
    METRICS,
    STATION_TIME_KEYS,
    get_first_observations,
)
from wattloom.schemas import LABEL_COL, METER_KEY, TIME_COL
from wattloom.sources.inputs import read_input, stream_input
from wattloom.sources.outputs import OutputStore
from wattloom.sources.staging import stage
from wattloom.sources.versioned import (
    DEFAULT_BUCKETS,
    VERSION_COL,
    MergeSpec,
    PartitionSpec,
    VersionedTable,
)
from wattloom.streaming import report_state
from wattloom.streaming.bundles import bundle_rows
from wattloom.streaming.running import use_rocksdb_state_store, write_stream_to_table

# Hourly load is the sum of the originally reported values plus the latest delta of each corrected `report`.
_PARTIAL_LOAD_MERGE_SPEC = MergeSpec(
    ("location", "hour_start", "report"),
    {
        "n_readings": "sum(n_readings)",
        "total_wh": f"IF(report IS NULL, sum(total_wh), max_by(total_wh, {VERSION_COL}))",
    },
)


def stream_hourly_weather(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    period: str = "month",
) -> DataFrame:
    """Maintain the hourly weather table, handling late, duplicate and out-of-order observations of each metric."""
    hourly_df = get_first_observations(
        stream_input(spark, input_dir, "weather", files_per_batch), count=True
    )
    output = OutputStore(spark, output_dir, "stream_hourly_weather")
    partition_spec = PartitionSpec.by_period("date_hour", period)
    table = VersionedTable(
        spark,
        output.path("hourly_weather"),
        partition_spec,
        MergeSpec(STATION_TIME_KEYS),
    )
    return write_stream_to_table(
        hourly_df.select(*STATION_TIME_KEYS, *METRICS, "n_observations"),
        output,
        table,
        interval,
    )


def stream_location_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    period: str = "month",
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Maintain the hourly load per location, deduplicating resent reports and applying corrections.

    The stored table has one row per location and hour, plus one per corrected report; `compute_hourly_load` sums them.
    Previously seen reports are stored on disk in one compressed state entry per day and hash bucket of homes.
    A task loads one entry at a time, so increase `buckets` for many millions of reports per day.
    The bucket count is fixed by the first run. Reports reach the stateful operator in small bundles
    and are deduplicated on arrival, regardless of the number of duplicates.
    """
    readings_df = filter_valid_readings(
        stream_input(spark, input_dir, "readings", files_per_batch)
    )
    location_lookup = build_home_lookup(
        read_input(spark, input_dir, "homes"), "location"
    )
    output = OutputStore(spark, output_dir, "stream_location_load")
    bucket = pmod(xxhash64("homeid"), lit(output.pinned("buckets", buckets)))
    reports_df = readings_df.select(
        *METER_KEY,
        epoch_seconds(TIME_COL).alias("second"),
        "row_id",
        col(LABEL_COL).alias("wh"),
    )
    keyed_df = reports_df.withColumn(
        "entry", shiftleft(floor(col("second") / SECONDS_PER_DAY), 32) + bucket
    )
    updates_df = (
        bundle_rows(keyed_df, ["entry", "type"], report_state.REPORTS_PER_BUNDLE)
        .groupBy("entry")
        .applyInPandasWithState(
            report_state.load_parts,
            report_state.PARTS_SCHEMA,
            report_state.STATE_SCHEMA,
            "update",
            "NoTimeout",
        )
    )
    partition_spec = PartitionSpec.by_period("hour_start", period)
    table = VersionedTable(
        spark, output.path("location_load"), partition_spec, _PARTIAL_LOAD_MERGE_SPEC
    )
    with use_rocksdb_state_store(spark):
        return compute_hourly_load(
            write_stream_to_table(
                updates_df,
                output,
                table,
                interval,
                lambda batch_df: _compute_partial_loads(batch_df, location_lookup),
            )
        )


def compute_hourly_load(partial_loads_df: DataFrame) -> DataFrame:
    """Sum the partial loads stored by `stream_location_load` per location and hour."""
    return _sum_by_keys(partial_loads_df, "location", "hour_start")


def _sum_by_keys(partial_loads_df: DataFrame, *keys: str) -> DataFrame:
    return partial_loads_df.groupBy(*keys).agg(
        F.sum("n_readings").alias("n_readings"), F.sum("total_wh").alias("total_wh")
    )


def _compute_partial_loads(updates_df: DataFrame, location_lookup: Lookup) -> DataFrame:
    timestamped_df = updates_df.withColumn(
        TIME_COL, from_epoch_seconds("second")
    ).withColumn("hour_start", truncate_to_hour(TIME_COL))
    report_key_expr = f"IF(n_readings > 0, NULL, struct({', '.join(METER_KEY)}, {TIME_COL})) AS report"
    partial_loads_df = timestamped_df.selectExpr(
        "homeid", "hour_start", report_key_expr, "n_readings", "total_wh"
    )
    if not location_lookup.is_broadcast:
        partial_loads_df = stage(
            _sum_by_keys(partial_loads_df, "homeid", "hour_start", "report")
        ).table
    return _sum_by_keys(
        location_lookup.needed_by(partial_loads_df).attach(
            partial_loads_df, ids=["hour_start", "report"]
        ),
        *_PARTIAL_LOAD_MERGE_SPEC.keys,
    )


def meter_status(readings_df: DataFrame) -> DataFrame:
    """Aggregate raw readings, static or streaming, into one status row per meter."""
    timestamped_df = filter_complete_meter_key(readings_df).withColumn(
        "time", when(is_finite(LABEL_COL), parse_time(TIME_COL))
    )
    return timestamped_df.groupBy(*METER_KEY).agg(
        count("*").alias("n_rows"),
        count_if(isnull("time")).alias("n_bad"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        expr(
            f"max_by({LABEL_COL}, IF(time IS NULL, NULL, struct(time, row_id))) AS last_wh"
        ),
    )


def stream_meter_status(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Maintain each meter's status: first and last report times, latest reading, and total and invalid row counts."""
    status_df = meter_status(
        stream_input(spark, input_dir, "readings", files_per_batch)
    )
    output = OutputStore(spark, output_dir, "stream_meter_status")
    partition_spec = PartitionSpec.by_hash(*METER_KEY, buckets=buckets)
    table = VersionedTable(
        spark, output.path("meter_status"), partition_spec, MergeSpec(METER_KEY)
    )
    return write_stream_to_table(status_df, output, table, interval)
