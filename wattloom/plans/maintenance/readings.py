"""Incrementally update stored readings tables in batches.

Both jobs track the highest processed `row_id` as a high-water mark. When rerun with the same output
directory, after an interruption or when new readings arrive, they resume from that mark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from wattloom.operators.current import CurrentReadings, split_arrival_batches
from wattloom.schemas import LABEL_COL
from wattloom.sources.inputs import read_input
from wattloom.sources.outputs import OutputStore
from wattloom.sources.versioned import MergeSpec, PartitionSpec, VersionedTable


def upsert_readings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    n_batches: int = 3,
    period: str = "month",
) -> DataFrame:
    """Upsert readings by meter and timestamp, so resent and corrected readings replace earlier ones."""
    readings = read_input(spark, input_dir, "readings")
    current = CurrentReadings(
        spark,
        OutputStore(spark, output_dir, "upsert_readings").path("current_readings"),
        period,
    )
    for batch, high_water_mark in split_arrival_batches(
        readings, n_batches, after=current.table.mark
    ):
        current.apply(batch, high_water_mark)
    return current.read()


def compute_daily_totals(readings: DataFrame) -> DataFrame:
    return readings.groupBy("homeid", "day").agg(
        count_distinct("roomid", "type").alias("n_meters"),
        count("*").alias("n_readings"),
        F.sum(LABEL_COL).alias("total_wh"),
        F.max(LABEL_COL).alias("max_wh"),
    )


def refresh_daily_consumption(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    n_batches: int = 3,
    period: str = "month",
) -> DataFrame:
    """Update each home's daily consumption with late and corrected readings, recomputing only the affected days."""
    readings = read_input(spark, input_dir, "readings")
    output = OutputStore(spark, output_dir, "refresh_daily_consumption")
    current = CurrentReadings(spark, output.path("current_readings"), period)
    partition_spec = PartitionSpec.by_period("day", period)
    daily_table = VersionedTable(
        spark,
        output.path("daily_consumption"),
        partition_spec,
        MergeSpec(("homeid", "day")),
    )
    for batch, high_water_mark in split_arrival_batches(
        readings, n_batches, after=daily_table.mark
    ):
        current.apply(batch, high_water_mark)
        daily_table.append(
            compute_daily_totals(current.on_days_of(batch)), high_water_mark
        )
    return daily_table.read()
