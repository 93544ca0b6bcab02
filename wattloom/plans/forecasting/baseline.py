"""Seasonal naive forecast, used as a baseline for other models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, last, lit, pmod, struct

from wattloom.functions.numbers import at_least_zero
from wattloom.functions.times import SECONDS_PER_HOUR, time_bucket_index
from wattloom.operators.lookup import Lookup
from wattloom.operators.readings import filter_valid_readings, with_parsed_time
from wattloom.schemas import LABEL_COL, METER_KEY, PREDICTION_COL, TIME_COL
from wattloom.sources.inputs import read_inputs


def same_hour_baseline(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each scoring row from its meter's latest reading at the same hour of an earlier day.

    Both inputs are first deduplicated by meter and clock hour, so a window partition holds at most two rows per day.
    """
    tables = read_inputs(spark, input_dir, "readings", "scoring_rows")
    join_keys = [*METER_KEY, "hour_number"]
    hour_number = time_bucket_index(TIME_COL, SECONDS_PER_HOUR).alias("hour_number")
    requests = with_parsed_time(tables["scoring_rows"]).select(
        "id", *METER_KEY, hour_number
    )
    history = (
        filter_valid_readings(tables["readings"])
        .groupBy(*METER_KEY, hour_number)
        .agg(F.max(struct(TIME_COL, "row_id", LABEL_COL)).alias("own"))
    )
    # Requests sort before readings from the same hour, so their window frame only includes readings from earlier days.
    same_hour_window = Window.partitionBy(
        *METER_KEY, pmod("hour_number", lit(24))
    ).orderBy("hour_number", isnotnull("own"))
    latest_reading = last("own", ignorenulls=True).over(
        same_hour_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    predictions = (
        history.unionByName(
            requests.select(*join_keys).distinct(), allowMissingColumns=True
        )
        .withColumn("source", latest_reading)
        .where("own IS NULL AND source IS NOT NULL")
        .select(
            *join_keys,
            col("source.row_id").alias("source_row_id"),
            col(f"source.{TIME_COL}").alias("source_time"),
            at_least_zero(col(f"source.{LABEL_COL}")).alias(PREDICTION_COL),
        )
    )
    return (
        Lookup.of(predictions, *join_keys)
        .attach(requests)
        .select("id", "source_row_id", "source_time", PREDICTION_COL)
    )
