"""Validate and deduplicate meter readings, and union training and scoring rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, max_by

from wattloom.functions.numbers import is_finite
from wattloom.functions.times import TIME_PATTERN, parse_time
from wattloom.schemas import (
    LABEL_COL,
    METER_KEY,
    PREDICTION_COL,
    SCORE,
    TIME_COL,
    TRAIN,
)


def with_parsed_time(df: DataFrame, column: str = TIME_COL) -> DataFrame:
    """Parse the timestamp column if it is still a string. Invalid values become null."""
    if dict(df.dtypes)[column] != "string":
        return df
    return df.withColumn(column, parse_time(column))


def filter_valid_time(df: DataFrame, column: str = TIME_COL) -> DataFrame:
    """Keep rows with a valid timestamp string and parse it."""
    # Filtering on `parse_time` instead would evaluate its regex twice per row.
    raw_time = col(column)
    return (
        df.where(raw_time.rlike(TIME_PATTERN))
        .withColumn(column, raw_time.try_cast("timestamp_ntz"))
        .dropna(subset=column)
    )


def filter_invalid_time(df: DataFrame, column: str = TIME_COL) -> DataFrame:
    """Keep rows whose timestamp string is non-null but cannot be parsed."""
    return df.where(isnotnull(column) & parse_time(column).isNull())


def labelled(df: DataFrame) -> DataFrame:
    """Keep rows with a finite consumption label."""
    return df.where(is_finite(LABEL_COL))


def filter_complete_meter_key(df: DataFrame) -> DataFrame:
    """Keep rows whose meter key columns (home, room and circuit) are all non-null."""
    return df.where(" AND ".join(f"{name} IS NOT NULL" for name in METER_KEY))


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a complete meter key, finite consumption and a valid, parsed timestamp. Duplicates are kept."""
    return filter_valid_time(labelled(filter_complete_meter_key(readings)))


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report, by arrival order, for each meter and timestamp."""
    return reports.groupBy(*METER_KEY, TIME_COL).agg(
        F.max("row_id").alias("row_id"), max_by(LABEL_COL, "row_id").alias(LABEL_COL)
    )


def clean_readings(readings: DataFrame) -> DataFrame:
    """Return valid readings, deduplicated so that resent and corrected reports replace earlier ones."""
    return get_latest_reports(filter_valid_readings(readings))


def with_split_column(df: DataFrame, split: str) -> DataFrame:
    """Prepend a constant `split` column."""
    return df.select(lit(split).alias("split"), "*")


def to_readings_schema(scoring_rows: DataFrame) -> DataFrame:
    """Convert scoring rows to the readings schema: rename `id` to `row_id` and drop the empty prediction column."""
    return scoring_rows.withColumnRenamed("id", "row_id").drop(PREDICTION_COL)


def union_train_and_scoring(readings: DataFrame, scoring_rows: DataFrame) -> DataFrame:
    """Union training and scoring rows so that both get the same features. Scoring rows have a null label."""
    return with_split_column(readings, TRAIN).unionByName(
        with_split_column(to_readings_schema(scoring_rows), SCORE),
        allowMissingColumns=True,
    )


def filter_split(df: DataFrame, split: str) -> DataFrame:
    return df.where(col("split") == split)
