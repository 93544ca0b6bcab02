"""Strict-mode data quality checks: timestamps must be parseable and every small appliance must have a count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    format_string,
    isnotnull,
    lit,
    min_by,
    raise_error,
    when,
)

from wattloom.functions.household import open_ended_count
from wattloom.functions.times import parse_time
from wattloom.operators.weather import METRICS
from wattloom.schemas import SCHEMAS, TIME_COL

TIME_COLUMNS = {"readings": TIME_COL, "scoring_rows": TIME_COL, "weather": "date_hour"}
CHECKED_COLUMNS = TIME_COLUMNS | {"other_appliances": "number"}


class InputError(ValueError):
    """Raised when inputs are missing, malformed or do not match their schema. The message lists every problem."""


def _build_validation_conditions(dataset: str) -> tuple[Column, Column]:
    """Return predicates for the rows to validate and the rows that fail. Unused weather rows are skipped."""
    raw_value = col(CHECKED_COLUMNS[dataset])
    if dataset not in TIME_COLUMNS:
        return lit(True), open_ended_count(raw_value).isNull()
    is_checked = raw_value.isNotNull()
    if dataset == "weather":
        is_checked &= (
            isnotnull("locationid")
            & isnotnull("value")
            & col("weather_type").isin(*METRICS)
        )
    return is_checked, is_checked & parse_time(raw_value).isNull()


def build_bad_value_report(df: DataFrame, dataset: str) -> DataFrame:
    """Return a one-row report with the number of invalid values in `dataset` and the first one by ID."""
    (is_checked, is_bad), column = (
        _build_validation_conditions(dataset),
        CHECKED_COLUMNS[dataset],
    )
    bad_id = when(col("_is_bad"), col(SCHEMAS[dataset].names[0]))
    return df.withColumn("_is_bad", is_bad).agg(
        lit(dataset).alias("table_name"),
        lit(column).alias("column_name"),
        count_if(is_checked).alias("n_checked"),
        count_if("_is_bad").alias("n_bad"),
        F.min(bad_id).alias("first_bad_id"),
        min_by(column, bad_id).alias("first_bad_value"),
        (count_if("_is_bad") == 0).alias("passed"),
    )


def fail_on_bad_values(stream_df: DataFrame, dataset: str) -> DataFrame:
    """Fail any micro-batch that contains an invalid value, since a stream cannot be validated up front."""
    column = CHECKED_COLUMNS[dataset]
    key = SCHEMAS[dataset].names[0]
    error = raise_error(
        format_string(f"{dataset}.{column} is bad at {key} %s: %s", key, column)
    )
    return stream_df.withColumn(
        column,
        when(_build_validation_conditions(dataset)[1], error).otherwise(col(column)),
    )
