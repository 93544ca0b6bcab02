"""Infer input timestamp formats and check that all timestamps and counts can be parsed."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wattloom.functions.times import infer_time_format, parse_time
from wattloom.session import STRICT_CONF, TIME_FORMAT_CONF, configured, run_concurrently
from wattloom.sources.checks import (
    CHECKED_COLUMNS,
    TIME_COLUMNS,
    build_bad_value_report,
)
from wattloom.sources.inputs import read_inputs
from wattloom.sources.outputs import OutputStore

_ALL_TIME_COLUMNS = (
    *TIME_COLUMNS.items(),
    ("homes", "starttime"),
    ("homes", "endtime"),
    ("persons", "startdate"),
)


def parse_inferred_times(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each time column using its most common format, and quarantine values that fail to parse."""
    with configured(spark, {TIME_FORMAT_CONF: ""}):
        tables = read_inputs(spark, input_dir, *dict(_ALL_TIME_COLUMNS))

    def parse_column(table_name: str, column: str) -> DataFrame:
        df = tables[table_name]
        time_format = df.agg(infer_time_format(column)).first()[0]
        return df.select(
            lit(table_name).alias("table_name"),
            lit(column).alias("column_name"),
            col(df.columns[0]).alias("row_id"),
            lit(time_format).cast("string").alias("time_format"),
            parse_time(column, time_format=time_format).alias("parsed"),
            col(column).alias("text"),
        )

    times = reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(parse_column, *args) for args in _ALL_TIME_COLUMNS)
        ),
    )
    invalid_df = times.where("text IS NOT NULL AND parsed IS NULL").drop("parsed")
    OutputStore(spark, output_dir, "parse_inferred_times").set_aside(
        "misfits", invalid_df, "times do not fit their format"
    )
    return times.drop("text")


def strict_input_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report invalid timestamps and appliance counts that would fail a `--strict` run."""
    with configured(spark, {STRICT_CONF: "false"}):
        tables = read_inputs(spark, input_dir, *CHECKED_COLUMNS)
    return reduce(
        DataFrame.union,
        (build_bad_value_report(df, name) for name, df in tables.items()),
    )
