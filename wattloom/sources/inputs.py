"""Locate and read input tables and validate them against their declared schemas."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from wattloom.functions.sql_text import quoted
from wattloom.functions.times import parse_time
from wattloom.operators.time_formats import infer_time_formats
from wattloom.schemas import PREDICTION_COL, SCHEMAS
from wattloom.session import STRICT_CONF, TIME_FORMAT_CONF, run_concurrently
from wattloom.sources.checks import (
    CHECKED_COLUMNS,
    TIME_COLUMNS,
    InputError,
    build_bad_value_report,
    fail_on_bad_values,
)
from wattloom.sources.csv_files import read_declared_csv, read_lines
from wattloom.sources.files import Files

DELIVERIES_FOLDER = "deliveries"

_TIMESTAMPS = (TimestampNTZType, TimestampType)
# Source types that may be cast to each declared type.
_COMPATIBLE_TYPES = {
    LongType: IntegralType,
    DoubleType: NumericType,
    StringType: (StringType, *_TIMESTAMPS),
}
# Inputs whose undeclared columns can be used as features, with the prefix that prevents name collisions.
_EXTRA_COLUMN_PREFIXES = {
    "readings": "reading_",
    "scoring_rows": "reading_",
    "homes": "home_",
    "rooms": "room_",
}
# Row IDs, the label and its placeholder are never features, regardless of which table they appear in.
_RESERVED_COLUMNS = {*SCHEMAS["readings"].names, *SCHEMAS["scoring_rows"].names}

log = logging.getLogger(__name__)


def _is_compatible_type(source_type: DataType, declared_type: DataType) -> bool:
    return isinstance(source_type, _COMPATIBLE_TYPES[type(declared_type)])


def find_input_path(spark: SparkSession, input_dir: str, name: str) -> str | None:
    """Return the path of `<name>.parquet`, falling back to `<name>.csv` (`deliveries/` for `csv_lines`), or None."""
    fs = Files(spark)
    raw_entry = DELIVERIES_FOLDER if name == "csv_lines" else f"{name}.csv"
    paths = (
        f"{str(input_dir).rstrip('/')}/{entry}"
        for entry in (f"{name}.parquet", raw_entry)
    )
    return next(filter(fs.exists, paths), None)


def find_missing_inputs(spark: SparkSession, input_dir: str, *names: str) -> list[str]:
    return [name for name in names if find_input_path(spark, input_dir, name) is None]


def conform_to_schema(df: DataFrame, name: str, extra: bool = False) -> DataFrame:
    """Select the declared columns of input `name`, matching the schema's column order, casing and types.

    Only the scoring rows' empty `predicted` column is optional. With `extra`, undeclared numeric, boolean and string
    columns of readings, scoring rows, homes and rooms are appended with a `reading_`, `home_` or `room_` prefix.
    """
    declared_schema = SCHEMAS[name]
    if df.schema == declared_schema:
        return df
    if name == "scoring_rows" and PREDICTION_COL not in map(str.lower, df.columns):
        df = df.selectExpr("*", f"CAST(NULL AS DOUBLE) AS {PREDICTION_COL}")
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    errors, select_exprs = [], []
    for field in declared_schema:
        dtype = source_types.pop(field.name, None)
        declared_type = field.dataType.simpleString()
        if dtype is None:
            errors.append(f"{name} lacks column {field.name}")
        elif not _is_compatible_type(dtype, field.dataType):
            errors.append(
                f"{name}.{field.name} is {dtype.simpleString()}, not {declared_type}"
            )
        expr = f"CAST({field.name} AS {declared_type})"
        if isinstance(dtype, _TIMESTAMPS):
            expr = f"substring_index({expr}, '.', 1)"
        select_exprs.append(f"{expr} AS {field.name}")
    if errors:
        raise InputError("; ".join(errors))

    for column, dtype in source_types.items():
        is_feature = (
            isinstance(dtype, (NumericType, BooleanType, StringType))
            and column not in _RESERVED_COLUMNS
        )
        if extra and is_feature and name in _EXTRA_COLUMN_PREFIXES:
            expr = (
                f"int({quoted(column)})"
                if isinstance(dtype, BooleanType)
                else quoted(column)
            )
            select_exprs.append(
                f"{expr} AS {quoted(_EXTRA_COLUMN_PREFIXES[name] + column)}"
            )
        else:
            log.warning(
                "this job does not use the undeclared column %s.%s", name, column
            )
    return df.selectExpr(*select_exprs)


def _apply_session_read_options(
    df: DataFrame, name: str, snapshot_df: DataFrame | None = None
) -> DataFrame:
    """Normalize timestamps using `TIME_FORMAT_CONF`, and fail on invalid values if `STRICT_CONF` is enabled.

    For a stream, the 'infer' setting infers the format from the existing rows in `snapshot_df`.
    """
    conf = df.sparkSession.conf
    time_col = TIME_COLUMNS.get(name)
    if time_col and (time_format := conf.get(TIME_FORMAT_CONF, None)):
        if time_format == "infer":
            time_format = infer_time_formats(snapshot_df or df, [time_col])[time_col]
        df = df.withColumn(
            time_col,
            coalesce(
                parse_time(time_col, time_format=time_format).cast("string"), time_col
            ),
        )
    if name not in CHECKED_COLUMNS or conf.get(STRICT_CONF, "false").lower() != "true":
        return df
    if df.isStreaming:
        return fail_on_bad_values(df, name)
    report = build_bad_value_report(df, name).first()
    if not report["passed"]:
        first_bad = (
            f"{df.columns[0]} {report['first_bad_id']}: {report['first_bad_value']!r}"
        )
        raise InputError(
            f"{name}.{report['column_name']} has {report['n_bad']} bad values, the first at {first_bad}"
        )
    return df


def read_input(
    spark: SparkSession, input_dir: str, name: str, extra: bool = False
) -> DataFrame:
    """Read and validate one input table."""
    path = find_input_path(spark, input_dir, name)
    if path is None:
        raise InputError(f"input {name} is missing from {input_dir}")
    if path.endswith(".parquet"):
        df = spark.read.parquet(path)
    else:
        df = (
            read_lines(spark, path)
            if name == "csv_lines"
            else read_declared_csv(spark, path, name)
        )
    return _apply_session_read_options(conform_to_schema(df, name, extra), name)


def read_inputs(
    spark: SparkSession, input_dir: str, *names: str, extra: bool = False
) -> dict[str, DataFrame]:
    """Read and validate input tables, keyed by name. All validation errors are collected and raised together."""

    def try_read(name: str) -> DataFrame | InputError:
        try:
            return read_input(spark, input_dir, name, extra)
        except InputError as error:
            return error

    results = run_concurrently(spark, *(partial(try_read, name) for name in names))
    errors = [str(result) for result in results if isinstance(result, InputError)]
    if errors:
        raise InputError("; ".join(errors))
    return dict(zip(names, results))


def _read_available_parquet(
    spark: SparkSession, input_dir: str, name: str
) -> DataFrame:
    """Read `<name>.parquet` with its stored schema, or with the declared schema if it has no files yet."""
    fs = Files(spark)
    path = f"{str(input_dir).rstrip('/')}/{name}.parquet"
    if not fs.exists(path):
        raise InputError(f"input {name}.parquet is missing from {input_dir}")
    return (spark.read if fs.names(path) else spark.read.schema(SCHEMAS[name])).parquet(
        path
    )


def read_stream_snapshot(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the currently available rows of a streaming input as a batch DataFrame, which may be empty."""
    return conform_to_schema(_read_available_parquet(spark, input_dir, name), name)


def stream_input(
    spark: SparkSession,
    input_dir: str,
    name: str,
    files_per_batch: int | None = None,
    extra: bool = False,
) -> DataFrame:
    """Stream the Parquet files arriving at `<name>.parquet`, conformed to the declared schema."""
    snapshot_df = _read_available_parquet(spark, input_dir, name)
    reader = spark.readStream.schema(snapshot_df.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob so that the path can be either a single file or a directory.
    stream_df = reader.parquet(f"{str(input_dir).rstrip('/')}/{{{name}}}.parquet")
    return _apply_session_read_options(
        conform_to_schema(stream_df, name, extra),
        name,
        conform_to_schema(snapshot_df, name),
    )
