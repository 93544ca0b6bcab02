"""Read CSV files as numbered lines, or as DataFrames with a declared or inferred schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    raise_error,
    replace,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import BooleanType, DataType, DoubleType, LongType, StringType

from wattloom.functions.csv_text import null_if_missing
from wattloom.functions.numbers import parse_decimal, parse_integer
from wattloom.operators.columns import deduplicate_names
from wattloom.operators.lookup import Lookup
from wattloom.operators.ranks import with_running_counts
from wattloom.schemas import REQUEST_SCHEMA, SCHEMAS
from wattloom.sources.csv_records import RECORD_NO, CsvRecords, read_records
from wattloom.sources.staging import stage, stage_columnar

# Accepted string representations of a boolean.
_BOOLEAN_LITERALS = ("True", "False", "TRUE", "FALSE", "true", "false")


def _parse_boolean(text: Column) -> Column:
    return when(text.isin(*_BOOLEAN_LITERALS), text.cast("boolean"))


def typed(text: Column, kind: DataType) -> Column:
    """Parse a string column as the given data type, returning null for invalid values."""
    parsers = {
        LongType: parse_integer,
        DoubleType: parse_decimal,
        BooleanType: _parse_boolean,
    }
    return parsers[type(kind)](text) if type(kind) in parsers else text


def inferred_type(n_values: Column, n_decimal: Column, n_integer: Column) -> Column:
    """Return the name of the narrowest type that fits all of a column's values, or 'double' if it has none."""
    all_integers = (n_values > 0) & (n_integer == n_values)
    return (
        when(n_decimal < n_values, "string")
        .when(all_integers, "bigint")
        .otherwise("double")
    )


def _with_row_number(scan_df: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based, per-file row number to a file scan.

    Rows are numbered within each split, so only the per-split counts need sorting. The rows are staged first,
    because a later scan may use different split boundaries.
    """
    split_key = ["_file", "_start"]
    metadata_cols = (
        "_metadata.file_path AS _file",
        "_metadata.file_block_start AS _start",
    )
    staged_df = stage_columnar(
        scan_df.selectExpr(
            "*", *metadata_cols, "monotonically_increasing_id() AS _sequence"
        )
    )
    counts_df = staged_df.groupBy(*split_key).agg(
        count("*").alias("n"), F.min("_sequence").alias("_first")
    )
    counts_df = with_running_counts(stage(counts_df), ["_file"], ["_start"], "n")
    offsets_df = counts_df.selectExpr(*split_key, "n_before - _first + 1 AS _offset")
    numbered_df = (
        Lookup.of(offsets_df, *split_key)
        .attach(staged_df)
        .withColumn(output_col, expr("_sequence + _offset"))
    )
    return numbered_df.drop("_start", "_sequence", "_offset")


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the lines of `<input_dir>/<dataset>/<file>` deliveries with their dataset, file name and line number."""
    df = _with_row_number(spark.read.text(f"{input_dir}/*/*"), "line_no")
    file_name = url_decode(
        replace(substring_index("_file", "/", -2), lit("+"), lit("%2B"))
    )
    dataset = substring_index(file_name, "/", 1)
    return df.select(
        file_name.alias("file_name"),
        "line_no",
        dataset.alias("dataset"),
        col("value").alias("line"),
    )


def _cast_strict(text: Column, kind: DataType, name: str) -> Column:
    value = null_if_missing(text)
    if isinstance(kind, StringType):
        return value
    error = raise_error(
        concat(lit(f"{name} holds a value that is no {kind.simpleString()}: "), value)
    )
    return coalesce(typed(value, kind), when(value.isNotNull(), error))


def read_declared_csv(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """Read CSV files with a header using the dataset's declared schema, failing on malformed records or numbers.

    Column names are matched case-insensitively, and the types of undeclared columns are inferred. A missing `row_id`
    or `id` key is generated from the row's position in the files.
    """
    records = read_records(spark, path)
    key = SCHEMAS[dataset].names[0]
    is_key_missing = key in ("row_id", "id") and key not in map(
        str.lower, records.names
    )
    declared_types = {field.name: field.dataType for field in SCHEMAS[dataset]}
    return _cast_records(
        records, declared_types, f"{dataset}.", key if is_key_missing else None
    )


def read_inferred_csv(
    spark: SparkSession,
    path: str,
    declared_types: Mapping[str, DataType] | None = None,
    row_number_col: str | None = None,
    separator: str = ",",
) -> DataFrame:
    """Read CSV files with a header using `read_records` and infer their schema. Missing-value tokens become null.

    Each column is inferred as bigint, double, boolean or string from all its values, unless its lowercase name is in
    `declared_types`. If set, `row_number_col` names a leading column of record numbers. Duplicate names get a suffix.
    """
    return _cast_records(
        read_records(spark, path, separator), declared_types or {}, "", row_number_col
    )


def _cast_records(
    records: CsvRecords,
    declared_types: Mapping[str, DataType],
    error_prefix: str,
    row_number_col: str | None,
) -> DataFrame:
    """Cast fields to their declared or inferred types. `error_prefix` is prepended to column names in errors."""
    dtypes = {
        f"_{i}": declared_types.get(name.lower())
        for i, name in enumerate(records.names)
    }
    if untyped_cols := [column for column, dtype in dtypes.items() if dtype is None]:
        inferred_types = records.cells.agg(
            *(
                _infer_column_type(null_if_missing(col(column)))
                for column in untyped_cols
            )
        ).first()
        dtypes |= zip(untyped_cols, map(DataType.fromDDL, inferred_types))
    index_cols = {row_number_col: col(RECORD_NO)} if row_number_col else {}
    casts = map(
        _cast_strict,
        map(col, dtypes),
        dtypes.values(),
        (error_prefix + name for name in records.names),
    )
    return records.cells.select(*index_cols.values(), *casts).toDF(
        *deduplicate_names([*index_cols, *records.names])
    )


def _infer_column_type(text: Column) -> Column:
    n_values = count(text)
    all_booleans = (n_values > 0) & (count(_parse_boolean(text)) == n_values)
    numeric_counts = count(parse_decimal(text)), count(parse_integer(text))
    return when(all_booleans, "boolean").otherwise(
        inferred_type(n_values, *numeric_counts)
    )


def rename_columns_by_position(df: DataFrame) -> DataFrame:
    """Rename and cast four columns by position to match the request schema: time, home, room and circuit."""
    if len(df.columns) != len(REQUEST_SCHEMA):
        raise ValueError(
            f"expected the columns {', '.join(REQUEST_SCHEMA.names)}, but got {len(df.columns)} columns"
        )
    casts = (
        f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in REQUEST_SCHEMA
    )
    return df.toDF(*REQUEST_SCHEMA.names).selectExpr(*casts)
