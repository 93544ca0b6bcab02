"""Parse delivered CSV lines, handling per-file column layouts and malformed lines."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from wattloom.functions.csv_text import null_if_missing, split_record
from wattloom.functions.numbers import parse_decimal, parse_integer
from wattloom.functions.sql_text import text_literal
from wattloom.operators.lookup import Lookup
from wattloom.schemas import REQUEST_SCHEMA, REQUESTS_DATASET, get_delivery_schema
from wattloom.sources.staging import stage_columnar

LINE_KEY = ("file_name", "line_no")
REJECTED_SCHEMA = (
    "dataset string, file_name string, line_no bigint, reason string, line string"
)


@dataclass(frozen=True)
class ParsedLines:
    """Validated lines, each with either the `cells` of its dataset's declared columns or a rejection `reason`."""

    lines: DataFrame
    schemas: Mapping[str, StructType]

    def accepted(self, dataset: str) -> DataFrame:
        """Return a dataset's valid rows, cast to its schema, with their file name and line number."""
        fields = enumerate(self.schemas[dataset])
        casts = (
            f"try_cast(cells[{i}] AS {field.dataType.simpleString()})"
            for i, field in fields
        )
        df = self.lines.where(
            f"dataset = {text_literal(dataset)} AND reason IS NULL"
        ).selectExpr(*LINE_KEY, *casts)
        return df.toDF(*LINE_KEY, *self.schemas[dataset].names)

    def rejected(self) -> DataFrame:
        return self.lines.where("reason IS NOT NULL").selectExpr(
            "dataset", *LINE_KEY, "reason", "line"
        )


def deduplicate_lines(lines_df: DataFrame) -> DataFrame:
    """Drop empty lines and duplicates from redelivered files."""
    return lines_df.where("line <> ''").distinct()


def parse_headers(lines_df: DataFrame) -> DataFrame:
    """Return the column `names` of each file with a well-formed header line."""
    headers_df = deduplicate_lines(lines_df.where("line_no = 1"))
    return headers_df.select(
        "dataset", "file_name", split_record(col("line")).alias("names")
    ).where("names IS NOT NULL")


def with_parsed_fields(lines_df: DataFrame) -> DataFrame:
    """Add a `fields` array with missing-value tokens set to null. The array is null if the quoting is malformed."""
    return lines_df.withColumn(
        "fields", transform(split_record(col("line")), null_if_missing)
    )


def parse_deliveries(
    lines_df: DataFrame, datasets: Sequence[str], skip: DataFrame | None = None
) -> ParsedLines:
    """Parse and validate the data lines of `datasets`, resolving declared columns against each file's header.

    Missing columns and missing trailing fields are null. `skip` lists lines to exclude, by file name and line number.
    """
    return parse_with_schemas(
        lines_df, {dataset: get_delivery_schema(dataset) for dataset in datasets}, skip
    )


def parse_with_schemas(
    lines_df: DataFrame,
    schemas: Mapping[str, StructType],
    skip: DataFrame | None = None,
) -> ParsedLines:
    """Like `parse_deliveries`, but with an explicit schema per dataset. `schemas` must not be empty."""
    selected_df = lines_df.where(col("dataset").isin(*schemas))
    positions_sql = f"transform({_declared_columns_sql(schemas)}, name -> CAST(array_position(names, name) - 1 AS INT))"
    layouts_df = parse_headers(selected_df).selectExpr(
        "file_name", "size(names) AS n_names", f"{positions_sql} AS positions"
    )
    data_df = deduplicate_lines(selected_df.where("line_no <> 1"))
    if skip is not None:
        data_df = data_df.join(skip, list(LINE_KEY), "left_anti")
    reason_sql = """CASE WHEN n_names IS NULL THEN 'no_header' WHEN fields IS NULL THEN 'bad_quoting'
        WHEN size(fields) > n_names THEN 'too_many_fields' END"""
    cells_sql = "transform(positions, at -> get(fields, at))"
    return _validate_lines(
        Lookup.of(layouts_df, "file_name").attach(data_df),
        schemas,
        cells_sql,
        reason_sql,
    )


def parse_requests(lines_df: DataFrame) -> ParsedLines:
    """Parse and validate the lines of request files, which have no header and exactly four fields."""
    requests_df = deduplicate_lines(lines_df.where(col("dataset") == REQUESTS_DATASET))
    reason_sql = f"IF(fields IS NULL, 'bad_quoting', IF(size(fields) <> {len(REQUEST_SCHEMA)}, 'field_count', NULL))"
    return _validate_lines(
        requests_df, {REQUESTS_DATASET: REQUEST_SCHEMA}, "fields", reason_sql
    )


def _array_by_dataset_sql(values_by_dataset: Mapping[str, Iterable[str]]) -> str:
    """Build a SQL CASE expression that selects the string array for the row's dataset."""
    arrays = (
        f"from_json({text_literal(json.dumps(list(values)))}, 'array<string>')"
        for values in values_by_dataset.values()
    )
    cases = (
        f"WHEN {text_literal(dataset)} THEN {array}"
        for dataset, array in zip(values_by_dataset, arrays)
    )
    return f"CASE dataset {' '.join(cases)} END"


def _declared_columns_sql(schemas: Mapping[str, StructType]) -> str:
    return _array_by_dataset_sql(
        {dataset: schema.names for dataset, schema in schemas.items()}
    )


def _is_invalid_number(cell: Column, kind: Column) -> Column:
    number = when(kind == "bigint", parse_integer(cell)).when(
        kind == "double", parse_decimal(cell)
    )
    return (kind != "string") & cell.isNotNull() & number.isNull()


def _validate_lines(
    lines_df: DataFrame,
    schemas: Mapping[str, StructType],
    cells_sql: str,
    reason_sql: str,
) -> ParsedLines:
    """Validate and stage lines so each is parsed only once. Rejected lines keep their raw text instead of `cells`."""
    dtypes_sql = _array_by_dataset_sql(
        {
            name: (field.dataType.simpleString() for field in schema)
            for name, schema in schemas.items()
        }
    )
    first_invalid_pos = array_position(
        zip_with("cells", expr(dtypes_sql), _is_invalid_number), True
    ).cast("int")
    bad_number_reason = concat(
        lit("bad_number: "),
        get(expr(_declared_columns_sql(schemas)), first_invalid_pos - 1),
    )
    validated_df = (
        with_parsed_fields(lines_df.sortWithinPartitions("dataset", *LINE_KEY))
        .selectExpr(
            "dataset",
            *LINE_KEY,
            "line",
            f"{cells_sql} AS cells",
            f"{reason_sql} AS reason",
        )
        .withColumn("reason", coalesce("reason", bad_number_reason))
    )
    payload_cols = (
        "IF(reason IS NULL, cells, NULL) AS cells",
        "IF(reason IS NULL, NULL, line) AS line",
    )
    return ParsedLines(
        stage_columnar(
            validated_df.selectExpr("dataset", *LINE_KEY, "reason", *payload_cols)
        ),
        schemas,
    )
