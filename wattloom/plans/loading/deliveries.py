"""Load delivered CSV files."""

from __future__ import annotations

import logging
from collections import defaultdict
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, isnull
from pyspark.sql.types import DataType, DoubleType, StructType

from wattloom.functions.numbers import parse_decimal, parse_integer
from wattloom.functions.sql_text import quoted, text_literal
from wattloom.operators.columns import deduplicate_names
from wattloom.schemas import DATASETS, REQUESTS_DATASET, SCHEMAS, get_delivery_schema
from wattloom.session import run_concurrently
from wattloom.sources.csv_files import inferred_type
from wattloom.sources.deliveries import (
    LINE_KEY,
    REJECTED_SCHEMA,
    deduplicate_lines,
    parse_headers,
    parse_deliveries,
    parse_with_schemas,
    with_parsed_fields,
)
from wattloom.sources.inputs import read_input
from wattloom.sources.outputs import OutputStore
from wattloom.sources.staging import create_df_from_rows

REJECTED = "rejected"
_CELLS_SCHEMA = (
    "dataset string, file_name string, line_no bigint, column_name string, "
    "bigint_value bigint, double_value double, string_value string"
)

log = logging.getLogger(__name__)


class LoadedTables:
    """Typed tables and rejected lines stored under `loads/`. Each run atomically adds one numbered load."""

    def __init__(self, output: OutputStore):
        self.output = output

    def _loads(self) -> list[str]:
        return self.output.files.names(self.output.path("loads"))

    def _read(self, schema: StructType | str, *names: str) -> DataFrame:
        paths = (
            self.output.path(f"loads/{load}/{name}")
            for load in self._loads()
            for name in names
        )
        return self.output.spark.read.schema(schema).parquet(*paths)

    def table(self, dataset: str) -> DataFrame:
        """Return a dataset's loaded rows, including `file_name` and `line_no` for ordering."""
        key_fields = [SCHEMAS["csv_lines"][name] for name in LINE_KEY]
        return self._read(
            StructType([*key_fields, *get_delivery_schema(dataset)]), dataset
        )

    def rejected(self) -> DataFrame:
        return self._read(REJECTED_SCHEMA, REJECTED)

    def add(self, csv_lines: DataFrame) -> None:
        """Load new lines, skipping those already accepted or rejected by a previous load."""
        prior_loads = self._loads()
        processed_keys = (
            self._read("file_name string, line_no bigint", *DATASETS, REJECTED)
            if prior_loads
            else None
        )
        parsed = parse_deliveries(csv_lines, DATASETS, skip=processed_keys)
        tables = {dataset: parsed.accepted(dataset) for dataset in DATASETS} | {
            REJECTED: parsed.rejected()
        }
        with self.output.drafting(f"loads/{len(prior_loads):06d}") as staging_dir:
            writes = (
                partial(df.write.parquet, f"{staging_dir}/{name}")
                for name, df in tables.items()
            )
            run_concurrently(self.output.spark, *writes)

    def profile(self) -> DataFrame:
        """Count loaded and rejected lines per dataset, and null and distinct values per declared column."""
        values = reduce(DataFrame.union, map(self._cells, DATASETS))
        counts = values.groupBy("dataset", "position").agg(
            count("*").alias("n_loaded"),
            count_if(isnull("value")).alias("n_null"),
            count_distinct("value").alias("n_distinct"),
        )
        columns = [
            (dataset, *column)
            for dataset in DATASETS
            for column in enumerate(get_delivery_schema(dataset).names)
        ]
        return (
            create_df_from_rows(
                self.output.spark,
                columns,
                "dataset string, position int, column_name string",
            )
            .join(counts, ["dataset", "position"], "left")
            .join(
                self.rejected().groupBy("dataset").agg(count("*").alias("n_rejected")),
                "dataset",
                "left",
            )
            .select(
                "dataset",
                "column_name",
                "n_loaded",
                "n_rejected",
                "n_null",
                "n_distinct",
            )
            .fillna(0)
        )

    def _cells(self, dataset: str) -> DataFrame:
        # Add 0 to normalise -0.0 to 0.0, so that casting to string preserves equality.
        casts = (
            f"string({f.name}{' + 0D' if f.dataType == DoubleType() else ''})"
            for f in get_delivery_schema(dataset)
        )
        explode_sql = f"posexplode(array({', '.join(casts)})) AS (position, value)"
        return self.table(dataset).selectExpr(f"'{dataset}' AS dataset", explode_sql)


def load_csv_inputs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load delivered CSV lines into eight typed tables, quarantine invalid lines, and profile each column.

    A line is rejected if its file has no valid header, its quoting is malformed, it has more fields
    than the header, or a numeric field cannot be parsed. Reruns load only new lines.
    """
    lines = read_input(spark, input_dir, "csv_lines")
    output = OutputStore(spark, output_dir, "load_csv_inputs")
    loaded_tables = LoadedTables(output)
    datasets_df = (
        lines.where(col("dataset").isin(*DATASETS)).select("dataset").distinct()
    )
    delivered_datasets, _ = run_concurrently(
        spark, datasets_df.collect, lambda: loaded_tables.add(lines)
    )
    missing_datasets = sorted(
        set(DATASETS) - {row["dataset"] for row in delivered_datasets}
    )
    if missing_datasets:
        log.warning("no file was delivered for: %s", ", ".join(missing_datasets))
    output.report("inputs", without_file=missing_datasets)
    return loaded_tables.profile()


def infer_csv_schema(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer each delivered column's type from all its values, falling back to 'string' if any is non-numeric.

    The type determines whether a column can be used as a numeric feature or must be encoded.
    """
    return _infer_column_types(read_input(spark, input_dir, "csv_lines"))


def load_inferred_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all columns of each delivered dataset with inferred types, and return the values in long format.

    Only malformed lines are quarantined. Spark column names are case-insensitive, so duplicates get a numeric suffix.
    """
    lines = read_input(spark, input_dir, "csv_lines")
    schemas = defaultdict(StructType)
    for dataset, name, dtype, *_ in sorted(_infer_column_types(lines).collect()):
        schemas[dataset].add(name, DataType.fromDDL(dtype))
    output = OutputStore(spark, output_dir, "load_inferred_tables")
    empty_df = create_df_from_rows(spark, [], _CELLS_SCHEMA)
    if not schemas:
        return empty_df
    parsed = parse_with_schemas(lines, schemas)

    def load_dataset(dataset: str) -> DataFrame:
        df = parsed.accepted(dataset)
        stored_df = output.write(
            f"tables/{quote(dataset, safe='')}", df.toDF(*deduplicate_names(df.columns))
        )
        structs = []
        for field, name in zip(schemas[dataset], stored_df.columns[len(LINE_KEY) :]):
            field_type = field.dataType.simpleString()
            values = (
                quoted(name) if dtype == field_type else f"{dtype}(NULL)"
                for dtype in ("bigint", "double", "string")
            )
            fields = (
                f"{value} AS f{i}"
                for i, value in enumerate([text_literal(field.name), *values])
            )
            structs.append(f"struct({', '.join(fields)})")
        return stored_df.selectExpr(
            text_literal(dataset), *LINE_KEY, f"inline(array({', '.join(structs)}))"
        )

    write_rejected = partial(
        output.set_aside, REJECTED, parsed.rejected(), "lines are malformed"
    )
    _, *loaded_dfs = run_concurrently(
        spark, write_rejected, *(partial(load_dataset, dataset) for dataset in schemas)
    )
    return reduce(DataFrame.union, loaded_dfs, empty_df)


def _infer_column_types(csv_lines: DataFrame) -> DataFrame:
    lines = csv_lines.where(col("dataset") != REQUESTS_DATASET)
    header_columns = (
        parse_headers(lines)
        .selectExpr(
            "dataset",
            "file_name",
            "size(names) AS n_names",
            "posexplode(names) AS (position, column_name)",
        )
        .groupBy("dataset", "file_name", "n_names", "column_name")
        .agg(F.min("position").alias("position"))
    )
    # Pre-aggregate by field position to avoid joining the headers to every line.
    value = col("value")
    columns_to_count = {
        "n_values": value,
        "n_decimal": parse_decimal(value),
        "n_integer": parse_integer(value),
    }
    position_counts = (
        with_parsed_fields(deduplicate_lines(lines.where("line_no <> 1")))
        .selectExpr("file_name", "size(fields) AS n_fields", "fields")
        .selectExpr(
            "file_name", "n_fields", "posexplode_outer(fields) AS (position, value)"
        )
        .groupBy("file_name", "n_fields", "position")
        .agg(*(count(column).alias(name) for name, column in columns_to_count.items()))
    )
    totals = (
        header_columns.join(position_counts, ["file_name", "position"], "left")
        .groupBy("dataset", "column_name")
        .agg(
            *(
                expr(f"sum(IF(n_fields <= n_names, {name}, 0)) AS {name}")
                for name in columns_to_count
            )
        )
    )
    return totals.select(
        "dataset",
        "column_name",
        inferred_type(*map(col, columns_to_count)).alias("inferred_type"),
        "n_values",
        expr("n_values - n_decimal AS n_non_numeric"),
    )
