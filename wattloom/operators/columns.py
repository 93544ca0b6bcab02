"""Helpers for selecting and casting columns by data type."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType

from wattloom.functions.sql_text import double_literal, finite_double_sql, quoted


def text_columns(table: DataFrame) -> list[str]:
    return [
        field.name for field in table.schema if isinstance(field.dataType, StringType)
    ]


def numeric_columns(table: DataFrame) -> list[str]:
    """Return the names of the numeric columns, excluding booleans."""
    return [
        field.name for field in table.schema if isinstance(field.dataType, NumericType)
    ]


def deduplicate_names(names: Iterable[str]) -> list[str]:
    """Append the position to each name that is empty or duplicates an earlier one, ignoring case."""
    unique_names = {"": ""}
    for position, name in enumerate(names):
        while name.lower() in unique_names:
            name = f"{name}#{position}"
        unique_names[name.lower()] = name
    return list(unique_names.values())[1:]


def with_backup_columns(
    table: DataFrame, unchanged: Iterable[str] = ()
) -> tuple[DataFrame, list[str]]:
    """Back up each column, since features overwrite their source columns. Also return SQL that restores them.

    Columns listed in `unchanged` are skipped, because each backup adds data to every shuffle.
    """
    names = list(map(quoted, table.columns))
    skipped = set(map(quoted, unchanged))
    backups = {
        name: f"_raw_{index}" for index, name in enumerate(names) if name not in skipped
    }
    backed_up_df = table.selectExpr(
        *names, *(f"{name} AS {backup}" for name, backup in backups.items())
    )
    return backed_up_df, [f"{backups.get(name, name)} AS {name}" for name in names]


def replace_columns(table: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace columns with SQL expressions in a single projection, preserving column order."""
    return table.selectExpr(
        *(
            (
                f"{expressions[name]} AS {quoted(name)}"
                if name in expressions
                else quoted(name)
            )
            for name in table.columns
        )
    )


def cast_to_doubles(table: DataFrame, names: Iterable[str]) -> DataFrame:
    """Cast the named columns to double, skipping missing columns. Invalid and non-finite values become null."""
    dtypes = dict(table.dtypes)
    return replace_columns(
        table,
        {
            name: _cast_to_double_sql(name, dtypes[name])
            for name in names
            if name in dtypes
        },
    )


def _cast_to_double_sql(name: str, dtype: str) -> str:
    if dtype in ("string", "double", "float"):
        return finite_double_sql(name, is_text=dtype == "string")
    return f"CAST({quoted(name)} AS DOUBLE)"


def cast_and_fill_features(
    table: DataFrame, fill_values: Mapping[str, float]
) -> DataFrame:
    """Cast the columns in `fill_values` like `cast_to_doubles`, then replace nulls with each column's fill value."""
    dtypes = dict(table.dtypes)
    present = (name for name in fill_values if name in dtypes)
    return replace_columns(
        table,
        {
            name: f"coalesce({_cast_to_double_sql(name, dtypes[name])}, {double_literal(fill_values[name])})"
            for name in present
        },
    )
