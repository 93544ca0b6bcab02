"""Helpers for comparing tables regardless of row order."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def _to_arrow(
    table: DataFrame | pa.Table | pd.DataFrame, like: pa.Table | None = None
) -> pa.Table:
    if isinstance(table, pd.DataFrame):
        assert list(table.columns) == like.column_names
        columns = [
            pa.array(table[field.name], from_pandas=True).cast(field.type)
            for field in like.schema
        ]
        return pa.table(columns, like.column_names)
    return table.toArrow() if isinstance(table, DataFrame) else table


def _sort_rows(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _describe_columns(table: pa.Table) -> list[str]:
    return [
        f"{f.name} {f'array<{f.type.value_type}>' if pa.types.is_list(f.type) else f.type}"
        for f in table.schema
    ]


def assert_tables_equal(
    actual, expected, rtol: float = 1e-9, atol: float = 1e-9
) -> None:
    """Assert that columns, types and rows match. Doubles may differ within tolerance, but null never equals NaN."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected, like=actual)
    assert _describe_columns(actual) == _describe_columns(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name, left, right in zip(
        actual.column_names, _sort_rows(actual).columns, _sort_rows(expected).columns
    ):
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), f"nulls of {name} differ"
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=rtol, atol=atol, err_msg=name
            )
        elif not left.equals(right.cast(left.type)):
            mismatch = next(
                pair
                for pair in zip(left.to_pylist(), right.to_pylist())
                if pair[0] != pair[1]
            )
            raise AssertionError(
                f"{name} holds {mismatch[0]!r} instead of {mismatch[1]!r}"
            )


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as tuples, or a single selected column as a flat list, preserving row order."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return [value for (value,) in rows] if len(columns) == 1 else rows
