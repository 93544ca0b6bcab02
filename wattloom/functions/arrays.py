"""Helpers for features packed into a single column, as a numeric array or a `pyspark.ml` vector."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    expr,
    format_string,
    lit,
    raise_error,
    transform,
    unwrap_udt,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType

from wattloom.functions.numbers import is_finite
from wattloom.functions.sql_text import double_array_literal, quoted


def _column_type(df: DataFrame, col_name: str) -> DataType:
    return df.select(quoted(col_name)).schema[0].dataType


def is_array_or_vector(df: DataFrame, col_name: str) -> bool:
    return isinstance(_column_type(df, col_name), (ArrayType, VectorUDT))


def as_array(df: DataFrame, col_name: str) -> Column:
    values = col(quoted(col_name))
    return (
        vector_to_array(values)
        if isinstance(_column_type(df, col_name), VectorUDT)
        else values.cast("array<double>")
    )


def require_width(value: Column, size: Column, width: int) -> Column:
    """Return `value`, raising an error for any row whose `size` is null or differs from `width`."""
    error_message = format_string(
        f"a row has %s features, but the model has {width}", size
    )
    return when(size == width, value).otherwise(raise_error(error_message))


def weighted_sum(
    df: DataFrame, col_name: str, intercept: float, weights: np.ndarray
) -> Column:
    """Return `intercept` plus the dot product of the column and `weights`.

    Null and non-finite values count as 0. For a sparse vector, the cost scales with the number of stored entries.
    """
    values = col(quoted(col_name))
    all_weights = expr(double_array_literal(weights))
    if isinstance(_column_type(df, col_name), VectorUDT):
        vector = unwrap_udt(values)
        values = vector["values"]
        size = coalesce(vector["size"], F.size(vector["values"]))
        active_weights = coalesce(
            transform(vector["indices"], lambda i: all_weights[i]), all_weights
        )
    else:
        values, size, active_weights = (
            values.cast("array<double>"),
            array_size(values),
            all_weights,
        )
    terms = zip_with(
        values,
        active_weights,
        lambda value, weight: when(is_finite(value), value * weight).otherwise(0.0),
    )
    return require_width(
        aggregate(terms, lit(float(intercept)), lambda acc, x: acc + x),
        size,
        len(weights),
    )
