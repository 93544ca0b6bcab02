"""Strict numeric parsing, and guards against NaN and infinity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

# Spark's casts also accept '12d', '7f' and 'NaN', so strings are validated against these patterns first.
INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"
DECIMAL_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinity, and null for null."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional sign and surrounding spaces as a bigint; return null for anything else."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite number with an optional decimal point and exponent as a double; return null for anything else."""
    return when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def from_tenths(value: Column) -> Column:
    """Convert tenths of a unit, as reported by weather stations, to whole units."""
    return value * 0.1


def at_least_zero(value: Column) -> Column:
    """Clip negative values to 0. Unlike `greatest`, this preserves nulls."""
    return when(value < 0, 0.0).otherwise(value)
