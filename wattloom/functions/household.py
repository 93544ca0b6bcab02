"""Parsers that convert household survey responses from text to numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    lit,
    raise_error,
    size,
    split,
    translate,
    trim,
    when,
)

from wattloom.functions.numbers import parse_integer

# Age bands that map to a fixed age, in match order.
AGE_BAND_MIDPOINTS = {
    "0-4": 2.0,
    "5-9": 7.0,
    "10-15": 12.5,
    "16-19": 17.5,
    "20-24": 22.0,
    "65+": 70.0,
}


def band_age(band: Column, exact: bool = False) -> Column:
    """Convert an age band to its `AGE_BAND_MIDPOINTS` value, else the midpoint of 'low-high', else null.

    The default, used for features, is a substring match, so '40-44' matches '0-4' and returns 2.
    With `exact`, the whole trimmed string must match, and '40-44' returns 42.
    """
    matches = trim(band).eqNullSafe if exact else band.contains
    bounds = split(band, "-")
    low, high = (parse_integer(get(bounds, i)).cast("double") for i in (0, 1))
    midpoint = when(size(bounds) == 2, (low + high) / 2)
    return coalesce(
        *(when(matches(text), age) for text, age in AGE_BAND_MIDPOINTS.items()),
        midpoint,
    )


def open_ended_count(text: Column, strict: bool = False) -> Column:
    """Parse a top-coded count, so that '5+' becomes 5. Invalid text returns null, or raises an error if `strict`."""
    count = parse_integer(translate(text, "+", ""))
    if not strict:
        return count
    return coalesce(
        count, when(text.isNotNull(), raise_error(concat(lit("not a count: "), text)))
    )
