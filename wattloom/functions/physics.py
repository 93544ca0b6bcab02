"""Expressions for the two physical drivers of consumption: building heat loss and occupant activity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, lit, when

# Assumed indoor temperature, and the outdoor fallback for missing observations, in degrees Celsius.
INDOOR_TEMPERATURE = 20.0
DEFAULT_TEMPERATURE = 10.0
# First and last hour of the day (inclusive) in which residents are assumed to be awake.
ACTIVE_HOURS = (7, 22)


def temperature_or_default(temperature: Column | str) -> Column:
    return coalesce(temperature, lit(DEFAULT_TEMPERATURE))


def heating_degrees(
    temperature: Column, base: Column | float = INDOOR_TEMPERATURE
) -> Column:
    """Return the degrees below the heating `base` temperature, or 0 when above it."""
    return greatest(base - temperature, lit(0.0))


def room_heat_loss(floorarea: Column, temperature: Column) -> Column:
    """Return floor area times the indoor-outdoor temperature difference; negative when it is warmer outside."""
    return floorarea * (INDOOR_TEMPERATURE - temperature)


def is_active(hour: Column) -> Column:
    """Return 1 during `ACTIVE_HOURS`, and 0 for any other or null hour."""
    return when(hour.between(*ACTIVE_HOURS), 1).otherwise(0)


def active_residents(residents: Column, hour: Column) -> Column:
    return residents * is_active(hour)
