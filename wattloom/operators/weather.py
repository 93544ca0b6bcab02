"""Pivot weather observations from one row per metric to one row per location and timestamp."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    floor,
    isnotnull,
    substring,
    unix_date,
)

from wattloom.functions.numbers import from_tenths, parse_decimal
from wattloom.functions.times import (
    SECONDS_PER_HOUR,
    is_on_the_hour,
    nearest_epoch_hour,
    time_bucket_index,
)
from wattloom.operators.lookup import Lookup, KeyCountsProvider
from wattloom.operators.readings import with_parsed_time, filter_valid_time
from wattloom.operators.weather_spells import PackedWeather
from wattloom.schemas import TIME_COL
from wattloom.sources.staging import stage_with_metrics

# `MEASURES` are reported in tenths of their unit; `METRICS` lists all retained metrics.
MEASURES = ("temperature", "humidity", "windspeed")
METRICS = (*MEASURES, "conditions")
STATION_TIME_KEYS = ("locationid", "date_hour")
# Maximum number of date ranges pushed down to a scan. They may include extra days but cover every required one.
SCAN_RANGES = 32


def filter_metrics(weather: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    return weather.where(col("weather_type").isin(*metrics))


def observations(weather: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Return rows for the given metrics that have a location, a value and a valid, parsed timestamp."""
    complete_df = filter_metrics(weather, metrics).where(
        "locationid IS NOT NULL AND value IS NOT NULL"
    )
    return filter_valid_time(complete_df, "date_hour")


def get_first_observations(
    weather: DataFrame,
    metrics: Sequence[str] = METRICS,
    arrival: str = "row_id",
    count: bool = False,
) -> DataFrame:
    """Return one row per location and timestamp with each metric's first value by `arrival`, converted from tenths.

    An unparseable first value becomes null and still takes precedence. Each `<metric>_arrival` column is kept
    so that two results can be merged with `first_value_aggregates`. `count` adds `n_observations`.
    """
    parsed_df = observations(weather, metrics).withColumn(
        "_number", from_tenths(parse_decimal(col("value")))
    )
    value_exprs = (
        f"{'_number' if metric in MEASURES else 'value'} AS {metric}"
        for metric in metrics
    )
    arrival_exprs = (
        f"IF(weather_type = '{metric}', {arrival}, NULL) AS {metric}_arrival"
        for metric in metrics
    )
    aggregates = first_value_aggregates(metrics) | (
        {"n_observations": "count(*)"} if count else {}
    )
    # String values force a sort-based aggregation, which is fastest when the first key has high cardinality.
    grouped = parsed_df.selectExpr(
        *STATION_TIME_KEYS, *value_exprs, *arrival_exprs
    ).groupBy("date_hour", "locationid")
    return grouped.agg(
        *(expr(sql).alias(name) for name, sql in aggregates.items())
    ).select(*STATION_TIME_KEYS, *aggregates)


def first_value_aggregates(metrics: Sequence[str] = METRICS) -> dict[str, str]:
    """Return idempotent, order-independent SQL aggregates that merge rows from `get_first_observations`."""
    value_aggregates = {
        metric: f"min_by({metric}, {metric}_arrival)" for metric in metrics
    }
    return value_aggregates | {
        f"{metric}_arrival": f"min({metric}_arrival)" for metric in metrics
    }


def hourly(weather: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Build the hourly weather table: location, timestamp and one column per metric."""
    return get_first_observations(weather, metrics).select(*STATION_TIME_KEYS, *metrics)


def hourly_temperatures(weather: DataFrame) -> DataFrame:
    """Return the non-null temperatures observed exactly on the hour."""
    return hourly(weather, ["temperature"]).where(
        is_on_the_hour("date_hour") & isnotnull("temperature")
    )


def with_hourly_join_keys(weather: DataFrame) -> DataFrame:
    """Keep on-the-hour rows and replace their station and time columns with the join keys used by readings."""
    join_keys = {
        "location": col("locationid"),
        "weather_hour": time_bucket_index("date_hour", SECONDS_PER_HOUR),
    }
    return (
        weather.where(is_on_the_hour("date_hour"))
        .withColumns(join_keys)
        .drop(*STATION_TIME_KEYS)
    )


def build_weather_lookup(weather: DataFrame) -> Lookup:
    """Build a lookup for `attach_weather` from a table with `locationid` and `date_hour`."""
    return Lookup.of(with_hourly_join_keys(weather), "location", "weather_hour")


def attach_weather(
    df: DataFrame,
    weather: Lookup,
    how: str = "left",
    sizes: KeyCountsProvider | None = None,
    divide: bool = False,
) -> DataFrame:
    """Join weather on each row's `location` and nearest hour, with no fallback to other hours.

    Set `divide` if `df` is cheap to read twice; see `PackedWeather.attach`.
    """
    keyed_df = df.withColumn("weather_hour", nearest_epoch_hour(TIME_COL))
    if weather.is_broadcast:
        return weather.attach(keyed_df, how).drop("weather_hour")
    return (
        PackedWeather.of(weather)
        .attach(keyed_df, how, sizes, divide)
        .drop("weather_hour")
    )


def choose_weather_lookup(weather: Lookup) -> Lookup:
    """Return the lookup that `attach_weather` joins: hourly if it can be broadcast, otherwise packed."""
    return weather if weather.is_broadcast else PackedWeather.of(weather).lookup


@dataclass(frozen=True)
class RequiredWeather:
    """The weather a DataFrame needs: its (location, day) pairs in `places` and its low-cardinality list of `days`."""

    places: Lookup
    days: list[int]

    @classmethod
    def of(cls, df: DataFrame, homes: Lookup) -> RequiredWeather:
        day = floor(nearest_epoch_hour(TIME_COL) / 24).alias("_day")
        home_days = homes.only("location").attach(
            with_parsed_time(df).select("homeid", day).distinct()
        )
        location_days = (
            home_days.selectExpr("location AS _place", "_day").distinct().dropna()
        )
        location_days, stats = stage_with_metrics(
            location_days, days=collect_set("_day")
        )
        return cls(Lookup.of(location_days, "_place", "_day"), sorted(stats["days"]))

    def observations(self, weather: DataFrame) -> DataFrame:
        """Filter raw weather before pivoting. Valid timestamps sort lexicographically, allowing predicate pushdown."""
        dates = np.array(self.days, "datetime64[D]").clip(
            max=np.datetime64("9999-12-31")
        )
        date_spans = np.split(
            dates, np.sort(np.argsort(-np.diff(self.days))[: SCAN_RANGES - 1]) + 1
        )
        predicate = " OR ".join(
            f"date_hour BETWEEN '{span[0]}' AND '{span[-1]}~'"
            for span in date_spans
            if len(span)
        )
        day = unix_date(substring("date_hour", 1, 10).try_cast("date"))
        return self.of_places(
            weather.where(predicate or "false"), col("locationid"), day
        )

    def of_places(self, weather: DataFrame, location: Column, day: Column) -> DataFrame:
        """Filter to the required (location, day) pairs, unless too many to broadcast, as most rows are then needed."""
        if not self.places.is_broadcast:
            return weather
        keyed_df = weather.withColumns({"_place": location, "_day": day})
        return self.places.attach(keyed_df, "left_semi").drop("_place", "_day")
