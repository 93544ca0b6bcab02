"""Enrich readings with home, room and weather data."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    floor,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from wattloom.functions.sql_text import quoted
from wattloom.functions.times import nearest_epoch_hour
from wattloom.operators.fill import carry_forward
from wattloom.operators.homes import (
    HOME_TOTALS,
    compute_home_totals,
    with_room_type,
    fill_missing_counts,
)
from wattloom.operators.lookup import (
    SAMPLE_ONE_IN,
    ROW_ID_COLUMNS,
    Lookup,
    KeyCountsProvider,
    sample_by_hash,
)
from wattloom.operators.readings import with_parsed_time
from wattloom.operators.weather import (
    MEASURES,
    METRICS,
    STATION_TIME_KEYS,
    RequiredWeather,
    choose_weather_lookup,
    attach_weather,
    hourly,
    build_weather_lookup,
)
from wattloom.operators.weather_spells import PACKED_SHARE, PackedWeather
from wattloom.schemas import (
    LABEL_COL,
    METER_KEY,
    PREDICTION_COL,
    ROOM_KEY,
    TIME_COL,
    get_attribute_columns,
)
from wattloom.session import SMALL_TABLE_BYTES, submit_in_background
from wattloom.sources.staging import stage, stage_columnar

WEATHER_COLUMNS = tuple(sorted(METRICS))
ENRICHED_COLUMNS = (
    "split",
    "row_id",
    TIME_COL,
    *METER_KEY,
    *get_attribute_columns("homes"),
    *get_attribute_columns("rooms"),
    *HOME_TOTALS,
    *WEATHER_COLUMNS,
    LABEL_COL,
)
# In a shuffle, one meter's partial aggregate is about as large as this many individual readings.
READINGS_PER_SUM = 4

_WEATHER_DAY_SQL = "floor(weather_hour / 24)"


class SideTables:
    """Lookups built from `tables`, each with one row per join key and computed once along with its size.

    `homes` includes totals from whichever of `persons`, `appliances` and `other_appliances` are given,
    even for homes that appear only in those tables. `weather` holds the given `metrics`, taken from
    `hourly_weather` if provided. All three lookups start building immediately and run concurrently. If raw
    `rows` are given, only the weather for their locations and days is pivoted.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        metrics: Sequence[str] = METRICS,
        ages: str | None = "substring",
        hourly_weather: DataFrame | None = None,
        rows: DataFrame | None = None,
    ):
        def build_weather() -> Lookup:
            raw_weather = tables["weather"]
            observations = (
                raw_weather
                if rows is None
                else RequiredWeather.of(rows, self.homes).observations(raw_weather)
            )
            return build_weather_lookup(
                (hourly_weather or hourly(observations, metrics)).select(
                    *STATION_TIME_KEYS, *metrics
                )
            )

        self.spark = next(iter(tables.values())).sparkSession
        self._lookups = {}
        builders = {
            "homes": lambda: Lookup.of(_homes_with_totals(tables, ages), "homeid"),
            "rooms": lambda: Lookup.of(with_room_type(tables["rooms"]), *ROOM_KEY),
            "weather": build_weather,
        }
        for name in (name for name in builders if name in tables):
            self._lookups[name] = submit_in_background(self.spark, builders[name])

    @classmethod
    def of_lookups(
        cls, spark: SparkSession, **builders: Callable[[], Lookup]
    ) -> SideTables:
        """Create an instance from functions that return ready-to-join `homes`, `rooms` and `weather` lookups."""
        instance = cls.__new__(cls)
        instance.spark, instance._lookups = spark, {
            name: submit_in_background(spark, build) for name, build in builders.items()
        }
        return instance

    @classmethod
    def for_weather(
        cls,
        tables: Mapping[str, DataFrame],
        metrics: Sequence[str],
        rows: DataFrame | None = None,
    ) -> SideTables:
        """Build only the lookups that `with_weather` needs."""
        homes = tables["homes"].select("homeid", "location")
        return cls({"homes": homes, "weather": tables["weather"]}, metrics, rows=rows)

    @property
    def homes(self) -> Lookup:
        return self._lookups["homes"].result()

    @property
    def rooms(self) -> Lookup:
        return self._lookups["rooms"].result()

    @property
    def weather(self) -> Lookup:
        return self._lookups["weather"].result()

    @property
    def is_weather_broadcast(self) -> bool:
        """Whether `with_weather` uses only broadcast joins and so avoids shuffling the rows."""
        return (
            self.homes.only("location").is_broadcast
            and choose_weather_lookup(self.weather).is_broadcast
        )

    def with_location(self, rows: DataFrame) -> DataFrame:
        return self.homes.only("location").attach(rows)

    def with_weather(
        self,
        rows: DataFrame,
        sizes: KeyCountsProvider | None = None,
        divide: bool = True,
    ) -> DataFrame:
        """Parse the timestamp, then join the home's `location` and its weather at the nearest hour.

        If the join needs a shuffle, `divide` keeps the rows of the most frequent locations out of it.
        """
        sizes = sizes or self.key_sizes(rows)
        locations = self.homes.only("location")
        rows_with_location = locations.attach(with_parsed_time(rows), sizes=sizes)
        return attach_weather(
            rows_with_location,
            self.weather,
            sizes=sizes,
            divide=divide and locations.is_broadcast,
        )

    def key_sizes(self, rows: DataFrame) -> KeyCountsProvider | None:
        """Return a provider that lazily samples the raw rows once to detect hot keys for all their joins."""

        @cache
        def estimate_key_counts() -> DataFrame:
            keys = (name for name in ROOM_KEY if name in rows.columns)
            grouped = sample_by_hash(with_parsed_time(rows)).groupBy(
                *keys, nearest_epoch_hour(TIME_COL).alias("weather_hour")
            )
            return stage(self.with_location(grouped.agg(F.sum("_n").alias("_n")))).table

        return (
            estimate_key_counts
            if set(ROW_ID_COLUMNS) & set(rows.columns) and not rows.isStreaming
            else None
        )

    def of_dwellings(self, rows: DataFrame) -> SideTables:
        """Prune the home and room lookups to the keys in `rows` if they are too large to broadcast."""
        if rows.isStreaming:
            return self
        pruned_builders = {
            "homes": lambda: self.homes.needed_by(rows),
            "rooms": lambda: self.rooms.needed_by(rows),
        }
        builders = {
            name: pruned_builders.get(name, future.result)
            for name, future in self._lookups.items()
        }
        return self.of_lookups(self.spark, **builders)

    def needed_by(self, rows: DataFrame) -> SideTables:
        """Prune large lookups to the homes, rooms and days of one micro-batch."""
        builders = {
            "homes": lambda: self.homes.needed_by(rows),
            "rooms": lambda: self.rooms.needed_by(rows),
            "weather": lambda: self._weather_on_days_of(rows),
        }
        return self.of_lookups(
            self.spark, **{name: builders[name] for name in self._lookups}
        )

    @cached_property
    def _weather_by_day(self) -> DataFrame:
        return stage_columnar(
            self.weather.table.withColumn("day", expr(_WEATHER_DAY_SQL)), ["day"]
        )

    @cached_property
    def _hours_per_day(self) -> dict[int, int]:
        """Weather row counts per day. Safe to collect, as the size is bounded by the number of days."""
        return dict(
            self.weather.table.groupBy(expr(_WEATHER_DAY_SQL)).count().collect()
        )

    def _weather_on_days_of(self, rows: DataFrame) -> Lookup:
        """Prune the weather lookup to the days in `rows`.

        A small subset is read from a copy staged by day. Late data can span most days, in which case the packed
        weather is reused so that it is only built once.
        """
        if self.weather.is_broadcast:
            return self.weather
        batch_days = (
            with_parsed_time(rows)
            .select(floor(nearest_epoch_hour(TIME_COL) / 24))
            .distinct()
            .collect()
        )
        days = [day for (day,) in batch_days if day in self._hours_per_day]
        weather = self.weather
        fraction = sum(self._hours_per_day[day] / weather.n_rows for day in days)
        if (
            fraction <= PACKED_SHARE
            and fraction * weather.n_bytes <= SMALL_TABLE_BYTES.of(self.spark)
        ):
            return Lookup.of(
                self._weather_by_day.where(col("day").isin(days)).drop("day"),
                *weather.keys,
            )
        pruned = weather.derive(weather.table.where(expr(_WEATHER_DAY_SQL).isin(days)))
        PackedWeather.of(weather).share_with(pruned, days)
        return pruned

    def extra_columns(self, rows: DataFrame) -> list[DataFrame]:
        """Select the undeclared columns of the raw `rows`, the homes and the rooms."""
        return [
            select_undeclared_columns(table)
            for table in (rows, self.homes.table, self.rooms.table)
        ]

    def with_weather_near_room_mates(self, rows: DataFrame) -> DataFrame:
        """Join weather like `with_weather`, co-locating poorly clustered rows for a later aggregation by meter.

        Otherwise a task would see most meters only once, and a wide partial aggregate would widen the shuffled
        rows without reducing their number. One shuffle is enough: either the weather join's, or a rebalance by room
        before the weather columns are added, which can still split a skewed room.
        """
        if self.rooms.is_small or not _is_poorly_clustered(rows):
            return self.with_weather(rows)
        if self.is_weather_broadcast:
            bucket = pmod(
                F.hash(*ROOM_KEY),
                lit(16 * int(self.spark.conf.get("spark.sql.shuffle.partitions"))),
            )
            rows = (
                with_parsed_time(rows)
                .withColumn("_lot", bucket)
                .hint("rebalance", "_lot")
                .drop("_lot")
            )
        return self.with_weather(rows, divide=False)

    def with_dwelling(self, rows: DataFrame) -> DataFrame:
        """Join all home and room attributes to each row."""
        return self.rooms.attach(fill_missing_counts(self.homes.attach(rows)))

    def per_dwelling(
        self, rows: DataFrame, enrich_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Add the many columns that `enrich_fn` joins by home and room, keeping them out of any shuffle of `rows`."""
        is_broadcast = self.homes.is_broadcast and self.rooms.is_broadcast
        return (
            enrich_fn(rows)
            if is_broadcast
            else enrich_per_dwelling(rows, enrich_fn, rows)
        )


def _is_poorly_clustered(rows: DataFrame) -> bool:
    """Estimate whether per-meter partial aggregates would exceed the input size, from how sampled meters are partitioned."""
    is_sampled = pmod(xxhash64(*METER_KEY), lit(SAMPLE_ONE_IN)) == 0
    partition_meter_pairs = rows.select(
        when(is_sampled, xxhash64(spark_partition_id(), *METER_KEY)).alias("visit")
    )
    n_pairs, n_rows = partition_meter_pairs.agg(
        count_distinct("visit"), count("*")
    ).first()
    return n_pairs * SAMPLE_ONE_IN * READINGS_PER_SUM > n_rows


def enrich_per_dwelling(
    rows: DataFrame, enrich_fn: Callable[[DataFrame], DataFrame], source: DataFrame
) -> DataFrame:
    """Enrich each distinct (home, room) pair once and join the result back to `rows`.

    The pairs are read from `source`, the same rows before any expensive join, and their counts identify hot keys.
    """
    return attach_dwellings(rows, build_dwelling_lookup(source, enrich_fn))


def with_dwelling_key(rows: DataFrame) -> DataFrame:
    # A struct join key is null-safe, so rows with a null room still get their home attributes.
    return rows.withColumn("_dwelling", struct(*ROOM_KEY))


def build_dwelling_lookup(
    rows: DataFrame, enrich_fn: Callable[[DataFrame], DataFrame]
) -> Lookup:
    """Build a lookup of distinct (home, room) pairs with their row count `_n` and the columns `enrich_fn` adds."""
    dwellings = enrich_fn(
        with_dwelling_key(rows.groupBy(*ROOM_KEY).agg(count("*").alias("_n")))
    )
    return Lookup.of(dwellings.drop(*ROOM_KEY), "_dwelling")


def attach_dwellings(rows: DataFrame, dwellings: Lookup) -> DataFrame:
    return dwellings.attach(
        with_dwelling_key(rows), sizes=lambda: dwellings.table
    ).drop("_dwelling", "_n")


def select_undeclared_columns(table: DataFrame) -> DataFrame:
    return table.drop(*ENRICHED_COLUMNS, "id", PREDICTION_COL)


def _homes_with_totals(tables: Mapping[str, DataFrame], ages: str | None) -> DataFrame:
    sources = {
        name: tables[name]
        for name in ("persons", "appliances", "other_appliances")
        if name in tables
    }
    return (
        tables["homes"].join(
            compute_home_totals(**sources, ages=ages), "homeid", "full"
        )
        if sources
        else tables["homes"]
    )


def with_forward_filled_weather(rows: DataFrame, side_tables: SideTables) -> DataFrame:
    """Join weather and forward-fill missing values in arrival order within each `split`.

    A filled value may come from another location and time. `enrichment_coverage` counts how often this happens,
    and `fill_weather_by_location` is the variant that fills within each location.
    """
    return carry_forward(
        side_tables.with_weather(rows).drop("location"), MEASURES, "row_id", ["split"]
    )


def enriched(filled_df: DataFrame, side_tables: SideTables) -> DataFrame:
    """Add home and room attributes to the output of `with_forward_filled_weather`. These wide tables are joined last.

    Any undeclared columns of the rows, homes or rooms follow the declared ones.
    """
    side_tables = side_tables.of_dwellings(filled_df)
    joined = side_tables.per_dwelling(filled_df, side_tables.with_dwelling)
    return joined.selectExpr(
        *ENRICHED_COLUMNS, *map(quoted, joined.drop(*ENRICHED_COLUMNS).columns)
    )
