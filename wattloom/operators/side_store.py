"""Persistent storage of precomputed side tables for reuse across Spark sessions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit

from wattloom.operators.bucketed import BucketedLookup
from wattloom.operators.enrich import SideTables
from wattloom.operators.lookup import Lookup
from wattloom.operators.weather import METRICS, RequiredWeather
from wattloom.schemas import DATASETS
from wattloom.session import SIDE_STORE_CONF, run_concurrently
from wattloom.sources.files import Files
from wattloom.sources.inputs import InputError, read_inputs

SIDE_DATASETS = tuple(
    name for name in DATASETS if name not in ("readings", "scoring_rows")
)
# Number of days in each partition of the weather table.
PERIOD_DAYS = 28


class SideStore:
    """Homes with their totals and rooms, bucketed by their keys, and the hourly weather, partitioned by period.

    A store is never changed; newer inputs are published as another one. `listed_homes` tells the homes of the homes
    table from those that only have residents or appliances.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, str(path)
        self._facts = Files(spark).read_json(f"{path}/store.json")
        homes, self._rooms = (
            BucketedLookup.open(spark, f"{path}/{name}") for name in ("homes", "rooms")
        )
        self._homes = homes.derive(homes.table.drop("is_listed"))
        self.listed_homes = homes.only("is_listed")

    @staticmethod
    def write(
        tables: Mapping[str, DataFrame], path: str, n_buckets: int | None = None
    ) -> None:
        """Prepare and write raw side tables. By default, large tables get one bucket per shuffle partition."""
        side_tables = SideTables(
            {**tables, "homes": tables["homes"].withColumn("is_listed", lit(True))}
        )
        spark = side_tables.spark
        weather = side_tables.weather
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        n_cores = spark.sparkContext.defaultParallelism
        n_buckets = n_buckets or (
            min(n_partitions, n_cores) if side_tables.rooms.is_small else n_partitions
        )
        hourly_df = weather.table.withColumn(
            "period", floor(_day() / PERIOD_DAYS)
        ).hint("rebalance", "period")
        writer = hourly_df.sortWithinPartitions(
            "period", *weather.keys
        ).write.partitionBy("period")
        run_concurrently(
            spark,
            partial(
                BucketedLookup.write, side_tables.homes, f"{path}/homes", n_buckets
            ),
            partial(
                BucketedLookup.write, side_tables.rooms, f"{path}/rooms", n_buckets
            ),
            partial(writer.parquet, f"{path}/weather"),
        )
        weather_size = {
            "n_rows": weather.n_rows,
            "variable_bytes": weather.variable_bytes,
        }
        metadata = {
            "inputs": list(tables),
            "weather_columns": hourly_df.schema.toDDL(),
            "weather_size": weather_size,
        }
        Files(spark).write_json(f"{path}/store.json", metadata)

    @classmethod
    def of_session(
        cls, spark: SparkSession, required_inputs: Sequence[str]
    ) -> SideStore | None:
        """Open the store configured in `spark.wattloom.sideStore`, if any. It must contain all `required_inputs`."""
        store = (
            cls(spark, path)
            if (path := spark.conf.get(SIDE_STORE_CONF, None))
            else None
        )
        if store and (
            missing_inputs := set(required_inputs) - set(store._facts["inputs"])
        ):
            raise InputError(
                f"the store {path} was published without {', '.join(sorted(missing_inputs))}"
            )
        return store

    def side_tables(
        self, metrics: Sequence[str] = METRICS, df: DataFrame | None = None
    ) -> SideTables:
        """Return the stored tables as lookups. If `df` is given, only read the weather for its locations and days.

        Large home and room tables are then also filtered to the keys in `df`.
        """

        def load_weather() -> Lookup:
            hourly_df = self.spark.read.schema(self._facts["weather_columns"]).parquet(
                f"{self.path}/weather"
            )
            full_lookup = Lookup(
                hourly_df,
                keys=("location", "weather_hour"),
                **self._facts["weather_size"],
            )
            if df is None:
                return full_lookup.only(*metrics)
            required = RequiredWeather.of(df, self._homes)
            hourly_df = hourly_df.where(
                col("period").isin(
                    sorted({day // PERIOD_DAYS for day in required.days})
                )
            )
            filtered_df = required.of_places(hourly_df, col("location"), _day())
            return Lookup.of(
                filtered_df.select(*full_lookup.keys, *metrics), *full_lookup.keys
            )

        tables = SideTables.of_lookups(
            self.spark,
            homes=lambda: self._homes,
            rooms=lambda: self._rooms,
            weather=load_weather,
        )
        return tables if df is None else tables.of_dwellings(df)


def _day() -> Column:
    return floor(col("weather_hour") / 24)


def open_all_inputs(
    spark: SparkSession, input_dir: str, *fact_names: str
) -> tuple[dict[str, DataFrame], SideTables]:
    """Read the named fact tables from `input_dir`, and all side tables from the session's store or else `input_dir`."""
    if store := SideStore.of_session(spark, SIDE_DATASETS):
        return (
            read_inputs(spark, input_dir, *fact_names, extra=True),
            store.side_tables(),
        )
    tables = read_inputs(spark, input_dir, *fact_names, *SIDE_DATASETS, extra=True)
    return {name: tables[name] for name in fact_names}, SideTables(tables)
