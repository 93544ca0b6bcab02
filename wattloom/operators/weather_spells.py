"""Hourly weather packed into one row per location and 64-hour block, which uses about a tenth of the memory."""

from __future__ import annotations

import threading
from collections.abc import Sequence
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull

from wattloom.functions.sql_text import text_literal
from wattloom.operators.lookup import Lookup, KeyCountsProvider
from wattloom.session import SMALL_TABLE_BYTES
from wattloom.sources.staging import estimate_row_bytes

# Maximum number of locations listed in a query plan for a broadcast join. All others use a shuffle join.
MAX_HOT_LOCATIONS = 2048
# Approximate cost of scanning the packed table, as a fraction of scanning the hourly table.
PACKED_SHARE = 0.1

_BLOCK_ID_SQL = "shiftright(weather_hour, 6)"
_HOUR_BIT_SQL = "shiftleft(1L, int(weather_hour & 63))"

_packed_weather_cache: WeakKeyDictionary[DataFrame, PackedWeather] = WeakKeyDictionary()
_busiest: WeakKeyDictionary[DataFrame, tuple[list[str], Lookup | None]] = (
    WeakKeyDictionary()
)
_packing_lock = threading.Lock()


@dataclass(frozen=True)
class PackedWeather:
    """A packed `lookup` in which `_hours` is a bitmask of the hours present and each metric column holds their values.

    `kinds` maps the hourly columns to their data types.
    """

    lookup: Lookup
    kinds: dict[str, str]

    @classmethod
    def of(cls, hours: Lookup) -> PackedWeather:
        """Pack a lookup with one row per `location` and `weather_hour`. The result is cached for reuse across joins."""
        with _packing_lock:
            if hours.table not in _packed_weather_cache:
                dtypes = dict(hours.table.drop(*hours.keys).dtypes)
                blocks_df = hours.table.groupBy(
                    "location", expr(_BLOCK_ID_SQL).alias("_spell")
                ).agg(
                    expr(f"bit_or({_HOUR_BIT_SQL}) AS _hours"),
                    expr(
                        f"sort_array(collect_list(struct({', '.join(['weather_hour', *dtypes])}))) AS _rows"
                    ),
                )
                encoded_cols = (
                    f"{_encoded(f'_rows.{name}', dtype)} AS {name}"
                    for name, dtype in dtypes.items()
                )
                lookup = Lookup.of(
                    blocks_df.selectExpr("location", "_spell", "_hours", *encoded_cols),
                    "location",
                    "_spell",
                )
                _packed_weather_cache[hours.table] = cls(lookup, dtypes)
            return _packed_weather_cache[hours.table]

    def share_with(self, subset: Lookup, days: Sequence[int]) -> None:
        """Reuse the packed blocks covering `days` for a `subset` of the hourly lookup that only serves those days."""
        block_ids = {(24 * day + hour) >> 6 for day in days for hour in (0, 23)}
        blocks = Lookup.of(
            self.lookup.table.where(col("_spell").isin(sorted(block_ids))),
            *self.lookup.keys,
        )
        with _packing_lock:
            _packed_weather_cache[subset.table] = PackedWeather(blocks, self.kinds)

    def attach(
        self,
        rows: DataFrame,
        how: str = "left",
        sizes: KeyCountsProvider | None = None,
        divide: bool = False,
    ) -> DataFrame:
        """Join and unpack the weather. Equivalent to a left or inner join with the hourly lookup.

        In a shuffle join, a meter's readings within a block stay co-located and can be aggregated locally.
        With `divide` and `sizes`, `rows` is read twice so that hot locations can use a broadcast join instead.
        """
        block_id = expr(_BLOCK_ID_SQL)
        block_sizes = sizes and (lambda: sizes().withColumn("_spell", block_id))
        join = (
            self._divided_join
            if divide and sizes and not self.lookup.is_broadcast
            else self.lookup.attach
        )
        joined_df = join(rows.withColumn("_spell", block_id), how, sizes=block_sizes)
        has_hour = f"(_hours & {_HOUR_BIT_SQL}) <> 0"
        value_index = "bit_count(_hours & ~shiftleft(-1L, int(weather_hour & 63)))"
        indexed_df = joined_df.withColumn(
            "_at", expr(f"IF({has_hour}, {value_index}, NULL)")
        )
        values = {
            name: expr(_unpack_column_sql(name, dtype))
            for name, dtype in self.kinds.items()
        }
        return (
            (indexed_df if how == "left" else indexed_df.where(has_hour))
            .withColumns(values)
            .drop("_spell", "_hours", "_at")
        )

    def _divided_join(
        self, rows: DataFrame, how: str, sizes: KeyCountsProvider
    ) -> DataFrame:
        hot_locations, hot_lookup = self._busiest(sizes)
        if hot_lookup is None or not hot_lookup.is_broadcast:
            return self.lookup.attach(rows, how, sizes=sizes)
        use_broadcast = _location_in(hot_locations) | isnull("location")
        cold_lookup = self.lookup.derive(self.lookup.table.where(~use_broadcast))
        shuffled_df = cold_lookup.attach(
            rows.where(~use_broadcast), how, sizes=lambda: sizes().where(~use_broadcast)
        )
        return hot_lookup.attach(rows.where(use_broadcast), how).unionByName(
            shuffled_df
        )

    def _busiest(self, sizes: KeyCountsProvider) -> tuple[list[str], Lookup | None]:
        """Return the locations with the most rows per byte of weather, up to the broadcast limit, and their blocks.

        The selection is cached on the first join, so a plan with several joins reuses a single broadcast table.
        """
        packed_df = self.lookup.table
        with _packing_lock:
            if packed_df not in _busiest:
                bytes_df = packed_df.groupBy("location").agg(
                    F.sum(estimate_row_bytes(packed_df)).alias("n_bytes")
                )
                counts_df = sizes().groupBy("location").agg(F.sum("_n").alias("n_rows"))
                ranked_df = bytes_df.join(counts_df, "location").orderBy(
                    expr("n_bytes / n_rows"), "location"
                )
                hot_locations, remaining_bytes = [], SMALL_TABLE_BYTES.of(
                    packed_df.sparkSession
                )
                for location, n_bytes, _ in ranked_df.take(MAX_HOT_LOCATIONS):
                    if n_bytes <= remaining_bytes:
                        hot_locations.append(location)
                        remaining_bytes -= n_bytes
                hot_lookup = (
                    Lookup.of(
                        packed_df.where(_location_in(hot_locations)), *self.lookup.keys
                    )
                    if hot_locations
                    else None
                )
                _busiest[packed_df] = hot_locations, hot_lookup
            return _busiest[packed_df]


def _location_in(locations: list[str]) -> Column:
    return expr(f"location IN ({', '.join(map(text_literal, locations))})")


def _encoded(values: str, kind: str) -> str:
    """Build SQL to pack an array losslessly: dictionary-encode strings and store doubles as SMALLINT tenths if exact."""
    if kind == "string":
        codes = f"transform({values}, value -> tinyint(array_position(words, value)))"
        return f"transform(array(array_distinct({values})), words -> struct(words AS words, {codes} AS codes))[0]"
    if kind == "double":
        tenths = "try_cast(rint(value * 10) AS SMALLINT)"
        is_lossless = f"forall({values}, value -> value <=> {tenths} * 0.1D)"
        fixed_point = (
            f"struct(transform({values}, value -> {tenths}) AS tenths, NULL AS plain)"
        )
        return f"IF({is_lossless}, {fixed_point}, struct(NULL AS tenths, {values} AS plain))"
    return values


def _unpack_column_sql(name: str, kind: str) -> str:
    if kind == "string":
        return f"get({name}.words, get({name}.codes, _at) - 1)"
    if kind == "double":
        return f"coalesce(get({name}.tenths, _at) * 0.1D, get({name}.plain, _at))"
    return f"get({name}, _at)"
