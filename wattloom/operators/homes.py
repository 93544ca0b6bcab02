"""Per-home attributes and aggregates for residents, appliances and rooms."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wattloom.functions.household import band_age, open_ended_count
from wattloom.operators.lookup import Lookup

HOME_COUNTS = ("num_residents", "num_electric_appliances", "num_other_appliances")
HOME_TOTALS = (
    "num_residents",
    "avg_resident_age",
    "num_electric_appliances",
    "num_other_appliances",
)


def electric(appliances: DataFrame) -> DataFrame:
    return appliances.where("powertype = 'electric'")


def with_room_type(rooms: DataFrame) -> DataFrame:
    """Rename the rooms' `type`, which would clash with the circuit `type` of readings."""
    return rooms.withColumnRenamed("type", "room_type")


def build_home_lookup(homes: DataFrame, *columns: str) -> Lookup:
    """Build a lookup of the given home columns, keyed by `homeid`."""
    return Lookup.of(homes.select("homeid", *columns), "homeid")


def find_invalid_counts(other_appliances: DataFrame) -> DataFrame:
    """Return small appliances whose `number` is non-null but not a valid count, and so is excluded from totals."""
    number = col("number")
    return other_appliances.where(
        number.isNotNull() & open_ended_count(number).isNull()
    )


def compute_home_totals(
    persons: DataFrame | None = None,
    appliances: DataFrame | None = None,
    other_appliances: DataFrame | None = None,
    ages: str | None = "substring",
) -> DataFrame:
    """Return one row per home in any of the given tables, with the `HOME_TOTALS` those tables provide.

    The tables are unioned and aggregated together, which takes one shuffle and no join. `ages` sets how age
    bands are matched, 'substring' or 'exact' (see `band_age`); None omits the mean age.
    """
    if ages not in ("substring", "exact", None):
        raise ValueError(f"ages are matched by 'substring' or 'exact', not by {ages!r}")
    source_dfs = []
    if persons is not None:
        age_columns = (
            [band_age(col("ageband"), exact=ages == "exact").alias("avg_resident_age")]
            if ages
            else []
        )
        source_dfs.append(
            persons.select(
                "homeid",
                expr("IF(personid IS NULL, 0, 1) AS num_residents"),
                *age_columns,
            )
        )
    if appliances is not None:
        count_expr = (
            "IF(powertype = 'electric', number, NULL) AS num_electric_appliances"
        )
        source_dfs.append(appliances.selectExpr("homeid", count_expr))
    if other_appliances is not None:
        count_expr = open_ended_count(col("number")).alias("num_other_appliances")
        source_dfs.append(other_appliances.select("homeid", count_expr))
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        source_dfs,
    )
    aggregations = (
        expr(
            f"coalesce(sum({name}), 0) AS {name}"
            if name in HOME_COUNTS
            else f"avg({name}) AS {name}"
        )
        for name in HOME_TOTALS
        if name in combined_df.columns
    )
    return combined_df.where("homeid IS NOT NULL").groupBy("homeid").agg(*aggregations)


def fill_missing_counts(rows: DataFrame) -> DataFrame:
    """Fill null counts with 0 for homes left unmatched by a join."""
    return rows.withColumns(
        {
            name: expr(f"coalesce({name}, 0)")
            for name in HOME_COUNTS
            if name in rows.columns
        }
    )
