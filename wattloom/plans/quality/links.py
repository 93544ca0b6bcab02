"""Referential integrity and consistency checks across the input tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from wattloom.functions.household import band_age
from wattloom.operators.enrich import SideTables
from wattloom.operators.fill import carry_forward
from wattloom.operators.homes import compute_home_totals, fill_missing_counts
from wattloom.operators.readings import union_train_and_scoring
from wattloom.schemas import ROOM_KEY, TIME_COL
from wattloom.sources.inputs import read_input, read_inputs
from wattloom.sources.staging import create_df_from_rows

# Maps each parent table to its join key and the child tables that reference it.
FOREIGN_KEYS = {
    "homes": (
        ("homeid",),
        (
            "readings",
            "scoring_rows",
            "rooms",
            "persons",
            "appliances",
            "other_appliances",
        ),
    ),
    "rooms": (ROOM_KEY, ("readings", "scoring_rows", "appliances")),
    "weather": (("location",), ("homes",)),
}


def orphan_key_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count null and orphan keys for each of the ten foreign key relationships between the inputs."""
    tables = read_inputs(
        spark, input_dir, "homes", "weather", *FOREIGN_KEYS["homes"][1]
    )
    tables["weather"] = tables["weather"].withColumnRenamed("locationid", "location")
    placeholders = [
        (child, parent, 0, False, False)
        for parent, (_, children) in FOREIGN_KEYS.items()
        for child in children
    ]
    schema = "child_table string, parent_table string, n bigint, is_null boolean, is_orphan boolean"
    results = (
        _check_foreign_keys(tables, parent, key, children)
        for parent, (key, children) in FOREIGN_KEYS.items()
    )
    return (
        reduce(
            DataFrame.unionByName,
            results,
            create_df_from_rows(spark, placeholders, schema),
        )
        .groupBy("child_table", "parent_table")
        .agg(
            F.sum("n").alias("n_rows"),
            F.expr("sum(IF(is_null, n, 0)) AS n_null"),
            F.expr("sum(IF(is_orphan, n, 0)) AS n_orphan"),
            count_if("is_orphan").alias("n_orphan_keys"),
        )
    )


def _check_foreign_keys(
    tables: dict[str, DataFrame],
    parent: str,
    key: Sequence[str],
    children: Sequence[str],
) -> DataFrame:
    """Flag null and orphan keys, pre-aggregating to one row per child table and key to avoid joining duplicates."""
    child_keys = reduce(
        DataFrame.union,
        (
            tables[child].selectExpr(f"'{child}' AS child_table", *key)
            for child in children
        ),
    )
    parent_keys = tables[parent].select(*key).distinct().withColumn("found", lit(True))
    is_null = " OR ".join(f"{name} IS NULL" for name in key)
    flags = (f"{is_null} AS is_null", f"found IS NULL AND NOT ({is_null}) AS is_orphan")
    return (
        child_keys.groupBy("child_table", *key)
        .agg(count("*").alias("n"))
        .join(parent_keys, list(key), "left")
        .selectExpr("child_table", f"'{parent}' AS parent_table", "n", *flags)
    )


def enrichment_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count rows missing a timestamp, home, room, residents or temperature, by split and location.

    `n_borrowed` counts rows whose temperature is forward-filled from another location during enrichment.
    """
    tables = read_inputs(
        spark,
        input_dir,
        "readings",
        "scoring_rows",
        "weather",
        "homes",
        "rooms",
        "persons",
    )
    tables["homes"] = tables["homes"].selectExpr(
        "homeid", "location", "true AS has_home"
    )
    tables["rooms"] = tables["rooms"].selectExpr(*ROOM_KEY, "true AS has_room")
    side_tables = SideTables(tables, ["temperature"], ages=None)
    df = side_tables.with_weather(
        union_train_and_scoring(tables["readings"], tables["scoring_rows"])
    )
    df = df.withColumn("source", F.expr("IF(temperature IS NULL, NULL, location)"))
    count_exprs = {
        "n_rows": "count(*)",
        "n_no_time": f"count_if({TIME_COL} IS NULL)",
        "n_no_temperature": "count_if(temperature IS NULL)",
        "n_borrowed": "count_if(source IS NOT NULL AND NOT source <=> location)",
    }
    room_counts = (
        carry_forward(df, ["source"], "row_id", ["split"])
        .groupBy("split", *ROOM_KEY)
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()))
    )
    total_exprs = {
        "n_rows": "n_rows",
        "n_no_time": "n_no_time",
        "n_no_home": "IF(has_home, 0, n_rows)",
        "n_no_room": "IF(has_room, 0, n_rows)",
        "n_no_residents": "IF(num_residents = 0, n_rows, 0)",
        "n_no_temperature": "n_no_temperature",
        "n_borrowed": "n_borrowed",
    }
    grouped = side_tables.with_dwelling(room_counts).groupBy("split", "location")
    return grouped.agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in total_exprs.items())
    )


def resident_count_mismatches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return homes whose declared resident count differs from `persons`, with the number of affected readings."""
    tables = read_inputs(spark, input_dir, "homes", "persons", "readings")
    homes = fill_missing_counts(
        tables["homes"].join(
            compute_home_totals(tables["persons"], ages=None), "homeid", "left"
        )
    )
    difference = "num_residents - residents AS difference"
    n_readings = "coalesce(count, 0) AS n_readings"
    return (
        homes.where("NOT residents <=> num_residents")
        .join(tables["readings"].groupBy("homeid").count(), "homeid", "left")
        .selectExpr("homeid", "residents", "num_residents", difference, n_readings)
    )


def resident_ages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse each resident's age band both by substring (as used in features) and exactly, and flag mismatches."""
    age_band = col("ageband")
    age_cols = (
        band_age(age_band).alias("age_substring"),
        band_age(age_band, exact=True).alias("age_exact"),
    )
    persons = read_input(spark, input_dir, "persons").select(
        "personid", "homeid", "ageband", *age_cols
    )
    return persons.withColumn("differs", F.expr("NOT age_substring <=> age_exact"))
