"""Profile the levels of categorical columns and their resulting encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, hll_sketch_estimate

from wattloom.features.encoded import CYCLIC_RECIPE, DWELLING_CATEGORICAL_COLUMNS
from wattloom.features.vocabulary import count_levels, count_rows_per_split
from wattloom.functions.sketches import distinct_sketch
from wattloom.functions.times import calendar_parts
from wattloom.operators.enrich import SideTables
from wattloom.operators.readings import union_train_and_scoring, with_parsed_time
from wattloom.schemas import METER_KEY, TIME_COL
from wattloom.sources.inputs import read_inputs
from wattloom.sources.staging import create_df_from_rows, stage_with_metrics


def category_vocabulary(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the cyclic recipe's one-hot features with their index, name and row count per split."""
    tables = read_inputs(
        spark, input_dir, "readings", "scoring_rows", "weather", "homes", "rooms"
    )
    df = union_train_and_scoring(tables["readings"], tables["scoring_rows"])
    vocabulary = CYCLIC_RECIPE.learn_layout(
        df, SideTables(tables, ["conditions"])
    ).vocabulary.named()
    return vocabulary.select(
        "position", "column_name", "level", "feature", "n_train", "n_score"
    )


def scoring_level_shift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each level's share of training and scoring rows, and flag levels unseen in training."""
    tables = read_inputs(spark, input_dir, "readings", "scoring_rows", "homes", "rooms")
    df = union_train_and_scoring(tables["readings"], tables["scoring_rows"])
    meter_counts = SideTables(tables).with_dwelling(
        count_rows_per_split(df, *METER_KEY)
    )
    time_counts = count_rows_per_split(
        with_parsed_time(df).withColumns(calendar_parts(TIME_COL)), "hour", "month"
    )
    time_counts = time_counts.withColumns(
        {name: col(name).cast("string") for name in ("hour", "month")}
    )
    level_counts, totals = stage_with_metrics(
        count_levels(
            ("type", "location", "hometype", "room_type", "hour", "month"),
            meter_counts,
            time_counts,
        ),
        **{
            name: expr(f"coalesce(sum(IF(column_name = 'type', n_{name}, 0)), 0)")
            for name in ("train", "score")
        },
    )
    shares = (
        f"try_divide(n_{name}, {total}) AS {name}_share"
        for name, total in totals.items()
    )
    columns = (
        "column_name AS attribute",
        "level",
        "n_train",
        "n_score",
        *shares,
        "n_train = 0 AS unseen",
    )
    return level_counts.table.selectExpr(*columns)


def approx_encoding_width(
    spark: SparkSession, input_dir: str, max_levels: int = 100
) -> DataFrame:
    """Estimate each categorical column's cardinality (one-hot width), and flag columns that exceed `max_levels`."""
    tables = read_inputs(spark, input_dir, "readings", "scoring_rows", "homes", "rooms")
    meter_counts = (
        union_train_and_scoring(tables["readings"], tables["scoring_rows"])
        .groupBy(*METER_KEY)
        .agg(count("*").alias("n"))
    )
    levels = (
        SideTables(tables)
        .with_dwelling(meter_counts)
        .unpivot("n", list(DWELLING_CATEGORICAL_COLUMNS), "column_name", "level")
    )
    schema = "n bigint, column_name string, level string"
    placeholders = create_df_from_rows(
        spark, [(0, name, None) for name in DWELLING_CATEGORICAL_COLUMNS], schema
    )
    n_levels = hll_sketch_estimate(distinct_sketch("level"))
    return (
        levels.unionByName(placeholders)
        .groupBy("column_name")
        .agg(
            expr("sum(IF(level IS NULL, 0, n)) AS n_filled"), n_levels.alias("n_levels")
        )
        .withColumn("too_wide", col("n_levels") > max_levels)
    )
