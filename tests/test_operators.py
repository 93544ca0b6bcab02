"""Tests for generic operators against reference results, on both the default and distributed code paths."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tests.support.compare import assert_tables_equal, values
from tests.support.limits import TINY_LIMITS_CONF, settings
from wattloom.operators.columns import (
    cast_to_doubles,
    cast_and_fill_features,
    numeric_columns,
    text_columns,
)
from wattloom.operators.lookup import Lookup
from wattloom.operators.neighbours import nearest_neighbours
from wattloom.operators.ranks import grouped_median, overall_median, with_running_counts
from wattloom.session import SMALL_TABLE_BYTES
from wattloom.sources.inputs import read_inputs
from wattloom.sources.staging import create_df_from_rows, stage


@pytest.fixture(params=[{}, TINY_LIMITS_CONF], ids=["plain", "distributed"])
def table(spark, request):
    """Yield a pandas-to-Spark DataFrame converter, with either default or very low operator limits."""
    with settings(spark, request.param):
        yield lambda pdf: spark.createDataFrame(
            pa.Table.from_pandas(pdf, preserve_index=False)
        ).repartition(5)


@pytest.fixture
def random():
    return np.random.default_rng(3)


def get_final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_regular_join(table, how):
    df = table(
        pd.DataFrame(
            {"id": range(6000), "k": ["hot", "hot", "a", "b", None, "absent"] * 1000}
        )
    )
    lookup_df = table(pd.DataFrame({"k": ["hot", "a", "a", "B", None], "v": range(5)}))
    assert_tables_equal(
        Lookup.of(lookup_df, "k").attach(df, how), df.join(lookup_df, "k", how)
    )


def test_lookup_broadcasts_only_when_measured_size_is_below_threshold(spark):
    lookup = Lookup.of(
        spark.range(50).selectExpr("id", "id AS number", "repeat('x', 1000) AS note"),
        "id",
    )
    with settings(
        spark,
        {SMALL_TABLE_BYTES.key: "10000", "spark.sql.autoBroadcastJoinThreshold": "10m"},
    ):
        assert "Broadcast" not in get_final_plan(lookup.attach(spark.range(100)))
        assert "BroadcastHashJoin" in get_final_plan(
            lookup.only("number").attach(spark.range(100))
        )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_spreads_hot_key_across_partitions(spark, tiny_limits, hot_key):
    df = spark.range(40_000).selectExpr(
        "id", f"IF(id % 2 = 0, {hot_key}, id % 1000) AS k"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = Lookup.of(spark.range(1000).toDF("k"), "k").attach(df)
        partition_sizes = values(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) <= 10_000


def test_salted_join_preserves_predicate_pushdown_and_column_pruning(
    spark, built, tiny_limits
):
    tables = read_inputs(spark, built.path, "readings", "homes")
    joined_df = Lookup.of(tables["homes"], "homeid").attach(tables["readings"])
    plan = get_final_plan(joined_df.where("type = 'cooker'").select("location"))
    assert (
        "EqualTo(type,cooker)" in plan
        and "ReadSchema: struct<row_id:bigint,homeid:bigint,type:string>" in plan
    )


def test_aqe_skew_join_splits_undetected_hot_key(spark, tiny_limits):
    df = spark.range(0, 90_000, 1, 16).selectExpr(
        "id AS amount", "IF(id % 3 = 0, 7, id % 5000) AS k"
    )
    small_partitions_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, small_partitions_conf):
        joined_df = Lookup.of(
            spark.range(5000).selectExpr("id AS k", "id AS v"), "k"
        ).attach(df)
        assert "skew=true" in get_final_plan(joined_df.groupBy("k").sum("amount", "v"))


def test_running_counts_handle_hot_and_null_keys(table, random):
    pdf = pd.DataFrame(
        {
            "k": ["hot"] * 300 + [None] * 40 + ["a", "a", "b"],
            "v": random.permutation(343),
        }
    )
    pdf = pdf.assign(w=random.integers(1, 5, 343)).sort_values("v", ascending=False)
    weights = pdf.groupby("k", dropna=False)["w"]
    expected = pdf.assign(
        n_before=weights.cumsum() - pdf["w"], n_group=weights.transform("sum")
    )
    assert_tables_equal(
        with_running_counts(stage(table(pdf)), ["k"], [desc("v")], "w"), expected
    )


def test_exact_medians(table, random):
    keys = random.choice(["hot"] * 30 + [None, *"abcdefghij"], 400)
    pdf = pd.DataFrame({"k": keys, "v": random.integers(0, 60, 400)})
    pdf["v"] = pdf["v"].mask(pdf["v"] > 55)
    expected = (
        pdf.dropna(subset="v")
        .groupby("k", dropna=False, as_index=False)
        .agg(median=("v", "median"))
    )
    assert_tables_equal(grouped_median(table(pdf), ["k"], "v"), expected)
    weighted_df = table(
        pd.DataFrame({"v": [10, 20, 30, 100, None], "n": [1, 1, 1, 4, 9]})
    )
    assert (
        overall_median(weighted_df, "v"),
        overall_median(weighted_df, "v", weight="n"),
    ) == (25, 100)
    assert overall_median(weighted_df.where("v IS NULL"), "v") is None


def test_nearest_neighbours_handles_duplicates_outliers_and_small_groups(spark, random):
    coords = np.vstack(
        [
            random.normal(size=(500, 3)).round(1),
            np.zeros((200, 3)),
            random.normal(size=(12, 3)) * 500,
        ]
    )
    pdf = pd.DataFrame(coords, columns=[*"xyz"]).assign(
        key=range(len(coords)), known=random.random(len(coords)) < 0.6
    )
    pdf["town"] = random.choice(["big"] * 200 + ["mid"] * 20 + ["tiny", None], len(pdf))
    points_df = spark.createDataFrame(pa.Table.from_pandas(pdf))

    pairs = (
        pdf[~pdf["known"]]
        .dropna()
        .merge(pdf[pdf["known"]], on="town", suffixes=("", "2"))
    )
    pairs["distance"] = np.sqrt(
        sum((pairs[axis] - pairs[f"{axis}2"]) ** 2 for axis in "xyz")
    )
    pairs = pairs.rename(columns={"key2": "neighbour"}).sort_values(
        ["distance", "neighbour"]
    )
    pairs["neighbour_rank"] = pairs.groupby("key").cumcount() + 1
    expected = pairs.query("neighbour_rank <= 4")[
        ["key", "neighbour_rank", "neighbour", "distance"]
    ]
    assert_tables_equal(
        nearest_neighbours(points_df, "key", "town", "xyz", "known", k=4), expected
    )


def test_selects_columns_by_type_and_casts_to_double(spark):
    schema = "`a.b` string, flag boolean, `odd``name` double, n int"
    df = create_df_from_rows(
        spark, [("3+", True, float("inf"), None), (" 2 ", False, 1.5, 4)], schema
    )
    assert (text_columns(df), numeric_columns(df)) == (["a.b"], ["odd`name", "n"])
    filled_df = cast_and_fill_features(
        cast_to_doubles(df, df.columns), {"a.b": 10, "n": 0}
    )
    assert values(filled_df) == [(10.0, 1.0, None, 0.0), (2.0, 0.0, 1.5, 4.0)]
