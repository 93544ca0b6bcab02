"""Test join strategies and shuffles for side tables that are too large to broadcast directly."""

import pytest

from tests.support.compare import assert_tables_equal
from tests.support.limits import MEDIUM_LIMITS_CONF, settings
from tests.support.plans import shuffled_columns
from wattloom.features.physics import load_physics_inputs
from wattloom.models.consumption import ConsumptionModel
from wattloom.models.meter_sums import labelled_signals
from wattloom.models.scoring import PhysicsScorer
from wattloom.operators.lookup import Lookup
from wattloom.operators.weather import attach_weather
from wattloom.schemas import TIME_COL
from wattloom.session import SMALL_TABLE_BYTES


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("limit", ["30000", "0"])
def test_packed_weather_join_matches_hourly_join(spark, how, limit):
    weather_df = (
        spark.range(-400, 400)
        .where("id % 7 <> 0")
        .selectExpr(
            "'here' AS location",
            "id AS weather_hour",
            "CASE id WHEN 3 THEN 0.123D WHEN 90 THEN 1e300D WHEN 200 THEN NULL ELSE id * 0.1D END AS temperature",
            "nullif(string(id % 3), '0') AS conditions",
            "id AS number",
        )
    )
    time_expr = f"IF(id = 1, NULL, timestampadd(HOUR, id, TIMESTAMP_NTZ '1970-01-01')) AS {TIME_COL}"
    readings_df = spark.range(-500, 500).selectExpr(
        "id", "IF(id = 2, NULL, 'here') AS location", time_expr
    )
    weather_lookup = Lookup.of(weather_df, "location", "weather_hour")
    expected = attach_weather(readings_df, weather_lookup, how).orderBy("id").collect()
    with settings(spark, {SMALL_TABLE_BYTES.key: limit}):
        joined_df = attach_weather(readings_df, weather_lookup, how)
        assert not weather_lookup.is_broadcast and bool(
            shuffled_columns(joined_df)
        ) == (limit == "0")
        assert joined_df.orderBy("id").collect() == expected


def test_multi_model_scoring_does_not_shuffle_readings(spark, crowded):
    readings_df, side_tables = load_physics_inputs(spark, crowded.path)
    model = ConsumptionModel(side_tables).fit(readings_df)
    expected = model.predict(readings_df).select("row_id", "predicted").toArrow()
    with settings(spark, MEDIUM_LIMITS_CONF):
        scorer = PhysicsScorer(
            model.recipe, side_tables, [model.regressor.weights] * 25
        )
        scored_df = scorer.predict(scorer.prepare(readings_df), 24).select(
            "row_id", "predicted"
        )
        assert shuffled_columns(scored_df) == []
        assert_tables_equal(scored_df, expected)


def test_reading_shuffles_exclude_per_model_partial_scores(spark, built):
    readings_df, side_tables = load_physics_inputs(spark, built.path)
    model = ConsumptionModel(side_tables).fit(readings_df)
    expected = model.predict(readings_df).select("row_id", "predicted").toArrow()
    with settings(spark, {SMALL_TABLE_BYTES.key: "0"}):
        scorer = PhysicsScorer(model.recipe, side_tables, [model.regressor.weights] * 3)
        scored_df = scorer.predict(
            scorer.prepare(readings_df), "int(pmod(row_id, 3))"
        ).select("row_id", "predicted")
        shuffled_cols = set().union(
            *(cols for cols in shuffled_columns(scored_df) if "row_id" in cols)
        )
        assert shuffled_cols and shuffled_cols.isdisjoint(
            ["_home_parts", "_room_parts"]
        )
        assert_tables_equal(scored_df, expected)


@pytest.mark.parametrize(("limit", "is_sorted"), [("30000", False), ("3000", True)])
def test_uses_sort_merge_join_only_if_lookup_partition_exceeds_size_limit(
    spark, capsys, limit, is_sorted
):
    homes_df = spark.range(1000).selectExpr("id AS homeid", "id * 2 AS residents")
    readings_df = spark.range(2000).selectExpr("id", "id % 1100 AS homeid")
    with settings(spark, {SMALL_TABLE_BYTES.key: limit}):
        joined_df = Lookup.of(homes_df, "homeid").attach(readings_df)
        joined_df.explain()
        assert (
            shuffled_columns(joined_df)
            and ("SortMergeJoin" in capsys.readouterr().out) == is_sorted
        )
        assert_tables_equal(joined_df, readings_df.join(homes_df, "homeid", "left"))


def test_fit_shuffles_readings_once_when_weather_and_rooms_are_large(spark, crowded):
    with settings(spark, {SMALL_TABLE_BYTES.key: "1000"}):
        signals_df = labelled_signals(*load_physics_inputs(spark, crowded.path))
        assert sum("row_id" in cols for cols in shuffled_columns(signals_df)) == 1
