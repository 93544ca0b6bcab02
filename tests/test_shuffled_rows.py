"""Tests for shuffle volume when even the packed weather, or the referenced rooms, are too large to broadcast."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tests.support.compare import assert_tables_equal
from tests.support.folders import write_tables
from tests.support.limits import MEDIUM_LIMITS_CONF, settings
from tests.support.plans import (
    count_scanned_rows,
    count_shuffled_rows,
    shuffled_columns,
)
from wattloom.catalog import jobs
from wattloom.features.physics import (
    SIDE_INPUTS,
    load_physics_inputs,
    build_physics_side_tables,
)
from wattloom.models.meter_sums import MeterSums, compute_meter_totals
from wattloom.operators import weather_spells
from wattloom.operators.lookup import Lookup
from wattloom.operators.readings import labelled
from wattloom.schemas import DATASETS, LABEL_COL, TIME_COL
from wattloom.session import SMALL_TABLE_BYTES
from wattloom.sources.inputs import read_inputs

# This broadcast threshold fits the packed weather for one location in `towns`, but not for two.
SINGLE_LOCATION_CONF = {
    SMALL_TABLE_BYTES.key: "15000",
    "spark.sql.shuffle.partitions": "2",
}
N_SMALL_LOCATION_READINGS = 160


@pytest.fixture(scope="module")
def towns(tmp_path_factory):
    """Write a skewed dataset with one hot location and two small ones. Home 3 has no location; home 4 has no weather."""
    timestamps = [
        str(datetime(2021, 3, 1) + timedelta(hours=hour)) for hour in range(800)
    ]
    locations = ["King's City", "east", "west", None, "unobserved"]
    weather_keys = [
        (ts, location)
        for location in locations[:3]
        for i, ts in enumerate(timestamps)
        if i % 7
    ]
    reading_keys = [
        (ts, 0, room_id) for ts in (*timestamps, None) for room_id in (0, 5)
    ]
    reading_keys += [
        (ts, home_id, home_id) for ts in timestamps[::20] for home_id in (1, 1, 2, 3, 4)
    ]
    tables = {
        "weather": [
            (i, *key, "temperature", str(i % 211)) for i, key in enumerate(weather_keys)
        ],
        "homes": [
            {"homeid": home_id, "location": location}
            for home_id, location in enumerate(locations)
        ],
        "rooms": [
            {
                "roomid": room_id,
                "homeid": room_id % 5,
                "type": "den",
                "floorarea": 50 + room_id,
            }
            for room_id in range(6)
        ],
        "readings": [
            (i, *key, "cooker", float(i % 37)) for i, key in enumerate(reading_keys)
        ],
        "scoring_rows": [
            (home_id, timestamps[home_id], home_id, home_id, "cooker", None)
            for home_id in range(6)
        ],
        "csv_lines": [
            (
                "requests.csv",
                home_id,
                "requests",
                f"{timestamps[5]},{home_id},{home_id},cooker",
            )
            for home_id in range(6)
        ],
    }
    return write_tables(
        tmp_path_factory.mktemp("towns"), dict.fromkeys(DATASETS, []) | tables
    )


@pytest.fixture
def shuffle_joins(monkeypatch):
    """Record the join keys and input DataFrame of every non-broadcast lookup join."""
    joins, original_attach = [], Lookup.attach

    def attach_spy(lookup, df, *args, **kwargs):
        if not lookup.is_broadcast:
            joins.append((lookup.keys, df))
        return original_attach(lookup, df, *args, **kwargs)

    monkeypatch.setattr(Lookup, "attach", attach_spy)
    return joins


@pytest.fixture
def moved_by(spark, towns, shuffle_joins):
    """Return a function that checks a job's output on `towns` and counts the readings and requests in shuffle joins."""

    def run_job(job_name: str) -> int:
        expected = jobs()[job_name](spark, towns.path).toArrow()
        with settings(spark, SINGLE_LOCATION_CONF):
            assert_tables_equal(
                jobs()[job_name](spark, towns.path), expected, atol=1e-6
            )
            return sum(df.count() for _, df in shuffle_joins if TIME_COL in df.columns)

    return run_job


def test_weather_join_shuffles_only_rows_from_small_locations(spark, towns):
    readings_df, side_tables = load_physics_inputs(spark, towns.path)
    expected = side_tables.with_weather(readings_df).toArrow()
    with settings(spark, SINGLE_LOCATION_CONF):
        joined_df = side_tables.with_weather(readings_df)
        assert count_shuffled_rows(joined_df, "row_id") == N_SMALL_LOCATION_READINGS
        assert_tables_equal(joined_df, expected)


def test_nonlinear_model_holdout_does_not_shuffle_hot_location(moved_by):
    assert moved_by("nonlinear_model_holdout") <= 3 * N_SMALL_LOCATION_READINGS


def test_holdout_readings_are_not_joined_to_weather_during_fit(moved_by):
    assert moved_by("error_by_segment") == N_SMALL_LOCATION_READINGS


def test_gram_matrix_joins_one_aggregated_row_per_meter_with_many_rooms(
    spark, crowded, monkeypatch
):
    expected = jobs()["gram_matrix"](spark, crowded.path).toArrow()
    row_counts = []
    original_equations = MeterSums.equations
    monkeypatch.setattr(
        MeterSums,
        "equations",
        lambda sums: row_counts.append(sums.sums.count()) or original_equations(sums),
    )
    with settings(spark, SINGLE_LOCATION_CONF):
        assert_tables_equal(jobs()["gram_matrix"](spark, crowded.path), expected)
    assert row_counts == [4]


def test_gram_matrix_does_not_shuffle_hot_location(moved_by):
    assert moved_by("gram_matrix") == N_SMALL_LOCATION_READINGS


def test_rooms_without_readings_do_not_trigger_shuffle_of_meter_statistics(
    spark, crowded, shuffle_joins
):
    with settings(spark, MEDIUM_LIMITS_CONF):
        assert_tables_equal(
            jobs()["feature_statistics"](spark, crowded.path),
            crowded.table("feature_statistics"),
        )
    assert not any("temperature_mean" in df.columns for _, df in shuffle_joins)


def test_request_shuffle_does_not_duplicate_meter_columns(spark, towns):
    expected = jobs()["consumption_model"](spark, towns.path).toArrow()
    with settings(spark, SINGLE_LOCATION_CONF):
        scored_df = jobs()["consumption_model"](spark, towns.path)
        (shuffled_cols,) = (
            cols for cols in shuffled_columns(scored_df) if "roomid" in cols
        )
        assert (
            len(
                shuffled_cols
                - {TIME_COL, "location", "weather_hour", "_spell", "_salt"}
            )
            <= len(scored_df.columns) - 1
        )
        assert_tables_equal(scored_df, expected, atol=1e-6)


def test_validate_on_unseen_homes_does_not_shuffle_hot_location(moved_by):
    assert moved_by("validate_on_unseen_homes") == 2 * N_SMALL_LOCATION_READINGS


@pytest.mark.parametrize("is_scattered", [True, False])
@pytest.mark.parametrize("limit", ["15000", "60000"])
def test_meter_totals_repartition_readings_only_if_not_colocated(
    spark, towns, limit, is_scattered
):
    n_rooms, n_hours = 2000, 20
    room_expr = f"id % {n_rooms}"
    hour_expr = f"id DIV {n_rooms}"
    if not is_scattered:
        room_expr = f"id DIV {n_hours}"
        hour_expr = f"id % {n_hours}"
    time_expr = f"string(timestampadd(HOUR, {hour_expr}, TIMESTAMP_NTZ '2021-03-02')) AS {TIME_COL}"
    exprs = (
        "id AS row_id",
        time_expr,
        "0L AS homeid",
        f"{room_expr} AS roomid",
        "'cooker' AS type",
        f"id % 37D AS {LABEL_COL}",
    )
    readings_df = spark.range(0, n_rooms * n_hours, 1, n_hours).selectExpr(*exprs)
    tables = read_inputs(spark, towns.path, *SIDE_INPUTS)
    rooms_df = (
        tables["rooms"]
        .where("roomid = 0")
        .withColumn("roomid", expr(f"explode(sequence(0L, {n_rooms}L))"))
    )
    side_tables = build_physics_side_tables(tables | {"rooms": rooms_df})
    expected = compute_meter_totals(readings_df, side_tables).toArrow()
    with settings(spark, SINGLE_LOCATION_CONF | {SMALL_TABLE_BYTES.key: limit}):
        totals_df = compute_meter_totals(readings_df, side_tables)
        assert count_shuffled_rows(totals_df, "sum") <= 4 * n_rooms
        assert (
            count_shuffled_rows(totals_df, LABEL_COL)
            == is_scattered * n_rooms * n_hours
        )
        assert_tables_equal(totals_df, expected)


@pytest.mark.parametrize("limit", ["45000", "15000", "0"])
def test_packed_weather_is_reused_across_micro_batches(
    spark, towns, monkeypatch, limit
):
    readings_df, side_tables = load_physics_inputs(spark, towns.path)
    batches = [
        readings_df.where(f"row_id DIV 100 % 3 = {batch_id}") for batch_id in range(4)
    ]
    expected = [side_tables.with_weather(batch_df).toArrow() for batch_df in batches]
    encode_calls = []
    original_encode = weather_spells._encoded
    monkeypatch.setattr(
        weather_spells,
        "_encoded",
        lambda values, kind: encode_calls.append(values)
        or original_encode(values, kind),
    )
    with settings(spark, SINGLE_LOCATION_CONF | {SMALL_TABLE_BYTES.key: limit}):
        for batch_df, expected_batch in zip(batches, expected):
            assert_tables_equal(
                side_tables.needed_by(batch_df).with_weather(batch_df), expected_batch
            )
    assert encode_calls.count("_rows.temperature") == 1


def test_meter_totals_compute_sums_and_counts_in_single_pass(spark, built):
    readings_df, side_tables = load_physics_inputs(spark, built.path)
    totals_df = compute_meter_totals(readings_df, side_tables)
    assert (
        len(shuffled_columns(totals_df)) == 1
        and count_scanned_rows(totals_df) == readings_df.count()
    )
    assert tuple(totals_df.agg(F.sum("n"), F.sum("n_train")).first()) == (
        labelled(readings_df).count(),
        readings_df.count(),
    )
