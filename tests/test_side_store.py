"""Tests for reusing persisted side tables across jobs and pruning weather reads."""

from datetime import date, timedelta
from time import sleep

import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support.brute_force import dense
from tests.support.compare import assert_tables_equal, values
from tests.support.folders import write_tables
from tests.support.limits import TINY_LIMITS_CONF, settings
from tests.support.plans import shuffled_columns
from tests.support.stops import Stopped, fail_on_publish
from wattloom.features.physics import SIDE_INPUTS
from wattloom.models.consumption import ConsumptionModel
from wattloom.operators import enrich
from wattloom.operators.bucketed import BucketedLookup
from wattloom.operators.lookup import Lookup
from wattloom.operators.side_store import SideStore
from wattloom.operators.weather import MEASURES, hourly
from wattloom.plans.forecasting.store import score_from_feature_store
from wattloom.plans.steps.joins import (
    join_residents,
    join_rooms,
    join_weather_nearest_hour,
)
from wattloom.schemas import TIME_COL
from wattloom.session import SIDE_STORE_CONF, SMALL_TABLE_BYTES
from wattloom.sources.inputs import read_input


@pytest.fixture(scope="module")
def published(spark, built, tmp_path_factory):
    """Return the output directory (store, model and runs) of a job interrupted just before publishing one run."""
    output_dir = tmp_path_factory.mktemp("store") / "the team's runs"
    with fail_on_publish("runs/2021-04-01"), pytest.raises(Stopped):
        score_from_feature_store(spark, built.path, output_dir)
    return output_dir


@pytest.fixture(scope="module")
def only_rows(built, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("rows"), built.rows("readings", "scoring_rows")
    ).path


def test_scoring_resumes_without_raw_side_tables_and_logs_match_counts(
    spark, built, published, only_rows
):
    features = dense(built, "physics")
    pdf = features.scoring().rows.assign(predicted=features.forecast()["predicted"])
    pdf = pdf.assign(
        quarter=pdf[TIME_COL].dt.to_period("Q").dt.start_time,
        hour=pdf[TIME_COL].dt.round("h"),
    )
    expected = [
        (
            quarter,
            len(group),
            group.loc[group["has_home"], "homeid"].nunique(),
            group.loc[group["has_room"], "roomid"].nunique(),
            len(
                group.dropna(subset=MEASURES, how="all").drop_duplicates(
                    ["location", "hour"]
                )
            ),
            group["predicted"].sum(),
            group["predicted"].max(),
        )
        for quarter, group in pdf.groupby("quarter", dropna=False)
    ]
    log_mtimes = {
        path: path.stat().st_mtime_ns for path in published.glob("runs/[!_]*/log.json")
    }
    log_df = score_from_feature_store(spark, only_rows, published)
    assert_tables_equal(
        log_df, pd.DataFrame(expected, columns=log_df.columns), atol=1e-4
    )
    assert len(log_mtimes) == len(expected) - 1 and all(
        path.stat().st_mtime_ns == mtime for path, mtime in log_mtimes.items()
    )
    predictions_df = spark.read.parquet(
        *map(str, published.glob("runs/[!_]*/predictions"))
    )
    assert_tables_equal(predictions_df, features.forecast(), atol=1e-6)


def test_scoring_without_broadcast_shuffles_only_requests_and_weather(
    spark, built, published, tiny_limits
):
    side_tables = SideStore(spark, f"{published}/store").side_tables(MEASURES)
    requests_df = read_input(spark, built.path, "scoring_rows")
    scored_df = (
        ConsumptionModel.load(spark, f"{published}/model", side_tables)
        .predict(requests_df)
        .select("id", "predicted")
    )
    side_shuffles = [
        cols for cols in shuffled_columns(scored_df) if "_raw_0" not in cols
    ]
    assert len(side_shuffles) == 1 and "temperature" in side_shuffles[0]
    assert_tables_equal(scored_df, dense(built, "physics").forecast(), atol=1e-6)


@pytest.mark.parametrize("job", [join_rooms, join_residents])
def test_join_with_stored_side_table_shuffles_once(
    spark, built, published, only_rows, tiny_limits, job
):
    with settings(spark, {SIDE_STORE_CONF: f"{published}/store"}):
        joined_df = job(spark, only_rows)
    assert ["row_id" in cols for cols in shuffled_columns(joined_df)] == [True]
    assert_tables_equal(joined_df, built.table(job.__name__))


@pytest.mark.parametrize("hot_key", ["7", "-1", "NULL"])
def test_bucketed_lookup_spreads_hot_key_across_partitions(spark, tmp_path, hot_key):
    homes_df = spark.range(900).selectExpr("id AS homeid", "string(id % 9) AS `a.b`")
    BucketedLookup.write(Lookup.of(homes_df, "homeid"), str(tmp_path), n_buckets=5)
    df = spark.range(40_000).selectExpr(
        "id", f"IF(id % 2 = 0, {hot_key}, id % 1000) AS homeid"
    )
    with settings(spark, TINY_LIMITS_CONF):
        joined_df = BucketedLookup.open(spark, str(tmp_path)).attach(df)
        assert ["id" in cols for cols in shuffled_columns(joined_df)] == [True]
        assert (
            max(values(joined_df.groupBy(spark_partition_id()).count(), "count"))
            <= 10_000
        )
        assert_tables_equal(joined_df, df.join(homes_df, "homeid", "left"))
    assert not spark.catalog.listTables()


def write_inputs_with_weather_history(path, n_days: int):
    """Write a reading just before midnight on 1 March and `n_days` of temperatures for two locations from that date."""
    days = (date(2021, 3, 1) + timedelta(offset) for offset in range(n_days))
    timestamps = [f"{day} {hour:02}:00:00" for day in days for hour in (0, 12)]
    weather = [
        (ts, location, "temperature", str(i))
        for i, ts in enumerate(timestamps)
        for location in ("here", "there")
    ]
    tables = {
        "weather": [(i, *row) for i, row in enumerate(weather)],
        "homes": [
            {"homeid": 1, "location": "here"},
            {"homeid": 2, "location": "there"},
        ],
        "readings": [
            (0, "2021-03-01 23:45:00", 1, 1, "sockets", 5.0),
            (1, None, 2, 1, "sockets", 5.0),
        ],
    }
    return write_tables(path, dict.fromkeys(SIDE_INPUTS, []) | tables).path


@pytest.mark.parametrize("n_days", [2, 700])
def test_unrelated_weather_is_pruned_before_pivot(spark, tmp_path, monkeypatch, n_days):
    pivot_inputs = []
    monkeypatch.setattr(
        enrich,
        "hourly",
        lambda weather, metrics: pivot_inputs.append(weather)
        or hourly(weather, metrics),
    )
    joined_df = join_weather_nearest_hour(
        spark, write_inputs_with_weather_history(tmp_path, n_days)
    )
    assert sorted(values(joined_df, "row_id", "temperature")) == [(0, 0.2), (1, None)]
    assert [weather_df.count() for weather_df in pivot_inputs] == [2]


def test_large_store_broadcasts_only_referenced_homes_and_rooms(
    spark, built, published
):
    rooms_df = read_input(spark, built.path, "rooms").join(
        read_input(spark, built.path, "homes"), "homeid", "left_semi"
    )
    home_id, room_id = rooms_df.select("homeid", "roomid").first()
    requests_df = spark.sql(
        f"SELECT 1L AS id, '2021-03-01 00:00:00' AS {TIME_COL}, {home_id}L AS homeid, {room_id}L AS roomid"
    )
    with settings(spark, {SMALL_TABLE_BYTES.key: "1000"}):
        side_tables = SideStore(spark, f"{published}/store").side_tables(
            MEASURES, requests_df
        )
        assert [
            (lookup.n_rows, lookup.is_broadcast)
            for lookup in (side_tables.homes, side_tables.rooms)
        ] == [(1, True)] * 2


def test_scoring_run_concurrency_is_bounded(
    spark, built, published, tmp_path, monkeypatch
):
    active_runs, active_counts = set(), []

    def fake_scoring_run(output, name, *_):
        active_runs.add(name)
        sleep(0.5)
        active_counts.append(len(active_runs))
        active_runs.remove(name)
        return dict(enumerate([0, 0, 0, 0, 0.0, 0.0]))

    monkeypatch.setattr(
        "wattloom.plans.forecasting.store.scoring_run", fake_scoring_run
    )
    requests = [
        (year, f"{year}-01-01 00:00:00", 1, 1, "sockets", None)
        for year in range(2015, 2021)
    ]
    score_from_feature_store(
        spark, write_tables(tmp_path, {"scoring_rows": requests}).path, published
    )
    assert len(active_counts) == 6 and max(active_counts) <= 2
