"""Streams fed in shuffled order, in several batches, with a stop in the middle of one."""

import json
import os
import re
import shutil
from datetime import datetime, timedelta
from functools import partial
from itertools import count
from pathlib import Path
from time import monotonic, sleep

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import StreamingQuery

from tests.support.brute_force import dense, ridge, rmse
from tests.support.compare import assert_tables_equal, values
from tests.support.folders import InputFolder, make_arrow_table, write_tables
from tests.support.limits import settings
from tests.support.stops import fail_on_publish
from wattloom.features.physics import load_physics_inputs
from wattloom.models.regressor import Regressor
from wattloom.operators.lookup import Lookup
from wattloom.schemas import DATASETS, LABEL_COL
from wattloom.session import (
    MAX_GROUP_ROWS,
    SMALL_TABLE_BYTES,
    ROCKSDB_STATE_SETTINGS,
    submit_in_background,
)
from wattloom.sources import versioned
from wattloom.streaming import enrichment, episodes, learning, report_state, summaries

N_PARTS = 3
LARGE_SIDE_TABLES_CONF = {
    SMALL_TABLE_BYTES.key: "0",
    MAX_GROUP_ROWS.key: "200",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class Inbox:
    """A copy of some inputs in which the streamed tables arrive part by part."""

    def __init__(self, source: InputFolder, path: Path, *streamed: str):
        self.source = source
        self.path = path
        self.streamed = streamed
        shutil.copytree(
            source.path,
            path,
            ignore=shutil.ignore_patterns(*(f"{name}.parquet" for name in streamed)),
        )
        for name in streamed:
            (path / f"{name}.parquet").mkdir()

    def put(self, name: str, part: int, rows) -> None:
        file = self.path / f"{name}.parquet" / f"{part}.parquet"
        pq.write_table(rows, file)
        os.utime(file, (1_700_000_000 + part,) * 2)

    def deliver(self, *parts: int) -> str:
        for name in self.streamed:
            table = self.source.table(name)
            shuffled = np.random.default_rng(len(name)).permutation(table.num_rows)
            for part in parts:
                self.put(name, part, table.take(shuffled[part::N_PARTS]))
        return str(self.path)


def delete_last_commit(output: Path) -> None:
    """Put Spark's progress back to where a batch is done but not yet recorded as done, so that it comes again."""
    commits = output / "progress" / "commits"
    last = max(int(path.name) for path in commits.iterdir() if path.name.isdigit())
    (commits / str(last)).unlink()
    (commits / f".{last}.crc").unlink(missing_ok=True)


def run_with_restarts(spark, job, inbox: Inbox, output: Path, stop: str | None):
    job(spark, inbox.deliver(0), output)
    delete_last_commit(output)
    inbox.deliver(1, 2)
    if stop:
        with fail_on_publish(stop), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            job(spark, inbox.path, output, files_per_batch=1)
    return job(spark, inbox.path, output, files_per_batch=1)


@pytest.mark.parametrize(
    ("job", "streamed", "stop"),
    [
        (enrichment.stream_enrich_readings, ["readings"], "00000002.json"),
        (enrichment.stream_match_weather, ["readings", "weather"], None),
        (summaries.stream_hourly_weather, ["weather"], "00000002.json"),
        (
            summaries.stream_location_load,
            ["readings"],
            "location_load/versions/00000002.json",
        ),
        (summaries.stream_meter_status, ["readings"], "00000003.json"),
        (episodes.stream_high_use_episodes, ["readings"], "00000002.json"),
    ],
)
def test_stream_equals_its_batch_result(spark, built, tmp_path, job, streamed, stop):
    inbox = Inbox(built, tmp_path / "in", *streamed)
    assert_tables_equal(
        run_with_restarts(spark, job, inbox, tmp_path / "out", stop),
        built.table(job.__name__),
    )


@pytest.mark.parametrize(
    "job",
    [
        enrichment.stream_enrich_readings,
        enrichment.stream_match_weather,
        summaries.stream_location_load,
        summaries.stream_meter_status,
        learning.stream_model_refresh,
    ],
)
def test_a_stream_to_which_nothing_has_arrived_yet_is_empty(
    spark, built, tmp_path, job
):
    streamed = (
        ["readings", "weather"]
        if job is enrichment.stream_match_weather
        else ["readings"]
    )
    assert job(spark, Inbox(built, tmp_path / "in", *streamed).path).count() == 0


def rows_written_per_batch(table: Path) -> list[int]:
    """The rows that each batch wrote to a versioned table."""
    writes = sorted((table / "data").iterdir())
    return [
        sum(pq.read_metadata(file).num_rows for file in write.rglob("*.parquet"))
        for write in writes
    ]


def test_a_late_reading_unites_episodes_across_partitions_and_leaves_the_others_alone(
    spark, built, tmp_path
):
    start = datetime(2021, 1, 1)
    inbox = Inbox(built, tmp_path / "in", "readings")
    # The second delivery closes the only gap in four days. The third lies in the middle of the long episode.
    for part, hours in enumerate([[*range(71), *range(72, 96), 500], [71], [40]]):
        rows = [
            (
                1000 * part + hour,
                str(start + timedelta(hours=hour)),
                1,
                1,
                "cooker",
                600.0,
            )
            for hour in hours
        ]
        inbox.put("readings", part, make_arrow_table("readings", rows))
    stored = episodes.stream_high_use_episodes(
        spark, inbox.path, tmp_path / "out", files_per_batch=1, period="date"
    )
    lone = start + timedelta(hours=500)
    assert sorted(values(stored)) == [
        (1, start, start + timedelta(hours=95), 97, 600.0),
        (1, lone, lone, 1, 600.0),
    ]
    assert rows_written_per_batch(tmp_path / "out" / "episodes") == [3, 2, 1]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (summaries.stream_location_load, "location_load"),
        (summaries.stream_meter_status, "meter_status"),
        (episodes.stream_high_use_episodes, "episodes"),
        (enrichment.stream_match_weather, None),
    ],
)
def test_the_cost_of_a_batch_does_not_grow_with_the_state(
    spark, built, tmp_path, monkeypatch, job, table
):
    """Each of 20 days of one month brings a new meter, and corrects a report of the first day once more."""
    inbox = Inbox(built, tmp_path / "in", "readings", "weather")
    progress = []
    stop = StreamingQuery.stop
    home, location = built.frame("homes")[["homeid", "location"]].dropna().iloc[0]
    readings, weather = [], []
    for day in range(20):
        times = [
            (100 * day + hour, f"2021-03-{day + 1:02} {hour:02}:00:00")
            for hour in range(6)
        ]
        readings.append([(*time, int(home), day, "cooker", 600.0) for time in times])
        readings[-1].append(
            (100 * day + 99, "2021-03-01 00:00:00", int(home), 0, "cooker", 700.0 + day)
        )
        weather.append([(*time, location, "temperature", "55") for time in times])
        inbox.put("readings", day, make_arrow_table("readings", readings[-1]))
        inbox.put("weather", day, make_arrow_table("weather", weather[-1]))
    monkeypatch.setattr(versioned, "FOLDERS_PER_COMPACTION", 100)
    monkeypatch.setattr(
        StreamingQuery,
        "stop",
        lambda query: progress.extend(query.recentProgress) or stop(query),
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        result = job(spark, inbox.path, tmp_path / "out", files_per_batch=1)

    whole = {
        "readings": sum(readings, []),
        "weather": sum(weather, []),
        **built.rows("homes"),
    }
    assert_tables_equal(
        result, write_tables(tmp_path / "whole", whole).table(job.__name__)
    )
    states = [json.loads(batch.json)["stateOperators"][0] for batch in progress]
    assert (
        len(states) == 20
        and len({state["numRowsUpdated"] for state in states[1:]}) == 1
    )
    assert (
        table is None
        or len(set(rows_written_per_batch(tmp_path / "out" / table)[1:])) == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        enrichment.stream_enrich_readings,
        enrichment.stream_match_weather,
        summaries.stream_location_load,
    ],
)
def test_streams_with_side_tables_too_large_to_broadcast(spark, built, job):
    with settings(spark, LARGE_SIDE_TABLES_CONF):
        assert_tables_equal(job(spark, built.path), built.table(job.__name__))


def test_a_batch_that_is_matched_with_weather_joins_only_its_own_homes(
    spark, built, tmp_path, monkeypatch
):
    joined, attach = [], Lookup.attach

    def recording(lookup, rows, how="left", **options):
        joined.extend([(lookup.is_broadcast, rows.isStreaming)] * (how == "inner"))
        return attach(lookup, rows, how, **options)

    monkeypatch.setattr(Lookup, "attach", recording)
    inbox = Inbox(built, tmp_path / "in", "readings", "weather")
    job = enrichment.stream_match_weather
    # All homes exceed this limit, but those that have readings do not.
    with settings(
        spark, {SMALL_TABLE_BYTES.key: "2000", "spark.sql.shuffle.partitions": "2"}
    ):
        assert_tables_equal(
            run_with_restarts(spark, job, inbox, tmp_path / "out", "located/batch-2"),
            built.table(job.__name__),
        )
    assert set(joined) == {(True, False)}


def test_a_relay_runs_beside_its_stream_and_stops_with_it(spark, built, tmp_path):
    inbox = Inbox(built, tmp_path / "in", "readings")
    expected = built.table("stream_match_weather")
    pairs = spark.read.schema(
        from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    )
    with settings(
        spark, LARGE_SIDE_TABLES_CONF | {"spark.sql.shuffle.partitions": "2"}
    ):
        job = partial(
            enrichment.stream_match_weather,
            spark,
            inbox.deliver(0, 1, 2),
            tmp_path,
            interval="1 second",
        )
        running = submit_in_background(spark, job)
        deadline = monotonic() + 180
        while not running.done() and monotonic() < deadline:
            sleep(2)
            if (tmp_path / "progress/commits/0").exists() and pairs.parquet(
                f"{tmp_path}/pairs"
            ).count():
                break
        spark.streams.active[0].stop()
        assert_tables_equal(running.result(timeout=120), expected)
    assert not spark.streams.active


def test_a_correction_counts_after_a_restart_on_a_clock_that_is_behind(
    spark, built, tmp_path
):
    inbox = Inbox(built, tmp_path / "in", "readings")
    output = tmp_path / "out"
    for part, wh in enumerate([5.0, 8.0]):
        inbox.put(
            "readings",
            part,
            make_arrow_table(
                "readings", [(part, "2021-01-01 00:00:00", 1, 1, "cooker", wh)]
            ),
        )
    with fail_on_publish("versions/00000002.json"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        summaries.stream_location_load(spark, inbox.path, output, files_per_batch=1)
    # The time that Spark noted for the second batch is deliberately set back to 1970.
    planned = output / "progress" / "offsets" / "1"
    planned.write_text(
        re.sub(r'"batchTimestampMs":\d+', '"batchTimestampMs":1', planned.read_text())
    )
    planned.with_name(".1.crc").unlink(missing_ok=True)
    assert values(
        summaries.stream_location_load(spark, inbox.path, output),
        "n_readings",
        "total_wh",
    ) == [(1, 8.0)]


def test_models_in_streams_with_side_tables_too_large_to_broadcast(spark, built):
    refreshed = learning.stream_model_refresh(spark, built.path).toArrow()
    with settings(spark, LARGE_SIDE_TABLES_CONF):
        assert_tables_equal(learning.stream_model_refresh(spark, built.path), refreshed)
        assert_tables_equal(
            enrichment.stream_forecast(spark, built.path),
            dense(built, "physics").forecast(),
            atol=1e-6,
        )


def test_a_batch_takes_only_its_own_homes_rooms_and_days_from_large_side_tables(
    spark, built
):
    readings, side = load_physics_inputs(spark, built.path)
    matched = built.frame("stream_enrich_readings").query(
        "temperature != 10 and floorarea > 0"
    )
    with settings(spark, {SMALL_TABLE_BYTES.key: "1000"}):
        needed = side.needed_by(readings.where(f"row_id = {matched['row_id'].iloc[0]}"))
        assert not side.homes.is_broadcast and needed.homes.is_broadcast
        assert (needed.homes.n_rows, needed.rooms.n_rows) == (1, 1)
        assert (
            len({hour // 24 for hour in values(needed.weather.table, "weather_hour")})
            == 1
        )
    assert all("/day=" in file for file in side._weather_by_day.inputFiles())


def test_stream_forecast(spark, inputs, tmp_path):
    inbox = Inbox(inputs, tmp_path / "in", "scoring_rows")
    scored = run_with_restarts(
        spark, enrichment.stream_forecast, inbox, tmp_path / "out", None
    )
    assert_tables_equal(scored, dense(inputs, "physics").forecast(), atol=1e-6)


def test_refreshed_model_equals_one_fit_on_all_rows(spark, inputs, tmp_path):
    rows = inputs.frame("stream_enrich_readings")
    rows = rows[rows["floorarea"].notna() & np.isfinite(rows[LABEL_COL])]
    fit = ridge(
        rows[list(enrichment.LIVE_FEATURES)].to_numpy(float), rows[LABEL_COL].to_numpy()
    )
    names = ["intercept", *enrichment.LIVE_FEATURES]
    expected = {
        "feature": names,
        "weight": [fit.intercept, *fit.weights],
        "n_rows": len(rows),
    }

    inbox = Inbox(inputs, tmp_path / "in", "readings")
    weights = run_with_restarts(
        spark,
        learning.stream_model_refresh,
        inbox,
        tmp_path / "out",
        "models/0000000001",
    )
    assert_tables_equal(weights, pd.DataFrame(expected), atol=1e-7)
    assert all(
        Regressor.load(spark, f"{tmp_path}/out/models/{batch:010d}").is_fitted
        for batch in range(N_PARTS)
    )


def test_the_model_is_swapped_when_one_location_drifts_and_only_then(
    spark, built, tmp_path
):
    readings = built.rows("readings")["readings"]
    moved = set(built.frame("homes").query("location == 'Dryford'")["homeid"])
    raised = [
        (
            row | {LABEL_COL: (row[LABEL_COL] or 0.0) + 800}
            if row["homeid"] in moved
            else row
        )
        for row in readings
    ]
    inbox = Inbox(built, tmp_path / "in", "readings")
    numbers = count()
    deliveries = [
        [row | {"row_id": next(numbers)} for row in rows]
        for rows in [readings] * 4 + [raised] * 2
    ]
    for part, rows in enumerate(deliveries):
        inbox.put("readings", part, make_arrow_table("readings", rows))

    with fail_on_publish("models/0000000004"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        learning.stream_drift_retraining(
            spark, inbox.path, tmp_path / "out", files_per_batch=1
        )
    # Whatever is learned from here on cannot come from reading the first four deliveries again.
    for part in range(4):
        inbox.put("readings", part, make_arrow_table("readings", []))
    log = learning.stream_drift_retraining(
        spark, inbox.path, tmp_path / "out", files_per_batch=1
    ).toPandas()
    assert sorted(log.loc[log["drifted"], ["batch", "location"]].values.tolist()) == [
        [4, "Dryford"],
        [5, "Dryford"],
    ]
    assert log.groupby("batch")["model_batch"].max().to_dict() == {
        1: 0,
        2: 0,
        3: 0,
        4: 0,
        5: 4,
    }
    assert not log.duplicated(["batch", "location"]).any()

    whole = write_tables(
        tmp_path / "whole", built.rows(*DATASETS) | {"readings": sum(deliveries, [])}
    )
    train = dense(whole, "physics").labelled()
    latest = tmp_path / "out" / "models" / "0000000005"
    fit = train.ridge()
    weights = Regressor.load(spark, str(latest)).weights
    np.testing.assert_allclose(
        [*weights.numeric, *weights.indicators], fit.weights, atol=1e-4
    )
    errors = pd.Series(fit.intercept + train.x @ fit.weights - train.y).groupby(
        train.rows["location"].to_numpy()
    )
    stored = pd.read_parquet(latest / "errors").dropna().sort_values("location")
    np.testing.assert_allclose(
        stored[["rmse", "bias"]], errors.agg([rmse, "mean"]), atol=1e-4
    )


def check_high_volume_day_state(spark, job, folder: Path, monkeypatch) -> dict:
    """Check a stream's result on 2,880 readings of one day, in a session that chose no state store."""
    times = [
        str(datetime(2021, 3, 1) + timedelta(minutes=minute)) for minute in range(1440)
    ]
    readings = [
        (at, times[at // 2], 1, at % 2, "cooker", float(at)) for at in range(2880)
    ]
    weather = [
        (at, time, "here", "temperature", str(at))
        for at, time in enumerate(times[::60])
    ]
    homes = [{"homeid": 1, "location": "here"}]
    inputs = write_tables(
        folder, {"readings": readings, "weather": weather, "homes": homes}
    )
    progress, stop = [], StreamingQuery.stop
    monkeypatch.setattr(
        StreamingQuery,
        "stop",
        lambda query: progress.extend(query.recentProgress) or stop(query),
    )
    with settings(spark, ROCKSDB_STATE_SETTINGS):
        for key in ROCKSDB_STATE_SETTINGS:
            spark.conf.unset(key)
        assert_tables_equal(job(spark, inputs.path), inputs.table(job.__name__))
    return json.loads(progress[0].json)["stateOperators"][0]


def test_the_reports_behind_the_load_are_kept_packed_and_on_disk(
    spark, tmp_path, monkeypatch
):
    state = check_high_volume_day_state(
        spark, summaries.stream_location_load, tmp_path, monkeypatch
    )
    assert state["numRowsTotal"] == 1 and "rocksdbSstFileSize" in state["customMetrics"]


def test_readings_and_temperatures_wait_in_bundles_and_on_disk(
    spark, tmp_path, monkeypatch
):
    state = check_high_volume_day_state(
        spark, enrichment.stream_match_weather, tmp_path, monkeypatch
    )
    # Two bundles for the day, one for the readings nearest to the next, and eight copies of the temperatures.
    assert (
        state["numRowsTotal"] == 11 and "rocksdbSstFileSize" in state["customMetrics"]
    )


def test_reports_that_are_resent_without_end_are_not_all_held():
    def bundle(number: int) -> pd.DataFrame:
        seconds = np.arange(10)
        ones = np.ones(10, dtype=int)
        lists = {
            "homeid": ones,
            "roomid": ones,
            "second": seconds,
            "row_id": 10 * number + seconds,
            "wh": 1.0 * ones,
        }
        return pd.DataFrame(
            {"type": ["cooker"], **{name: [column] for name, column in lists.items()}}
        )

    held = report_state.collect_incoming_reports(
        map(bundle, [*range(0, 500, 2), *range(499, 0, -2)]), {}
    )
    assert len(held["row_id"]) <= 30 and set(range(4990, 5000)) <= set(held["row_id"])


def test_the_load_is_the_same_if_a_day_reaches_its_state_in_many_pieces(spark, built):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert_tables_equal(
            summaries.stream_location_load(spark, built.path),
            built.table("stream_location_load"),
        )
