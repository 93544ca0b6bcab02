"""Tests for batch job recovery, idempotency and incremental processing."""

import json
import shutil

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_tables_equal, values
from tests.support.folders import make_arrow_table, write_tables
from tests.support.plans import count_scanned_rows
from tests.support.stops import Stopped, fail_on_publish
from wattloom.operators.current import CurrentReadings, split_arrival_batches
from wattloom.plans.maintenance.forecasts import refresh_stored_forecasts
from wattloom.plans.maintenance.readings import (
    refresh_daily_consumption,
    upsert_readings,
)
from wattloom.plans.maintenance.side_tables import (
    backfill_late_weather,
    merge_home_surveys,
)
from wattloom.schemas import DATASETS
from wattloom.sources.inputs import read_input
from wattloom.sources.versioned import VersionedTable


def snapshot_parquet_files(directory) -> set:
    return {
        (path, path.stat().st_mtime_ns)
        for path in directory.rglob("*.parquet")
        if "_drafts" not in path.parts
    }


def test_upsert_resumes_from_first_uncommitted_batch(spark, built, tmp_path):
    with fail_on_publish("00000002.json"), pytest.raises(Stopped):
        upsert_readings(spark, built.path, tmp_path)
    expected = built.table("upsert_readings")
    assert (
        0
        < VersionedTable(spark, f"{tmp_path}/current_readings").read().count()
        < expected.num_rows
    )
    assert_tables_equal(upsert_readings(spark, built.path, tmp_path), expected)


def test_current_readings_upsert_is_idempotent_and_order_independent(
    spark, built, tmp_path
):
    readings_df = read_input(spark, built.path, "readings")
    current = CurrentReadings(spark, str(tmp_path), "week")
    for bucket in (1, 0, 1):
        current.apply(readings_df.where(f"pmod(hash(row_id), 2) = {bucket}"))
    assert_tables_equal(current.read(), built.table("upsert_readings"))


def test_watermarked_batches_can_be_applied_out_of_order_and_replayed(
    spark, built, tmp_path
):
    batches = list(split_arrival_batches(read_input(spark, built.path, "readings"), 3))
    current = CurrentReadings(spark, str(tmp_path))
    for batch_df, watermark in [*reversed(batches), batches[1]]:
        current.apply(batch_df, watermark)
    assert_tables_equal(current.read(), built.table("upsert_readings"))
    assert current.table.mark == batches[-1][1]


def test_outlier_row_id_does_not_skew_batch_sizes(spark):
    df = spark.range(900).selectExpr(f"IF(id = 0, {2**63 - 1}, id) AS row_id")
    assert [
        batch_df.count() for batch_df, _ in split_arrival_batches(df, 3)
    ] == pytest.approx([300] * 3, abs=10)


def test_new_day_does_not_scan_readings_from_earlier_days(spark, tmp_path):
    current = CurrentReadings(spark, str(tmp_path))
    for day in range(1, 21):
        rows = [
            (
                100 * day + home_id,
                f"2021-01-{day:02} 10:00:00",
                home_id,
                1,
                "sockets",
                1.0,
            )
            for home_id in range(50)
        ]
        batch_df = spark.createDataFrame(make_arrow_table("readings", rows))
        current.apply(batch_df)
    assert (
        count_scanned_rows(current.on_days_of(batch_df)) == 50
        and current.read().count() == 1000
    )
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        < 2500
    )


def test_late_correction_writes_only_affected_day(spark, tmp_path):
    days = ["2021-01-05", "2021-01-06", "2021-02-05"]
    readings = [
        (row_id, f"{day} 10:00:00", 1, 1, "sockets", 90.0)
        for row_id, day in enumerate(days)
    ]
    refresh_daily_consumption(
        spark,
        write_tables(tmp_path / "before", {"readings": readings}).path,
        tmp_path / "out",
    )
    paths_before = VersionedTable(spark, f"{tmp_path}/out/daily_consumption").folders()

    correction = (3, "2021-01-05 10:00:00", 1, 1, "sockets", 4.0)
    corrected_inputs = write_tables(
        tmp_path / "after", {"readings": [*readings, correction]}
    )
    for _ in range(2):
        refreshed_df = refresh_daily_consumption(
            spark, corrected_inputs.path, tmp_path / "out"
        )
        assert_tables_equal(
            refreshed_df, corrected_inputs.table("refresh_daily_consumption")
        )
    (new_path,) = set(
        VersionedTable(spark, f"{tmp_path}/out/daily_consumption").folders()
    ) ^ set(paths_before)
    assert new_path.endswith("month=2021-01-01") and values(
        spark.read.parquet(new_path), "total_wh"
    ) == [4.0]


def test_merge_home_surveys_is_idempotent(spark, built, tmp_path):
    merged = built.table("merge_home_surveys")
    assert set(merged["action"].to_pylist()) == {"inserted", "updated", "unchanged"}
    inputs = write_tables(
        tmp_path, {"homes": merged.to_pylist(), **built.rows("csv_lines")}
    )
    rerun_df = merge_home_surveys(spark, inputs.path)
    assert_tables_equal(
        rerun_df.where("action = 'unchanged'").drop("action"),
        merged.drop_columns("action"),
    )


def test_backfill_late_weather_is_idempotent(spark, built, tmp_path):
    snapshots = []
    for _ in range(2):
        assert_tables_equal(
            backfill_late_weather(spark, built.path, tmp_path),
            built.table("backfill_late_weather"),
        )
        snapshots.append(
            sorted(VersionedTable(spark, f"{tmp_path}/hourly_weather").read().collect())
        )
    assert snapshots[0] == snapshots[1]


@pytest.mark.parametrize("order", [("homes", "weather"), ("weather", "homes")])
def test_refresh_rescores_only_affected_rows_with_saved_model(spark, tmp_path, order):
    """Home 1 gains a resident, and one hour's temperature arrives late for both homes."""
    timestamps = [f"2021-01-01 0{hour}:00:00" for hour in range(5)]
    reports = [
        (10 * home_id + hour, timestamps[hour], home_id, home_id, "sockets")
        for home_id in (1, 2)
        for hour in range(5)
    ]
    tables = dict.fromkeys(DATASETS, []) | {
        "readings": [
            (*report, 100.0 * report[2] + 30 * (report[0] % 2)) for report in reports
        ],
        "scoring_rows": [(*report, None) for report in reports],
        "homes": [
            {"homeid": home_id, "location": "A", "residents": home_id}
            for home_id in (1, 2)
        ],
        "weather": [
            (hour, timestamps[hour], "A", "temperature", str(80 * (hour % 2)))
            for hour in range(4)
        ],
    }
    late_weather_lines = (f"{ts},A,temperature,250" for ts in timestamps[3:])
    csv_files = {"homes": ["homeid,location,residents", "1,A,2", "2,A,2"]}
    csv_files["weather"] = [
        "date_hour,locationid,weather_type,value",
        *late_weather_lines,
    ]
    for run_idx, delivered_files in enumerate([order[:1], order, order]):
        lines = [
            (name, line_no, name, line)
            for name in delivered_files
            for line_no, line in enumerate(csv_files[name], 1)
        ]
        inputs = write_tables(
            tmp_path / str(run_idx),
            tables | {"csv_lines": lines} | ({"readings": []} if run_idx else {}),
        )
        forecasts_df = refresh_stored_forecasts(spark, inputs.path, tmp_path / "out")

    reports = sorted((tmp_path / "out" / "reports").glob("refresh-*.json"))
    assert [json.loads(report.read_text())["n_rescored"] for report in reports] in (
        [5, 2, 0],
        [2, 5, 0],
    )
    weights = json.loads((tmp_path / "out" / "model" / "weights.json").read_text())[
        "numeric"
    ]
    for row in forecasts_df.collect():
        assert (row.home_changed, row.weather_changed) == (
            row.id < 20,
            row.id % 10 == 4,
        )
        delta = (
            row.home_changed * weights["residents"]
            + row.weather_changed * (25 - 10) * weights["temperature"]
        )
        assert row.predicted == pytest.approx(row.predicted_before + delta)
    assert forecasts_df.count() == 10
