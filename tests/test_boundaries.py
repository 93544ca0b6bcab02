"""Boundary-condition tests for reports, using small inputs and hand-computed expected results."""

import json
from datetime import date, datetime, timedelta

import pandas as pd
import pytest

from tests.support.compare import values
from tests.support.folders import write_tables
from wattloom.catalog import jobs
from wattloom.schemas import DATASETS

START = datetime(2021, 1, 1)


def at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def make_reading(
    hours: float | str,
    wh: float | None = 1.0,
    home: int = 1,
    room: int = 1,
    kind: str = "sockets",
) -> tuple:
    return hours if isinstance(hours, str) else str(at(hours)), home, room, kind, wh


def observed(
    hours: float | str, value: object, location: str = "A", metric: str = "temperature"
) -> tuple:
    return (
        hours if isinstance(hours, str) else str(at(hours)),
        location,
        metric,
        str(value),
    )


@pytest.fixture
def run(spark, tmp_path):
    """Return a job runner that assigns sequential row IDs. By default, homes 1 and 2 are in location A and 3 in B."""

    def run_job(
        name: str, readings=(), weather=(), output: bool = False, **tables
    ) -> set:
        homes = [
            {"homeid": home, "location": location}
            for home, location in enumerate("AAB", 1)
        ]
        fact_tables = {"readings": readings, "weather": weather}
        fact_tables = {
            table: [(row_id, *row) for row_id, row in enumerate(rows)]
            for table, rows in fact_tables.items()
        }
        folder = write_tables(
            tmp_path,
            dict.fromkeys(DATASETS, []) | {"homes": homes} | fact_tables | tables,
        )
        rows = values(
            jobs()[name](spark, folder.path, *[tmp_path / "out"] * output).drop(
                "indicators"
            )
        )
        return {
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in rows
        }

    return run_job


def test_stuck_run_requires_six_valid_deduplicated_nonzero_readings(run):
    across_days = [
        *(make_reading(hours, 7.0) for hours in (22, 23, 24, 25, 200, 201)),
        make_reading(100, None),
    ]
    corrected = [
        *(make_reading(hours, 7.0, room=2) for hours in range(6)),
        make_reading(5, 8.0, room=2),
    ]
    idle = [make_reading(hours, 0.0, room=3) for hours in range(9)]
    assert run("stuck_meter_runs", across_days + corrected + idle) == {
        (1, 1, "sockets", at(22), at(201), 6, 7)
    }


def test_rolling_window_excludes_readings_exactly_one_day_old(run):
    readings = [
        make_reading(0, 1.0),
        make_reading(1 / 3600, 10.0),
        make_reading(24, 100.0),
        make_reading(24, -1000.0, room=2),
    ]
    actual = {
        (row_id, n, wh)
        for row_id, _, _, n, wh in run("rolling_day_consumption", readings)
    }
    assert actual == {(0, 1, 1), (1, 2, 11), (2, 3, -890), (3, 3, -890)}


def test_peak_hours_break_ties_by_earliest_hour_and_lowest_home_id(run):
    readings = [
        make_reading(0, 1.0),
        make_reading(1.5, 2.0, home=2),
        make_reading(1, 2.0),
        make_reading(2, 4.0004),
    ]
    readings += [make_reading(3, 9.0, home=2), make_reading(4, 99.0, home=99)]
    peaks = {row[2:] for row in run("location_peak_hours", readings)}
    assert peaks == {
        (1, at(3), 9, 1, 2, 9),
        (2, at(1), 4, 2, 1, 2),
        (3, at(2), 4, 1, 1, 4),
    }


def test_standby_load_is_third_lowest_of_24_hours(run):
    readings = [
        make_reading(hours, float(hours), home)
        for home in (1, 2)
        for hours in range(25 - home)
    ]
    assert run("standby_load", readings) == {(1, 24, 2, 14.5, 5.5)}


def test_rollup_distinguishes_null_location_from_subtotal(run):
    rooms = [{"homeid": 1, "roomid": 1, "type": "hall"}]
    month = date(2021, 1, 1)
    assert run(
        "consumption_rollup",
        [make_reading(0, 1.0), make_reading(1, 2.0), make_reading(0, 8.0, home=99)],
        rooms=rooms,
    ) == {
        (3, month, "A", "hall", 1, 2, 3),
        (3, month, None, None, 1, 1, 8),
        (2, month, "A", None, 1, 2, 3),
        (2, month, None, None, 1, 1, 8),
        (1, month, None, None, 2, 3, 11),
        (0, None, None, None, 2, 3, 11),
    }


def test_monitoring_period_bounds_are_inclusive(run):
    bounds = "01/01/2021 00:30", "01/01/2021 03:00"
    periods = {1: bounds, 2: bounds, 3: bounds[::-1]}
    homes = [
        {"homeid": home, "starttime": start, "endtime": end}
        for home, (start, end) in periods.items()
    ]
    actual = run(
        "monitoring_completeness",
        [make_reading(hours) for hours in (0.25, 0.5, 0.75, 3, 3.25, 3.25)],
        homes=homes,
    )
    assert actual == {(1, 4, 2, 0.5, 3), (2, 4, 0, 0, 0), (3, None, None, None, None)}


def test_interpolates_gaps_of_at_most_six_hours(run):
    weather = [observed(0, 0), observed(7, 70), observed(10.5, 1), observed(15, 0)]
    actual = run("interpolate_weather_gaps", weather=weather)
    assert actual == {
        *(("A", at(hours), hours, 0 < hours < 7) for hours in range(8)),
        ("A", at(15), 0, False),
    }


def test_weather_is_forward_filled_in_time_order_within_location(run):
    readings = [
        make_reading(50),
        make_reading(1.5),
        make_reading(0.5),
        make_reading(60, home=3),
        make_reading("junk"),
    ]
    filled = {
        (row[0], row[3], row[6])
        for row in run("fill_weather_by_location", readings, [observed(2, 55)])
    }
    assert filled == {
        (0, 5.5, 1),
        (1, 5.5, 0),
        (2, None, 0),
        (3, None, 0),
        (4, None, 0),
    }


def test_coverage_counts_temperature_filled_from_another_location(run):
    readings = [
        make_reading(0, home=3),
        make_reading(0),
        make_reading(9),
        make_reading(0, home=3),
        make_reading("junk", home=99),
    ]
    dimension_tables = {
        "rooms": [{"homeid": 1, "roomid": 1}],
        "persons": [{"homeid": 1, "personid": 1}],
    }
    assert run(
        "enrichment_coverage", readings, [observed(0, 10)], **dimension_tables
    ) == {
        ("train", "A", 2, 0, 0, 0, 0, 1, 0),
        ("train", "B", 2, 0, 0, 2, 2, 2, 1),
        ("train", None, 1, 1, 1, 1, 1, 1, 1),
    }


def test_weather_conflicts_compare_raw_strings(run):
    pairs = [("53", "53"), ("53", "53.0"), ("n/a", "7"), ("n/a", "?")]
    weather = [
        observed(hours, text) for hours, pair in enumerate(pairs) for text in pair
    ]
    actual = run("weather_conflicts", weather=weather)
    assert {row[5:] for row in actual} == {
        ("53", "53.0", False),
        ("n/a", "7", True),
        ("n/a", "?", False),
    }


def test_infers_most_common_time_format_and_breaks_ties_by_format_order(run, tmp_path):
    readings = [
        make_reading("2021-01-01T05:00:00"),
        make_reading("2021-01-01T06:00:00"),
        make_reading(7),
    ]
    homes = [
        {"homeid": 1, "starttime": "02/01/2021 00:00", "endtime": "01/13/2021 00:00"}
    ]
    persons = [{"personid": 1, "startdate": " 2021-01-01"}]
    assert {
        row[1:]
        for row in run(
            "parse_inferred_times", readings, homes=homes, persons=persons, output=True
        )
    } == {
        *(
            ("timestamp_local", row_id, "yyyy-MM-ddTHH:mm:ss", time)
            for row_id, time in enumerate([at(5), at(6), None])
        ),
        ("starttime", 1, "dd/MM/yyyy HH:mm", at(24)),
        ("endtime", 1, "MM/dd/yyyy HH:mm", at(12 * 24)),
        ("startdate", 1, None, None),
    }
    assert sorted(pd.read_parquet(tmp_path / "out" / "misfits")["text"]) == [
        " 2021-01-01",
        str(at(7)),
    ]


def test_strict_check_skips_unused_weather_and_flags_null_appliance_count(run):
    weather = [observed(0, 1), observed("junk", 1, metric="winddirection")]
    appliances = [
        (i, 1, "fan", number) for i, number in enumerate([" 5+ ", None, "1.5"])
    ]
    readings = [
        make_reading(0),
        (None, 1, 1, "sockets", 1.0),
        make_reading("noon"),
        make_reading("2021-02-30 00:00:00"),
    ]
    assert run(
        "strict_input_check", readings, weather, other_appliances=appliances
    ) == {
        ("readings", "timestamp_local", 3, 2, 2, "noon", False),
        ("scoring_rows", "timestamp_local", 0, 0, None, None, True),
        ("weather", "date_hour", 1, 0, None, None, True),
        ("other_appliances", "number", 3, 2, 1, None, False),
    }


def test_loads_every_csv_column_with_inferred_type(run, tmp_path):
    files = {
        "a": ["id,ID,line_no,id", "1, x,2,9", '2,"open', "3,4,5,6,7"],
        "b": ["line_no,a'.`b", "NA,.5"],
    }
    lines = [
        (name, line_no, "homes", line)
        for name, file_lines in files.items()
        for line_no, line in enumerate(file_lines, 1)
    ]
    cells = {
        (row[1], row[3]): row[4:]
        for row in run("load_inferred_tables", csv_lines=lines, output=True)
    }
    populated_cells = {
        ("a", "id"): (1, None, None),
        ("a", "ID"): (None, None, " x"),
        ("a", "line_no"): (2, None, None),
    }
    null_cells = {
        (file, name): (None,) * 3
        for file in files
        for name in ("id", "ID", "line_no", "a'.`b")
    }
    assert cells == null_cells | populated_cells | {("b", "a'.`b"): (None, 0.5, None)}
    assert sorted(pd.read_parquet(tmp_path / "out" / "rejected")["reason"]) == [
        "bad_quoting",
        "too_many_fields",
    ]


def test_quarantines_surveys_without_home_id(run, tmp_path):
    lines = [
        ("a.csv", line_no, "homes", line)
        for line_no, line in enumerate(["homeid,location", ",Nowhere", "7,C"], 1)
    ]
    assert len(run("merge_home_surveys", csv_lines=lines, output=True)) == 4
    assert list(pd.read_parquet(tmp_path / "out" / "without_homeid")["location"]) == [
        "Nowhere"
    ]


def test_level_shift_reports_shares_for_null_and_single_split_levels(run):
    requests = [
        (1, *make_reading("soon", None, kind="Sockets")),
        (2, *make_reading(0, None)),
    ]
    readings = [
        make_reading(0),
        make_reading(0),
        make_reading(0.99, home=9, kind="cooker"),
    ]
    actual = run("scoring_level_shift", readings, scoring_rows=requests)
    assert {row[1:] for row in actual if row[0] in ("type", "hour")} == {
        ("sockets", 2, 1, 0.666667, 0.5, False),
        ("cooker", 1, 0, 0.333333, 0, False),
        ("Sockets", 0, 1, 0, 0.5, True),
        ("0", 3, 1, 1, 0.5, False),
        (None, 0, 1, 0, 0.5, True),
    }


def test_feature_statistics_use_labelled_rows_after_imputation(run):
    readings = [make_reading(0, 10.0), make_reading(8, 30.0), make_reading(9, None)]
    actual = {
        row[0]: row[1:]
        for row in run("feature_statistics", readings, [observed(8, 40)])
    }
    assert len(actual) == 44 and actual["homeid"] == (2, 1, 0, 1, 1, None)
    assert actual["hour"] == (1, 4, 4, 0, 8, 1) and actual["temperature"] == (
        2,
        7,
        3,
        4,
        10,
        -1,
    )


def test_baseline_uses_same_hour_from_latest_prior_day(run):
    readings = [
        make_reading(5, 1.0),
        make_reading(29.5, 2.0),
        make_reading(29.5, -3.0),
        make_reading(30, 4.0),
        make_reading(53, 5.0),
    ]
    requests = [
        (row_id, *make_reading(hours, None))
        for row_id, hours in enumerate([53.9, 29, 5.5, "soon"])
    ]
    assert run("same_hour_baseline", readings, scoring_rows=requests) == {
        (0, 2, at(29.5), 0),
        (1, 0, at(5), 1),
        (2, None, None, None),
        (3, None, None, None),
    }


def test_wrong_or_null_resident_count_is_a_mismatch(run):
    homes = [
        {"homeid": home, "residents": declared}
        for home, declared in enumerate([2, 3, None, 0], 1)
    ]
    persons = [
        {"personid": person_id, "homeid": home}
        for person_id, home in enumerate([1, 1, 2, 9, None])
    ]
    actual = run(
        "resident_count_mismatches",
        [make_reading("soon", None, home=2)] * 2,
        homes=homes,
        persons=persons,
    )
    assert actual == {(2, 3, 1, -2, 2), (3, None, 0, None, 0)}


def test_dominant_home_threshold_is_one_percent_of_readings_with_home_id(run):
    homes = [1] * 982 + [2] * 10 + [3] * 8 + [None] * 500
    assert run("dominant_homes", [make_reading(0, home=home) for home in homes]) == {
        (1, 982, 1000),
        (2, 10, 1000),
    }


def test_weekly_profile_keeps_duplicates_and_interpolates_median(run):
    friday_readings = [
        make_reading(0, 1.0),
        make_reading(0, 2.0),
        make_reading(0.9, -4.0, home=9),
        make_reading(168, 9.0),
    ]
    assert run(
        "weekly_load_profiles",
        [*friday_readings, make_reading(73, 5.0), make_reading(0, None)],
    ) == {
        (None, "sockets", 4, 0, 4, 2, 2, 1.5),
        (None, "sockets", 0, 1, 1, 1, 5, 5),
    }


def test_intensity_is_per_metered_hour_and_weights_rooms_equally(run):
    rooms = [
        {"homeid": 1, "roomid": room_id, "type": "hall", "floorarea": area}
        for room_id, area in enumerate([10, 20, 5, 0], 1)
    ]
    first_room_readings = [
        make_reading(0, 999.0),
        make_reading(0, 10.0),
        make_reading(0.5, 20.0, kind="cooker"),
        make_reading(1, 30.0),
    ]
    other_readings = [
        make_reading(0, 20.0, room=2),
        make_reading(0, 55.0, room=3),
        make_reading(0, 7.0, room=4),
        make_reading(0, 7.0, home=2),
    ]
    assert run(
        "room_energy_intensity", first_room_readings + other_readings, rooms=rooms
    ) == {(None, "hall", 3, 5, 3)}


def test_temperatures_are_floored_and_activity_uses_unrounded_hour(run):
    readings = [
        make_reading(6.6, 10.0),
        make_reading(7, 20.0),
        make_reading(7.4, 40.0),
        make_reading(7.5, 5.0),
        make_reading(12, 99.0),
    ]
    assert run(
        "temperature_response", readings, [observed(7, -1), observed(8, 30)]
    ) == {
        ("sockets", 0, -1, 1, 10, 0),
        ("sockets", 1, -1, 2, 30, 10),
        ("sockets", 1, 3, 1, 5, 0),
    }


def test_degree_days_ignore_warm_hours_and_reset_each_year(run):
    weather = [
        observed(-1, 100),
        observed(0, 160),
        observed(1, 260),
        observed(1.5, 0),
        observed(72, 170),
    ]
    assert run("heating_degree_days", weather=weather) == {
        ("A", date(2020, 12, 31), 1, 10, 10, 10, 10, 10),
        ("A", date(2021, 1, 1), 2, 16, 21, 26, 2, 2),
        ("A", date(2021, 1, 4), 1, 17, 17, 17, 3, 5),
    }
