"""Test column expressions on hand-picked values."""

import math
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, expr, lit, size

from tests.support.compare import values
from tests.support.odd_rows import INVALID_TIMESTAMPS
from wattloom.functions import csv_text, household, numbers, physics, sql_text, times
from wattloom.sources.staging import create_df_from_rows


@pytest.fixture
def check(spark):
    """Return a helper that asserts a single-column function maps each key of `cases` to its value."""

    def assert_cases(column_fn, cases: dict, data_type: str = "string") -> None:
        df = create_df_from_rows(spark, [(case,) for case in cases], f"x {data_type}")
        assert (
            dict(zip(cases, values(df.select(column_fn(col("x")).alias("y")), "y")))
            == cases
        )

    return assert_cases


def test_parse_integer(check):
    check(numbers.parse_integer, {"7": 7, " +07 ": 7, "-9223372036854775808": -(2**63)})
    check(
        numbers.parse_integer,
        dict.fromkeys(["9223372036854775808", "7.0", "7\n", "\t7", "٧", "", "+", None]),
    )


@pytest.mark.parametrize(
    "parse",
    [
        numbers.parse_decimal,
        lambda _: expr(sql_text.finite_double_sql("x", is_text=True)),
    ],
)
def test_parse_decimal(check, parse):
    check(
        parse,
        {"12": 12.0, " -1.5 ": -1.5, "1e2": 100.0, ".5": 0.5, "5.": 5.0, "+1E-1": 0.1},
    )
    check(
        parse,
        dict.fromkeys(
            [
                "3+",
                "2nd",
                "1d",
                "7f",
                "NaN",
                "Infinity",
                "1e999",
                "1,5",
                ".",
                "1e",
                "0x1p3",
                None,
            ]
        ),
    )


def test_floor_at_zero_preserves_null(check):
    check(numbers.at_least_zero, {-3.0: 0.0, 2.5: 2.5, None: None}, "double")


def test_timestamp_parsing_requires_valid_date_and_exact_format(check):
    check(
        times.parse_time,
        dict.fromkeys(
            [*INVALID_TIMESTAMPS, "0000-01-01 00:00:00", "2100-02-29 00:00:00"]
        ),
    )
    check(times.parse_time, {"2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59)})
    check(times.parse_period_time, {"02/03/2021 04:05": datetime(2021, 3, 2, 4, 5)})
    check(
        times.parse_period_time,
        dict.fromkeys(
            ["31/04/2021 00:00", "2/3/2021 04:05", "2021-03-02 04:05:00", None]
        ),
    )


def test_strict_parsers_raise_on_invalid_input_but_allow_null(check):
    check(
        lambda text: times.parse_time(text, strict=True),
        {None: None, "2021-01-01 00:00:00": datetime(2021, 1, 1)},
    )
    check(
        lambda text: household.open_ended_count(text, strict=True),
        {None: None, "5+": 5},
    )
    for parser in (times.parse_time, household.open_ended_count):
        with pytest.raises(SparkRuntimeException, match="many"):
            check(lambda text: parser(text, strict=True), {"many": None})


@pytest.mark.parametrize("day", ["2021-03-28", "2021-10-31", "1969-12-30"])
def test_nearest_hour_rounds_half_to_even_across_dst_transitions(check, day):
    expected_hours = {
        "00:29:59": 0,
        "00:30:00": 0,
        "00:30:01": 1,
        "01:30:00": 2,
        "02:30:00": 2,
        "23:30:00": 24,
    }
    midnight_epoch_hour = (datetime.fromisoformat(day) - datetime(1970, 1, 1)).days * 24
    cases = {
        f"{day} {time_of_day}": midnight_epoch_hour + hour
        for time_of_day, hour in expected_hours.items()
    }
    check(lambda text: times.nearest_epoch_hour(times.parse_time(text)), cases)
    one_am = datetime.fromisoformat(f"{day} 01:00:00")
    check(
        lambda text: times.nearest_hour(times.parse_time(text)),
        {f"{day} 00:45:00": one_am},
    )
    check(
        lambda text: times.truncate_to_hour(times.parse_time(text)),
        {f"{day} 01:59:59": one_am},
    )


def test_calendar_and_cyclic_time_features(spark):
    df = create_df_from_rows(
        spark, [(datetime(2017, 12, 3, 6, 45),)], "t timestamp_ntz"
    )
    assert values(df.withColumns(times.calendar_parts("t")).drop("t")) == [(6, 12, 6)]
    assert values(df.withColumns(times.calendar_categories("t")).drop("t")) == [
        ("6", "12", "6")
    ]
    assert values(df.withColumns(times.cyclic_coordinates("t")).drop("t")) == [
        pytest.approx((1, 0, 0, 1), abs=1e-12)
    ]


def test_age_bands(check):
    common_cases = {
        "0-4": 2,
        "10-14": 12,
        "10-15": 12.5,
        "16-19": 17.5,
        "65-69": 67,
        " 65+ ": 70,
        " 30 - 34 ": 32,
    }
    common_cases |= dict.fromkeys(
        [None, "adult", "a-b", "1-2-3", "70+", "50-", "30–34"]
    )
    check(household.band_age, common_cases | {"40-44": 2, "95-99": 7, "aged 20-24": 22})
    check(
        lambda band: household.band_age(band, exact=True),
        common_cases | {"40-44": 42, "95-99": 97, "aged 20-24": None},
    )


def test_open_ended_counts(check):
    check(
        household.open_ended_count,
        {"5+": 5, " 3": 3, "1+0": 10, "1.5": None, "2-3": None, None: None},
    )


def test_physics_features(check):
    heat_losses = {5.0: 1200.0, 25.0: -400.0, None: 800.0}
    check(
        lambda outdoor_temp: physics.room_heat_loss(
            lit(80), physics.temperature_or_default(outdoor_temp)
        ),
        heat_losses,
        "double",
    )
    check(
        lambda hour: physics.active_residents(lit(3), hour),
        {6: 0, 7: 3, 22: 3, 23: 0, None: 0},
        "int",
    )
    check(physics.heating_degrees, {12.5: 7.5, 21.0: 0.0}, "double")


def test_csv_record_parsing(check):
    valid_cases = {
        "a,,b": ["a", "", "b"],
        '"a,b",""': ["a,b", ""],
        '"say ""hi""", x,': ['say "hi"', " x", ""],
        '""""': ['"'],
    }
    # These synthetic lines are intentionally malformed.
    check(
        csv_text.split_record,
        valid_cases | dict.fromkeys(['a,"b', 'a"b', '"a"b', ' "a"', '"a""']),
    )
    check(
        csv_text.null_if_missing,
        {"": None, "None": None, "none": "none", " NA": " NA", "Missing": "Missing"},
    )


def test_long_records_do_not_cause_stack_overflow(check):
    field_counts = {'"' + 'a""' * 200_000 + '",b': 2, '"a",' * 100_000: 100_001}
    check(lambda line: size(csv_text.split_record(line)), field_counts)


def test_sql_literals_round_trip(spark):
    text = 'it\'s \\ "${x}" `é` \U0001f3e0'
    doubles = [0.1 + 0.2, -1e-300, math.pi * 1e22]
    literals = (
        sql_text.text_literal(text),
        sql_text.double_array_literal(doubles),
        sql_text.double_literal(doubles[1]),
    )
    assert values(spark.range(1).selectExpr(*literals)) == [(text, doubles, doubles[1])]
