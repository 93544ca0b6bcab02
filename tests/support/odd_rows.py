"""Small input tables covering data quality edge cases. All data, including the malformed CSV lines, is synthetic."""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import datetime, timedelta

from pyspark.sql.types import DoubleType, StringType

from wattloom.schemas import DATASETS, REQUEST_SCHEMA, SCHEMAS, get_delivery_schema

# The period spans a month boundary and the UK daylight saving gap on 28 March.
START = datetime(2021, 3, 26)
N_HOURS = 10 * 24
N_HOMES = 48
LOCATIONS = [
    "Northwick",
    "Northwick",
    "Northwick",
    "St. Ann's, Vær",
    "northwick",
    "Dryford",
    None,
]
# The last two values sort in opposite orders by code point and by UTF-16 code unit.
LEVELS = [
    "a",
    "A",
    "a ",
    "",
    "1",
    "10",
    "2",
    "3+",
    " 1e1 ",
    "nan",
    'say "x", `y`.z\\',
    None,
    "～",
    "\U0001f3e0",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2021-02-30 08:00:00",
    "2021-03-27 24:00:00",
    "2021-03-27 10:00:60",
    "2021-3-27 1:00:00",
    "2021-03-27T10:00:00",
    " 2021-03-27 10:00:00",
    "2021-03-27 10:00:00\n",
    "2021-03-27 10:00:00.5",
    "2021-03-27",
]
NUMERIC_STRINGS = [
    None,
    "",
    "12d",
    "7f",
    "NaN",
    "Infinity",
    "1,5",
    "1e999",
    "0x10",
    " 55 ",
    "+40",
    "1e2",
    ".5",
    "53.",
    "-0",
]
AGE_BANDS = [
    "0-4",
    "40-44",
    "95-99",
    "10-14",
    "65+",
    "70+",
    " 30 - 34 ",
    "aged 20-24",
    "1-2-3",
    "50-",
    "30–34",
    None,
]
CIRCUITS = ["sockets", "space_heat", "lighting"]


def _format_timestamp(timestamp: datetime) -> str:
    return f"{timestamp:%Y-%m-%d %H:%M:%S}"


def _random_row(rng: random.Random, table: str, **overrides) -> dict:
    """Build a row from `overrides`, sampling the remaining columns from a small pool of values per data type."""
    pools = {
        StringType: LEVELS[rng.randrange(2) * 7 :][:7],
        DoubleType: [0.0, 1.0, 1.0, None, math.nan, math.inf],
    }
    return {
        f.name: rng.choice(pools.get(type(f.dataType), [0, 1, 1, 2, -1, None]))
        for f in SCHEMAS[table]
    } | overrides


def _generate_dwellings(rng: random.Random) -> dict[str, list]:
    tables = {
        name: []
        for name in ("homes", "rooms", "persons", "appliances", "other_appliances")
    }

    def add_row(table: str, **overrides) -> None:
        tables[table].append(
            _random_row(
                rng, table, **{SCHEMAS[table].names[0]: len(tables[table])} | overrides
            )
        )

    for home in [*range(1, N_HOMES + 3), None]:
        if home and home <= N_HOMES:
            start_time = f"{START + timedelta(minutes=97 * home):%d/%m/%Y %H:%M}"
            add_row(
                "homes",
                homeid=home,
                location=LOCATIONS[home % 7],
                hometype=["flat", "house", "Flat", None][home % 9 % 4],
                residents=rng.choice([1, 2, 3, None]),
                starttime=rng.choice([start_time] * 9 + [None, "1/3/2021 09:00"]),
                endtime=rng.choice(
                    ["03/04/2021 12:30"] * 7
                    + ["01/01/2020 00:00", "31/04/2021 00:00", None]
                ),
                outdoor_space=rng.choice(["garden", "none"]),
            )
        for room in range(3):
            area = rng.choice([0, 45, 80, 80, 135, 210, 301, None])
            room_type = rng.choice(["lounge", "Lounge", "kitchen", "hall", None])
            add_row(
                "rooms",
                roomid=10 * (home or 0) + room,
                homeid=home,
                type=room_type,
                floorarea=area,
                height=240,
            )
        for _ in range(rng.randrange(4)):
            add_row("persons", homeid=home, ageband=rng.choice(AGE_BANDS))
        for _ in range(rng.randrange(9)):
            add_row(
                "appliances",
                homeid=home,
                roomid=rng.choice([10 * (home or 0)] * 5 + [11, None]),
                powertype=rng.choice(["electric"] * 5 + ["Electric", "gas", None]),
                number=rng.choice([1, 1, 2, 0, None]),
                appliancetype=rng.choice(
                    ["fridge", "Fridge", "kettle", "oven", "fan `2`.x", None]
                ),
            )
        for _ in range(rng.randrange(3)):
            add_row(
                "other_appliances",
                homeid=home,
                number=rng.choice(["1", "5+", " 2", "+3+", "-1", "1.5", "few", None]),
            )
    tables["homes"][-1]["hometype"] = "barge"
    return tables


def _temperature(hour: int) -> float:
    return 11 + 9 * math.sin(hour / 17) + 4 * math.sin(hour * math.tau / 24)


def _weather(rng: random.Random) -> list[tuple]:
    rows = []
    for location in ("Northwick", "St. Ann's, Vær", "Elsewhere"):
        for hour in range(3, N_HOURS):
            values = {
                "temperature": round(10 * _temperature(hour)),
                "humidity": rng.randrange(900),
            }
            values |= {"winddirection": 90}
            values |= {
                "windspeed": rng.randrange(3) * 70,
                "conditions": rng.choice(["rain, heavy", "fog", "5"]),
            }
            for metric, value in values.items():
                if (
                    rng.random() < 0.1
                    or hour in range(60, 66)
                    or hour in range(100, 107)
                ):
                    continue
                timestamp = START + timedelta(hours=hour)
                rows.append(
                    (_format_timestamp(timestamp), location, metric, str(value))
                )
                if rng.random() < 0.15:
                    raw_time = rng.choice(
                        [_format_timestamp(timestamp)] * 6
                        + [_format_timestamp(timestamp + timedelta(minutes=20))] * 3
                        + INVALID_TIMESTAMPS[:4]
                    )
                    dirty_key = (
                        raw_time,
                        rng.choice([location] * 8 + [None]),
                        rng.choice([metric] * 8 + ["Temperature", None]),
                    )
                    rows.insert(
                        rng.randrange(len(rows) + 20),
                        (*dirty_key, rng.choice(NUMERIC_STRINGS)),
                    )
    return [(3 * i - 50, *row) for i, row in enumerate(rows)]


def _generate_weather_reports(rng: random.Random) -> list[tuple]:
    readings = []
    for home in [*range(1, 23), N_HOMES + 1]:
        start_hour = rng.randrange(N_HOURS - 75)
        for room, circuit in enumerate(CIRCUITS[: 2 + (home % 5 == 0)]):
            for hour in range(start_hour, start_hour + rng.choice([20, 75, 75, 75])):
                if rng.random() < 0.03 or (
                    home % 4 == 0 and hour - start_hour in range(30, 32 + home % 3)
                ):
                    continue
                heating_load = (
                    (circuit == "space_heat")
                    * home
                    * max(0, 12 + home % 7 - _temperature(hour))
                )
                value = round(
                    heating_load
                    + 20
                    + 60 * ((hour + home % 4 * 5) % 24 > 15)
                    + rng.expovariate(0.05),
                    2,
                )
                if home % 3 == 0 and hour - start_hour in range(5, 10 + home * 2):
                    value = [0.0, 77.7][home % 2]
                timestamp = START + timedelta(hours=hour, minutes=[0, 30, 41][home % 3])
                readings.append((timestamp, home, 10 * home + room, circuit, value))
    # Simulate data skew: one meter accounts for a third of all rows.
    for _ in range(len(readings) // 2):
        value = rng.choice([5.0] * 8 + [round(rng.uniform(0, 650), 2)] * 3)
        readings.append(
            (
                START + timedelta(seconds=rng.randrange(N_HOURS * 3600)),
                1,
                10,
                "sockets",
                value,
            )
        )
    return [
        (_format_timestamp(timestamp), *rest) for timestamp, *rest in sorted(readings)
    ]


def _add_late_duplicates(rng: random.Random, readings: list[tuple]) -> list[tuple]:
    """Add late-arriving duplicates of some rows, most of them with one field changed."""
    dirty_values = [
        [
            *INVALID_TIMESTAMPS,
            "2000-01-01 00:30:00",
            "1969-12-31 22:30:00",
            "1969-12-31 23:59:59",
        ],
        [None, 2, 9999],
        [None, 21, 9999],
        [None, "Sockets", "sockets ", "12", ""],
        [None, math.nan, math.inf, -math.inf, -35.5, -0.0, 4200.25, 510.0, 31.0],
    ]
    rows = list(readings)
    for row in rng.sample(readings, len(readings) // 9):
        duplicate = list(row)
        field_index = rng.choice([0, 1, 2, 3, 4, 4, None])
        if field_index is not None:
            duplicate[field_index] = rng.choice(dirty_values[field_index])
        rows.insert(rng.randrange(len(rows)), tuple(duplicate))
    return rows + [readings[100]] * 40


def _format_csv_line(fields, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _generate_csv_lines(rng: random.Random, tables: dict[str, list]) -> list[tuple]:
    def maybe_corrupt(line: str) -> str | None:
        truncated = line[: rng.randrange(len(line) + 1)]
        return rng.choice(
            [line] * 14
            + [
                truncated,
                truncated,
                line + ",extra",
                line + ',"open',
                'a"b,' + line,
                "",
                None,
            ]
        )

    def sample_records(dataset: str) -> list[dict]:
        sampled = rng.choices(tables[dataset], k=150 if dataset == "weather" else 14)
        rows = [
            (
                dict(row)
                if isinstance(row, dict)
                else dict(zip(SCHEMAS[dataset].names, row))
            )
            for row in sampled
        ]
        for row in rows:
            if dataset == "weather":
                row["date_hour"] = _format_timestamp(
                    START + timedelta(hours=rng.randrange(55, 110))
                )
            if dataset == "homes" and rng.random() < 0.3:
                row["homeid"] += 1000
            if rng.random() < 0.4:
                row[rng.choice(list(row))] = rng.choice(
                    ["N/A", "None", "none", " 7 ", "7.0", "9" * 20, *NUMERIC_STRINGS]
                )
        return rows

    files = {}
    for dataset in (name for name in DATASETS if name != "persons"):
        columns = get_delivery_schema(dataset).names
        for file_index, header in enumerate(
            [columns, [*reversed(columns), "remark", columns[1]], columns[:-1], columns]
        ):
            quoting = csv.QUOTE_ALL if file_index == 1 else csv.QUOTE_MINIMAL
            records = (
                [row.get(name, "x" * 3000) for name in header]
                for row in sample_records(dataset)
            )
            lines = [
                maybe_corrupt(_format_csv_line(record, quoting)) for record in records
            ]
            files[dataset, file_index] = [
                (
                    _format_csv_line(header, quoting)
                    if file_index < 3
                    else rng.choice([None, '"broken'])
                ),
                *lines,
            ]
    requests = (
        [row[name] for name in REQUEST_SCHEMA.names]
        for _ in range(6)
        for row in sample_records("scoring_rows")
    )
    files["requests", 0] = [
        maybe_corrupt(_format_csv_line(record)) for record in requests
    ]
    files["notes", 0] = ["a,A,,b", "1,2.5,3", "2,NA,x,"]
    lines = [
        (f"{name}_{file_index}.csv", line_no, name, line)
        for (name, file_index), file_lines in files.items()
        for line_no, line in enumerate(file_lines, 1)
    ]
    return lines + [line for line in lines if line[0].endswith("_0.csv")]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    tables = _generate_dwellings(rng)
    readings = _generate_weather_reports(rng)
    tables["weather"] = _weather(rng)
    tables["readings"] = [
        (11 * i - 9000 + 2**40 * (i > 4000), *row)
        for i, row in enumerate(_add_late_duplicates(rng, readings))
    ]
    unseen_requests = [
        ("2021-05-02 09:00:00", N_HOMES, 10 * N_HOMES, "car"),
        ("2021-03-28 01:30:00", 30, 301, "sockets"),
    ]
    requests = _add_late_duplicates(rng, rng.sample(readings, 400)) + unseen_requests
    tables["scoring_rows"] = [
        (50 * i, *row[:4], rng.choice([-1.0, None])) for i, row in enumerate(requests)
    ]
    return tables | {"csv_lines": _generate_csv_lines(rng, tables)}
