"""Test reading third-party CSV exports against Python's `csv` module. All test files are synthetic."""

import csv
import gzip
import io
import json
import random
from datetime import datetime

import pandas as pd
import pytest

from tests.support.compare import values
from tests.support.folders import write_tables
from tests.support.limits import TINY_LIMITS_CONF, settings
from tests.support.plans import shuffled_columns
from wattloom.functions.times import parse_time
from wattloom.operators.time_formats import infer_time_formats
from wattloom.plans.steps.values import parse_timestamp
from wattloom.schemas import TIME_COL
from wattloom.session import TIME_FORMAT_CONF
from wattloom.sources import csv_records
from wattloom.sources.csv_records import read_records
from wattloom.sources.inputs import InputError, read_input
from wattloom.sources.staging import create_df_from_rows, stage_columnar

# Raw CSV fields. The last few contain literal quotes that do not start a quoted field, which breaks naive quote counting.
RAW_FIELDS = [
    "",
    "é",
    '"x\ny"',
    '"\n\n"',
    '"a,""b"",\r\nc"',
    '""',
    '"\n1,2,3\n""\n"',
    '5" pipe',
    '"a"b"',
    ' "',
    "a\\",
]


def file_split_conf(n_bytes: int) -> dict[str, str]:
    size_conf = {
        "spark.sql.files.maxPartitionBytes": str(n_bytes),
        "spark.sql.files.openCostInBytes": "0",
    }
    return size_conf | {
        "spark.sql.files.maxPartitionNum": "8",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }


def generate_messy_csv(seed: int, n_records: int) -> str:
    rng = random.Random(seed)
    records = [
        ",".join(rng.choices(RAW_FIELDS, k=rng.randint(1, 3))) for _ in range(n_records)
    ]
    records.insert(
        n_records // 2, '"' + "a field that is longer than a split\n" * 40 + '",end'
    )
    return 'a,"b\nb",c' + "".join(
        rng.choice(["\n", "\r\n", "\n\n"]) + record for record in records
    )


def parse_reference_records(text: str) -> list[tuple]:
    return [
        (*fields, None, None)[:3]
        for fields in csv.reader(io.StringIO(text, newline=""))
        if fields
    ][1:]


@pytest.fixture
def staged(monkeypatch) -> list:
    """Capture the DataFrames staged by the reader: raw lines first, then parsed cells."""
    staged_dfs = []

    def spy_stage_columnar(df, **kwargs):
        staged_dfs.append(df)
        return stage_columnar(df, **kwargs)

    monkeypatch.setattr(csv_records, "stage_columnar", spy_stage_columnar)
    return staged_dfs


@pytest.mark.parametrize(
    "limits",
    [file_split_conf(11), file_split_conf(700) | TINY_LIMITS_CONF],
    ids=["tiny splits", "no broadcasts"],
)
def test_file_split_across_partitions_matches_reference_parser(
    spark, tmp_path, staged, limits
):
    text = generate_messy_csv(0, 300)
    (tmp_path / "export.csv").write_bytes(("\N{BYTE ORDER MARK}" + text).encode())
    with settings(spark, limits):
        records = read_records(spark, f"{tmp_path}/export.csv")
        assert staged[0].rdd.getNumPartitions() > 4
    assert records.names == ["a", "b\nb", "c"]
    assert sorted(values(records.cells)) == [
        (i, *fields) for i, fields in enumerate(parse_reference_records(text), 1)
    ]


def test_record_numbering_spans_compressed_and_empty_files(spark, tmp_path):
    first_csv = generate_messy_csv(1, 20)
    last_csv = generate_messy_csv(2, 20)
    contents = {
        "1.csv.gz": gzip.compress(first_csv.encode()),
        "2.csv": b"",
        "3.csv": b'\nA,"B\nb",C',
    }
    for name, content in (contents | {"4.csv": last_csv.encode()}).items():
        (tmp_path / name).write_bytes(content)
    with settings(spark, file_split_conf(200)):
        cells_df = read_records(spark, str(tmp_path)).cells
    expected = parse_reference_records(first_csv) + parse_reference_records(last_csv)
    assert sorted(values(cells_df)) == [
        (i, *fields) for i, fields in enumerate(expected, 1)
    ]


def test_supports_carriage_return_line_endings(spark, tmp_path):
    (tmp_path / "old 100%+.csv").write_bytes(b'a,b\r1,"x\ry"\r\r2,z\r')
    assert sorted(values(read_records(spark, str(tmp_path)).cells)) == [
        (1, "1", "x\ry"),
        (2, "2", "z"),
    ]


def test_single_line_records_are_not_shuffled(spark, tmp_path, staged):
    (tmp_path / "export.csv").write_text('a|b\n1,5|"x|y"\n2|\n')
    assert values(read_records(spark, str(tmp_path), "|").cells) == [
        (1, "1,5", "x|y"),
        (2, "2", ""),
    ]
    assert [shuffled_columns(df) for df in staged] == [[], []]


def test_only_records_crossing_partition_boundaries_are_shuffled(
    spark, tmp_path, staged
):
    text = "a,b,c\n" + "".join(
        f'{n},"one\ntwo\nthree {n}",end\r\n' for n in range(5000)
    )
    (tmp_path / "export.csv").write_bytes(text.encode())
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "10000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        cells_df = read_records(spark, str(tmp_path)).cells
    lines_df, within_partition_df, cross_partition_df = staged
    assert (
        shuffled_columns(lines_df) == shuffled_columns(within_partition_df) == []
        and 0 < cross_partition_df.count() < 100
    )
    assert sorted(values(cells_df)) == [
        (i, *fields) for i, fields in enumerate(parse_reference_records(text), 1)
    ]


@pytest.mark.parametrize("separator", [",", "\t"])
def test_skips_whitespace_lines_only_between_records(spark, tmp_path, separator):
    text = ' \na,b\n1,"x\n \t\ny"\n  \r\n\t\n2,z\n '.replace(",", separator)
    (tmp_path / "export.csv").write_bytes(text.encode())
    expected = pd.read_csv(
        io.StringIO(text), sep=separator, dtype=str, keep_default_na=False
    ).to_numpy()
    cells_df = read_records(spark, str(tmp_path), separator).cells
    assert sorted(values(cells_df)) == [
        (i, *fields) for i, fields in enumerate(expected, 1)
    ]


@pytest.mark.parametrize(("header", "place"), [("a,b\n", 1), ("", 0)])
def test_rejects_oversized_record_even_if_each_fragment_is_within_limit(
    spark, tmp_path, monkeypatch, header, place
):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 100)
    (tmp_path / "export.csv").write_text(
        header + '1,"stray\n' + "2,3\n" * 50 + '4,stray"\n'
    )
    with settings(spark, file_split_conf(40)), pytest.raises(
        InputError, match=f"record {place} of .* has over 100 bytes"
    ):
        read_records(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("texts", "complaint"),
    [
        (['a,b\n1,"open\n2,3\n'], "0.csv ends within a quoted field"),
        (["a,b\n1,2\n", "a,b\n1,2\n1,2,3\n"], "record 2 of .*1.csv has more fields"),
        (["a,b\n", "b,a\n"], "different headers"),
        (
            ['a,b\n1,"stray\n' + "2,3\n" * 50 + '4,stray"\n'],
            "record 1 of .* has over 100 bytes",
        ),
    ],
)
def test_rejects_malformed_files_with_error_location(
    spark, tmp_path, monkeypatch, texts, complaint
):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 100)
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.csv").write_text(text)
    with pytest.raises(InputError, match=complaint):
        read_records(spark, str(tmp_path))


def test_read_input_handles_multiline_fields_short_records_and_boolean_flags(
    spark, tmp_path
):
    header = f"{TIME_COL},homeid,roomid,type,total_consumption_wh,is_holiday\n"
    (tmp_path / "readings.csv").write_text(
        header + ',1,2,"x\ny",5,True\n,3\n,4,5,z,6,False\n'
    )
    assert sorted(values(read_input(spark, tmp_path, "readings", extra=True))) == [
        (1, None, 1, 2, "x\ny", 5.0, 1),
        (2, None, 3, None, None, None, None),
        (3, None, 4, 5, "z", 6.0, 0),
    ]


# The first timestamp falls in the spring DST gap of the session time zone.
SAMPLE_TIMESTAMPS = [
    datetime(2021, 3, 28, 1, 30, 5, 250_000),
    datetime(2022, 11, 2, 14, 7, 9),
    datetime(2021, 5, 6, 0, 0, 59),
]
TIMESTAMP_FORMATS = [
    "%Y/%m/%d %H:%M:%S",
    "%Y-%m-%d %H:%M:%S.%f",
    "%Y-%m-%d %H:%M:%S,%f123",
    "%Y-%m-%dT%H:%M:%S+01:00",
    "%Y-%m-%dT%H:%M:%S.%fZ",
    "%Y-%m-%d %H:%M:%S -0530",
    "%Y-%m-%d %H:%M UTC",
    "%Y-%m-%d",
    "%d.%m.%Y %H:%M",
    "%m/%d/%Y %I:%M:%S %p",
    "%-m/%-d/%Y %-H:%M",
    "%d-%m-%y",
    "%d-%b-%Y %H:%M",
    "%B %-d, %Y %-I:%M%p",
    "%Y%m%d",
    "%Y%m%dT%H%M%SZ",
    "%Y%m%d%H%M%S",
    "%a, %d %b %Y %H:%M:%S GMT",
    "%A, %B %-d, %Y %I:%M %p",
    "%a %b %e %H:%M:%S %Y",
    "%a %b %d %H:%M:%S +0000 %Y",
    "%a %d %b %H:%M:%S UTC %Y",
    "%d%b%Y",
    "%d%b%Y:%H:%M:%S",
    "%d/%b/%Y:%H:%M:%S +0100",
    "%Y-%m-%dT%H",
    "%Y-%m-%d %H",
    "%Y-%m-%d %-I %p",
    "%Y-%-m-%-d %-H:%-M:%-S",
    "%H:%M %m/%d/%Y",
    "%H:%M:%S.%f %d.%m.%Y",
    "%-I:%M %p, %d %B %Y",
    "%Y-%m",
    "%m/%Y",
    "%B %Y",
    " %Y-%m-%d %H:%M:%S",
    "%Y-%m-%d  %H:%M:%S ",
]


def test_infers_timestamp_formats_despite_invalid_values(spark):
    rows = [[ts.strftime(fmt) for fmt in TIMESTAMP_FORMATS] for ts in SAMPLE_TIMESTAMPS]
    invalid_rows = [
        [text] * len(TIMESTAMP_FORMATS)
        for text in (None, "", "soon", "99/99/2021", "1 Jan 99", "x" * 5000)
    ]
    df = create_df_from_rows(
        spark,
        rows + invalid_rows,
        ", ".join(f"c{i} string" for i in range(len(TIMESTAMP_FORMATS))),
    )
    formats = infer_time_formats(df, df.columns)
    parsed = values(
        df.select(
            *(
                parse_time(name, time_format=formats[name], fractions=True)
                for name in formats
            )
        )
    )
    strptime_formats = [
        fmt.replace("%-", "%").replace("%e", "%d") for fmt in TIMESTAMP_FORMATS
    ]
    assert parsed[: len(rows)] == [
        tuple(map(datetime.strptime, row, strptime_formats)) for row in rows
    ]
    assert not any(map(any, parsed[len(rows) :]))


def test_parsing_ordinal_and_uppercase_dates_matches_pandas(spark):
    rows = [
        (
            "March 1st, 2021",
            "22nd May 2021 10:00",
            "25MAR2021 10:00:00",
            "THU 25 MAR 2021",
        ),
        (
            "May 23rd, 2021",
            "4th June 2021 23:59",
            "01MAY2021 00:00:01",
            "SAT 01 MAY 2021",
        ),
    ]
    df = create_df_from_rows(spark, rows, "a string, b string, c string, d string")
    formats = infer_time_formats(df, df.columns)
    parsed = values(
        df.select(
            *(
                parse_time(name, time_format=pattern)
                for name, pattern in formats.items()
            )
        )
    )
    assert parsed == [tuple(map(pd.Timestamp, row)) for row in rows]


def test_numbers_and_codes_are_not_inferred_as_timestamps(spark):
    texts = [
        "1616666400",
        "12.2021",
        "10.11.123",
        "10:30",
        "3-4",
        "1st",
        "Monday",
        "2021-13",
        "1st/2nd/3rd",
    ]
    df = create_df_from_rows(
        spark, [texts], ", ".join(f"c{i} string" for i in range(len(texts)))
    )
    assert set(infer_time_formats(df, df.columns).values()) == {None}


def test_inference_resolves_day_month_order_by_range_and_prefers_strictest_pattern(
    spark,
):
    rows = [("01/02/2021", "01/02/2021", "2021-01-02 03:04:05", "12")] * 50 + [
        ("01/13/2021", None, None, None)
    ]
    df = create_df_from_rows(
        spark, rows, "settled string, open string, standard string, number string"
    )
    assert list(infer_time_formats(df, df.columns).values()) == [
        "MM/dd/yyyy",
        "dd/MM/yyyy",
        "yyyy-MM-dd HH:mm:ss",
        None,
    ]


@pytest.mark.parametrize(
    "text",
    ["2021/03/01 10:00:00", "2021-03-01 10:00:00.250", "2021-03-01T10:00:00+01:00"],
)
def test_job_infers_timestamp_format_when_configured(spark, tmp_path, text):
    folder = write_tables(tmp_path, {"readings": [{"row_id": 0, TIME_COL: text}]})
    with settings(spark, {TIME_FORMAT_CONF: "infer"}):
        assert values(parse_timestamp(spark, folder.path), TIME_COL) == [
            datetime(2021, 3, 1, 10)
        ]
