"""Tests for reading Parquet and CSV inputs and for writing outputs atomically."""

from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tests.support.compare import values
from tests.support.folders import write_tables
from tests.support.limits import settings
from wattloom.features.physics import SIDE_INPUTS
from wattloom.plans.loading.deliveries import LoadedTables, load_csv_inputs
from wattloom.plans.loading.validation import validate_readings
from wattloom.plans.steps.inputs import side_tables
from wattloom.plans.steps.values import parse_timestamp
from wattloom.schemas import TIME_COL
from wattloom.session import RESULTS_DIR_CONF, STRICT_CONF, TIME_FORMAT_CONF
from wattloom.sources import versioned
from wattloom.sources.csv_files import rename_columns_by_position, read_inferred_csv
from wattloom.sources.inputs import InputError, read_input, read_inputs
from wattloom.sources.outputs import OutputStore
from wattloom.sources.staging import create_df_from_rows, stage_with_metrics
from wattloom.sources.versioned import MergeSpec, PartitionSpec, VersionedTable

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "0",
}


def test_reports_all_missing_inputs_and_schema_errors_together(spark, tmp_path):
    invalid_pdf = pd.DataFrame(
        {"otherapplianceid": [1], "homeid": ["one"], "number": ["2"]}
    )
    invalid_pdf.to_parquet(tmp_path / "other_appliances.parquet")
    with pytest.raises(InputError) as exc_info:
        read_inputs(spark, tmp_path, "homes", "other_appliances", "weather")
    for message in (
        "homes is missing",
        "weather is missing",
        "lacks column appliance_name",
        "homeid is string",
    ):
        assert message in str(exc_info.value)


def test_csv_inputs_are_typed_and_numbered_in_file_order(spark, tmp_path):
    (tmp_path / "readings.csv").mkdir()
    for name, home_ids in {"b.csv": range(60, 100), "a.csv": range(60)}.items():
        lines = [
            f'None,"a ""b"", c",{home_id},,2021-01-01 00:00:00' for home_id in home_ids
        ]
        header = "total_consumption_Wh,type,HomeId,roomid,timestamp_local"
        (tmp_path / "readings.csv" / name).write_text("\n".join([header, *lines]))
    with settings(spark, SMALL_SPLITS_CONF):
        rows = sorted(values(read_input(spark, tmp_path, "readings")))
    assert rows == [
        (home_id + 1, "2021-01-01 00:00:00", home_id, None, 'a "b", c', None)
        for home_id in range(100)
    ]


def test_invalid_value_in_numeric_column_raises(spark, tmp_path):
    (tmp_path / "other_appliances.csv").write_text(
        "otherapplianceid,homeid,appliance_name,number\n1,x7,fan,5+\n"
    )
    with pytest.raises(Exception, match="other_appliances.homeid .* x7"):
        read_input(spark, tmp_path, "other_appliances").collect()


def test_types_are_inferred_from_all_values(spark, tmp_path):
    text = 'n,x,class,band,blank\n1,2,1,"£1,000",\nNA,.5,3+,Missing,None\n'
    (tmp_path / "any.csv").write_text(text, encoding="utf-8")
    df = read_inferred_csv(spark, f"{tmp_path}/any.csv")
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
        "double",
    ]
    assert values(df) == [
        (1, 2.0, "1", "£1,000", None),
        (None, 0.5, "3+", "Missing", None),
    ]


def test_renames_columns_by_position(spark):
    df = create_df_from_rows(
        spark,
        [("2021-01-01 00:00:00", "4", 5, "sockets")],
        "a string, b string, c int, d string",
    )
    assert rename_columns_by_position(df).first().asDict() == {
        "timestamp_local": "2021-01-01 00:00:00",
        "homeid": 4,
        "roomid": 5,
        "type": "sockets",
    }
    with pytest.raises(ValueError, match="3 columns"):
        rename_columns_by_position(df.drop("d"))


def test_ingests_each_file_once_in_order_and_records_rejection_reasons(
    spark, tmp_path, caplog
):
    landing_dir = tmp_path / "in" / "deliveries" / "other_appliances"
    landing_dir.mkdir(parents=True)
    # Synthetic lines that are deliberately malformed.
    malformed = ['1,"open', "x,1", "1,2,3"]
    lines = ["homeid,number", *(f"{i},5+" for i in range(300)), "", *malformed]
    (landing_dir / "first +1.csv").write_text("\r\n".join(lines))
    with settings(spark, SMALL_SPLITS_CONF):
        load_csv_inputs(spark, tmp_path / "in", tmp_path / "out")
    (landing_dir / "second.csv").write_text("number,homeid\n2,300\n")
    profile_df = load_csv_inputs(spark, tmp_path / "in", tmp_path / "out")

    loaded = LoadedTables(OutputStore(spark, tmp_path / "out"))
    assert values(
        loaded.table("other_appliances").orderBy("file_name", "line_no"), "homeid"
    ) == list(range(301))
    reasons = ["bad_quoting", "bad_number: homeid", "too_many_fields"]
    assert sorted(values(loaded.rejected(), "line_no", "line", "reason")) == list(
        zip(range(303, 306), malformed, reasons)
    )
    assert set(values(loaded.rejected(), "file_name")) == {
        "other_appliances/first +1.csv"
    }
    assert set(values(profile_df, "n_loaded", "n_rejected")) == {(301, 3), (0, 0)}
    assert "no file was delivered for: appliances, homes" in caplog.text


def test_every_reading_is_either_accepted_or_quarantined(spark, built, tmp_path):
    quarantined_ids = values(validate_readings(spark, built.path, tmp_path), "row_id")
    accepted = pd.read_parquet(tmp_path / "accepted")
    assert sorted([*quarantined_ids, *accepted["row_id"]]) == sorted(
        built.frame("readings")["row_id"]
    )
    assert (
        accepted.notna().all(axis=None)
        and accepted["timestamp_local"].dtype.kind == "M"
    )


def test_staging_counts_rows_once_and_estimates_size(spark):
    df = (
        spark.range(1000)
        .repartition(3)
        .selectExpr("id", "array(struct(repeat('é', 50) AS s)) AS nested")
    )
    staged, metrics = stage_with_metrics(df, total=F.sum("id"))
    assert (staged.n_rows, metrics) == (1000, {"total": 499_500})
    assert 100 * 1000 < staged.n_bytes < 300 * 1000


def test_one_missing_side_table_disables_all_side_tables(spark, built, tmp_path):
    row_counts = {name: built.table(name).num_rows for name in SIDE_INPUTS}
    assert values(side_tables(spark, built.path)) == [
        (name, True, n_rows, True) for name, n_rows in row_counts.items()
    ]
    incomplete = write_tables(tmp_path, built.rows(*SIDE_INPUTS[:-1]))
    expected = [
        *((name, True, row_counts[name], False) for name in SIDE_INPUTS[:-1]),
        ("weather", False, None, False),
    ]
    assert values(side_tables(spark, incomplete.path)) == expected


def test_parses_custom_time_format_and_timestamp_columns(spark, tmp_path):
    """The first timestamp falls in the spring DST gap of the session time zone."""
    raw_times = ["28.03.2021 01:30", "31.02.2021 00:00", None]
    folder = write_tables(
        tmp_path,
        {
            "readings": [
                {"row_id": i, TIME_COL: text} for i, text in enumerate(raw_times)
            ]
        },
    )
    with settings(spark, {TIME_FORMAT_CONF: "dd.MM.yyyy HH:mm"}):
        assert values(parse_timestamp(spark, folder.path), TIME_COL) == [
            datetime(2021, 3, 28, 1, 30),
            None,
            None,
        ]
        with settings(spark, {STRICT_CONF: "true"}), pytest.raises(
            InputError, match="row_id 1: '31.02.2021"
        ):
            parse_timestamp(spark, folder.path)

    typed_df = read_input(spark, folder.path, "readings").withColumn(
        TIME_COL, expr("TIMESTAMP '2021-06-01 12:00:00.5'")
    )
    typed_df.write.parquet(f"{tmp_path}/typed/readings.parquet")
    assert (
        values(parse_timestamp(spark, tmp_path / "typed"), TIME_COL)
        == [datetime(2021, 6, 1, 12)] * 3
    )


def test_infers_time_format_on_read(spark, tmp_path):
    raw_times = ["02/01/2021 08:00", "02/13/2021 08:00"]
    folder = write_tables(
        tmp_path,
        {
            "readings": [
                {"row_id": i, TIME_COL: text} for i, text in enumerate(raw_times)
            ]
        },
    )
    with settings(spark, {TIME_FORMAT_CONF: "infer"}):
        assert values(parse_timestamp(spark, folder.path), TIME_COL) == [
            datetime(2021, 2, day, 8) for day in (1, 13)
        ]


def test_undeclared_columns_are_kept_or_logged(spark, tmp_path, caplog):
    (tmp_path / "readings.csv").write_text(
        f"{TIME_COL},homeid,roomid,type,total_consumption_wh,Volts\n,1,1,cooker,5,230\n"
    )
    assert read_input(spark, tmp_path, "readings", extra=True).dtypes[-1] == (
        "reading_volts",
        "bigint",
    )
    assert not caplog.text
    assert (
        len(read_input(spark, tmp_path, "readings").columns) == 6
        and "readings.volts" in caplog.text
    )


def test_output_defaults_to_job_folder_under_results_dir(spark, tmp_path):
    with settings(spark, {RESULTS_DIR_CONF: str(tmp_path)}):
        assert OutputStore(spark, None, "job").folder.startswith(f"{tmp_path}/job-")


def test_files_are_concatenated_in_the_given_order(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_text(name)
    OutputStore(spark, tmp_path).files.concatenate(
        f"{tmp_path}/all", b"start ", [f"{tmp_path}/b", f"{tmp_path}/a"]
    )
    assert (tmp_path / "all").read_text() == "start ba"


def make_failing_df(spark):
    return spark.range(0, 10, 1, 5).selectExpr(
        "id % 2 AS k", "IF(id = 9, raise_error('stopped'), id) AS v"
    )


def test_writes_are_atomic_and_never_overwrite(spark, tmp_path):
    store = OutputStore(spark, tmp_path)
    with pytest.raises(Exception, match="stopped"):
        store.write("table", make_failing_df(spark))
    assert not store.has("table")
    store.write("table", spark.range(3))
    with pytest.raises(FileExistsError):
        store.write("table", spark.range(5))
    assert store.read("table").count() == 3


def test_versioned_table_merges_by_key_and_recovers_from_failed_batch(spark, tmp_path):
    def open_table() -> VersionedTable:
        merge_spec = MergeSpec(["k"], {"v": "sum(v)"}, present="v <> 0")
        return VersionedTable(
            spark, str(tmp_path), PartitionSpec("part", "k"), merge_spec
        )

    def read_rows() -> list:
        return sorted(values(VersionedTable(spark, str(tmp_path)).read()))

    open_table().append(
        create_df_from_rows(spark, [(0, 1), (1, 2), (2, 3)], "k bigint, v bigint"),
        mark=0,
    )
    initial_folders = open_table().folders()
    with pytest.raises(Exception, match="stopped"):
        open_table().append(make_failing_df(spark), mark=1)
    assert read_rows() == [(0, 1), (1, 2), (2, 3)] and open_table().mark == 0

    open_table().append(
        create_df_from_rows(spark, [(1, 5), (2, -3)], "k bigint, v bigint"), mark=1
    )
    assert read_rows() == [(0, 1), (1, 7)] and set(initial_folders) < set(
        open_table().folders()
    )
    with pytest.raises(ValueError, match="partitioned by"):
        VersionedTable(spark, str(tmp_path), PartitionSpec.by_hash("k"))


@pytest.mark.parametrize(
    ("merging", "kept"), [(None, range(8)), (MergeSpec(["k"]), [5, 6, 7])]
)
def test_compaction_bounds_folder_count(spark, tmp_path, monkeypatch, merging, kept):
    monkeypatch.setattr(versioned, "FOLDERS_PER_COMPACTION", 3)
    table = VersionedTable(spark, str(tmp_path), PartitionSpec(), merging)
    for batch_id in range(8):
        table.append(
            spark.range(batch_id, batch_id + 1).selectExpr("id % 3 AS k", "id"),
            batch_id,
        )
    assert sorted(values(table.read(), "id")) == list(kept)
    assert len(table.folders()) <= 3 and len(table.unused_folders()) >= 8


def test_conflicting_commit_of_same_version_fails(spark, tmp_path):
    first_writer, second_writer = (
        VersionedTable(spark, str(tmp_path), PartitionSpec.by_hash("id", buckets=2))
        for _ in range(2)
    )
    first_writer.append(spark.range(3))
    with pytest.raises(FileExistsError):
        second_writer.append(spark.range(5))
    assert VersionedTable(spark, str(tmp_path)).read().count() == 3
