from __future__ import annotations

import os
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tests.support.folders import InputFolder, write_tables
from tests.support.limits import TINY_LIMITS_CONF, settings
from tests.support.odd_rows import generate_edge_case_tables
from wattloom.schemas import DATASETS
from wattloom.session import build_session

BUILT_MARKER = "built"


def pytest_addoption(parser):
    parser.addoption(
        "--inputs",
        default=BUILT_MARKER,
        help="folders in TEST_DATA_DIR to test whole jobs on, comma-separated",
    )
    parser.addoption(
        "--tiny-limits",
        action="store_true",
        help="force every operator into its distributed form",
    )


def pytest_generate_tests(metafunc):
    if "inputs" in metafunc.fixturenames:
        metafunc.parametrize(
            "inputs",
            metafunc.config.getoption("inputs").split(","),
            indirect=True,
            scope="session",
        )


@pytest.fixture(scope="session")
def spark(request):
    # Use a time zone with DST to expose any step that converts wall-clock times through the session time zone.
    conf = {
        "spark.sql.session.timeZone": "Europe/London",
        "spark.sql.shuffle.partitions": "8",
    }
    conf |= {"spark.driver.memory": "6g", "spark.ui.showConsoleProgress": "false"}
    conf |= {
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    conf |= TINY_LIMITS_CONF if request.config.getoption("tiny_limits") else {}
    session = build_session("tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def built(tmp_path_factory) -> InputFolder:
    """Small generated input tables that cover edge cases."""
    return write_tables(tmp_path_factory.mktemp("inputs"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def crowded(tmp_path_factory) -> InputFolder:
    """Small input tables with a long weather history and many rooms, few of which have readings."""
    timestamps = [
        str(datetime(2021, 3, 1) + timedelta(hours=hour)) for hour in range(1000)
    ]
    tables = {
        "weather": [
            (i, ts, "here", "temperature", str(i % 200))
            for i, ts in enumerate(timestamps)
        ],
        "homes": [{"homeid": home_id, "location": "here"} for home_id in range(2)],
        "rooms": [
            {
                "roomid": room_id,
                "homeid": room_id % 2,
                "type": "den",
                "floorarea": 50 + room_id,
            }
            for room_id in range(600)
        ],
        "readings": [
            (i, ts, i % 2, i % 4, "cooker", float(i % 37))
            for i, ts in enumerate(timestamps)
        ],
        "scoring_rows": [
            (0, timestamps[5], 0, 8, "cooker", None),
            (1, None, 1, None, "cooker", None),
        ],
        "csv_lines": [("requests.csv", 1, "requests", f"{timestamps[5]},0,8,cooker")],
    }
    return write_tables(
        tmp_path_factory.mktemp("crowded"), dict.fromkeys(DATASETS, []) | tables
    )


@pytest.fixture(scope="session")
def inputs(request) -> InputFolder:
    """The input folder selected by the --inputs option."""
    if request.param == BUILT_MARKER:
        return request.getfixturevalue(BUILT_MARKER)
    return InputFolder(request.getfixturevalue("data_root") / request.param)


@pytest.fixture
def tiny_limits(spark):
    with settings(spark, TINY_LIMITS_CONF):
        yield
