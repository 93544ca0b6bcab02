"""End-to-end job tests for size edge cases: empty inputs and the code paths used for very large inputs."""

import pytest

from tests.support.brute_force import dense
from tests.support.compare import assert_tables_equal
from tests.support.folders import write_tables
from wattloom.catalog import jobs
from wattloom.schemas import LABEL_COL, SCHEMAS

# Jobs that read something other than the tables of an input folder.
JOBS_WITH_OTHER_INPUTS = (
    "score_saved_model",
    "forecast_stored_features",
    "score_from_store",
    "forecast_matrix",
    "load_csv_export",
)
END_TO_END_JOBS = [
    name
    for name, job in jobs().items()
    if "steps" not in job.__module__ and name not in JOBS_WITH_OTHER_INPUTS
]


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in SCHEMAS}
    )


@pytest.fixture(scope="module")
def unlabelled(built, tmp_path_factory):
    tables = built.rows(*SCHEMAS)
    tables["readings"] = [row | {LABEL_COL: None} for row in tables["readings"]]
    return write_tables(tmp_path_factory.mktemp("unlabelled"), tables)


@pytest.mark.parametrize(
    "name", ["consumption_spikes", "home_peer_ranking", "weather_as_of"]
)
def test_results_do_not_depend_on_size_limits(spark, built, tiny_limits, name):
    assert_tables_equal(jobs()[name](spark, built.path), built.table(name))
