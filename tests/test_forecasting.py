"""Test forecasts against a reference ridge model fitted on a dense matrix."""

import logging

import numpy as np
import pandas as pd
import pytest

from tests.support.brute_force import dense
from tests.support.compare import assert_tables_equal, values
from tests.support.folders import write_tables
from wattloom.plans.preparation.statistics import gram_matrix
from wattloom.plans.steps import encoding, fitting
from wattloom.schemas import LABEL_COL

PERIOD_COLUMNS = ("starttime", "endtime")


def test_consumption_model_preserves_input_columns(spark, inputs):
    scored = fitting.consumption_model(spark, inputs.path).toArrow()
    assert_tables_equal(
        scored.drop_columns("predicted"),
        inputs.table("scoring_rows").drop_columns("predicted"),
    )
    assert_tables_equal(
        scored.select(["id", "predicted"]),
        dense(inputs, "physics").forecast(),
        atol=1e-6,
    )


def test_gram_matrix(spark, inputs):
    train = dense(inputs, "physics").labelled()
    matrix = np.column_stack([np.ones(len(train.y)), train.y, train.x])
    names = [
        "intercept",
        LABEL_COL,
        *train.sources[:44],
        *(f"indicator_{i}" for i in range(len(train.sources) - 44)),
    ]
    gram = matrix.T @ matrix
    cooccurrences = np.abs(np.sign(matrix)).T @ np.abs(np.sign(matrix))
    pairs = [
        (names[a], names[b], gram[a, b])
        for a, b in zip(*np.nonzero(cooccurrences))
        if names[a] <= names[b]
    ]
    expected = pd.DataFrame(pairs, columns=["feature_a", "feature_b", "product_sum"])
    assert_tables_equal(gram_matrix(spark, inputs.path), expected, atol=1e-6)


def test_design_matrix(spark, inputs):
    features = dense(inputs, "physics")
    train = features.where(features.rows["split"] == "train")
    rows = (
        encoding.design_matrix(spark, inputs.path)
        .toArrow()
        .sort_by("row_id")
        .to_pylist()
    )
    design = np.zeros((len(rows), 1 + train.x.shape[1]))
    for i, row in enumerate(rows):
        design[i, row["positions"]] = row["values"]
    assert (design[:, 0] == 1).all() and {len(row["values"]) for row in rows} == {
        1 + 44 + 3
    }
    np.testing.assert_allclose(design[:, 1:], train.x[train.rows["row_id"].argsort()])


def test_decision_tree_learns_step_functions_of_both_physics_features(spark, tmp_path):
    """Consumption increases by 500 Wh when floor area exceeds 100 and by 70 Wh during the resident's active hours."""
    cases = [(room, hour) for room in range(4) for hour in (3, 6, 7, 22, 23)]
    readings = [
        (i, f"2021-01-01 {hour:02}:00:00", 1, room, "sockets")
        for i, (room, hour) in enumerate(cases)
    ]
    consumption_wh = [
        10.0 + 500 * (room >= 2) + 70 * (7 <= hour <= 22) for room, hour in cases
    ]
    tables = {
        "readings": [(*reading, wh) for reading, wh in zip(readings, consumption_wh)],
        "scoring_rows": [(*reading, None) for reading in readings],
        "rooms": [
            {"homeid": 1, "roomid": room, "floorarea": 50 + 40 * room}
            for room in range(4)
        ],
        "homes": [{"homeid": 1}],
        "persons": [{"homeid": 1, "personid": 1}],
        "weather": [],
        "appliances": [],
    }
    assert sorted(
        values(fitting.pluggable_estimator(spark, write_tables(tmp_path, tables).path))
    ) == [*enumerate(consumption_wh)]


def test_decision_tree_predicts_few_distinct_values_within_label_range(spark, inputs):
    scored = fitting.pluggable_estimator(spark, inputs.path).toPandas()
    labels = dense(inputs, "physics").labelled().y
    assert sorted(scored["id"]) == sorted(inputs.frame("scoring_rows")["id"])
    assert 1 < scored["predicted"].nunique() <= 2**5
    assert scored["predicted"].between(0, labels.max()).all()
