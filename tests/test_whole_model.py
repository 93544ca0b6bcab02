"""Tests for jobs that evaluate, explain or extend the physics model, using inputs with undeclared columns."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.brute_force import DenseFeatures, dense, rmse
from tests.support.compare import assert_tables_equal, values
from tests.support.folders import InputFolder, write_tables
from tests.support.limits import settings
from wattloom.features.physics import SIDE_INPUTS
from wattloom.models import uncertainty
from wattloom.models.regressor import Regressor
from wattloom.plans.analysis.weights import weight_uncertainty
from wattloom.plans.evaluation import holdout, replays
from wattloom.plans.evaluation.unseen_homes import validate_on_unseen_homes
from wattloom.plans.forecasting import annual
from wattloom.plans.preparation.statistics import feature_statistics, gram_matrix
from wattloom.plans.steps.fitting import consumption_model
from wattloom.schemas import DATASETS, LABEL_COL, METER_KEY
from wattloom.session import MAX_DIRECT_WIDTH

EXTRA_COLUMNS = ["reading_tariff `a`.b", "home_panels", "room_volume m³"]
TARIFFS = np.array(["night", "2", "0.5", None])


@pytest.fixture(scope="module")
def extended(built, tmp_path_factory) -> str:
    """Copy the `built` inputs, adding an undeclared column to each table that allows one.

    The column names deliberately include special characters.
    """
    input_dir = tmp_path_factory.mktemp("extended")
    for name in DATASETS:
        table = built.table(name)
        keys = table[0].to_numpy()
        extra_by_table = {
            "homes": ("panels", keys % 3 == 0),
            "rooms": ("Volume m³", keys % 7 * 1.5),
        }
        extra_by_table |= dict.fromkeys(
            ("readings", "scoring_rows"), ("tariff `a`.b", TARIFFS[keys % 4])
        )
        if name in extra_by_table:
            table = table.append_column(
                extra_by_table[name][0], pa.array(extra_by_table[name][1])
            )
        pq.write_table(table, input_dir / f"{name}.parquet")
    return str(input_dir)


def with_extras(inputs: InputFolder) -> DenseFeatures:
    base = dense(inputs, "physics")
    pdf = base.rows
    tariff = np.array([0, 2, 0.5, 0])[pdf["row_id"] % 4]
    volume = (pdf["roomid"] % 7 * 1.5).where(pdf["has_room"], 0)
    extras = [tariff, pdf["has_home"] & (pdf["homeid"] % 3 == 0), volume]
    return replace(
        base,
        x=np.column_stack([base.x, *extras]),
        sources=np.array([*base.sources, *EXTRA_COLUMNS]),
    )


@pytest.mark.parametrize("job", [consumption_model])
def test_forecasts_use_undeclared_columns(spark, built, extended, job):
    assert_tables_equal(
        job(spark, extended).select("id", "predicted"),
        with_extras(built).forecast(),
        atol=1e-5,
    )


def test_evaluated_and_saved_models_use_undeclared_columns(
    spark, built, extended, tmp_path
):
    train, test = with_extras(built).holdout()
    rmse_by_dropped_group = dict(
        values(holdout.feature_group_ablation(spark, extended), "dropped", "rmse")
    )
    assert rmse_by_dropped_group["none"] == pytest.approx(
        rmse(train.ridge().predict(test.x) - test.y)
    )
    replays.tune_ridge_penalty(spark, extended, tmp_path, penalties=[10.0])
    saved_model = Regressor.load(spark, f"{tmp_path}/model")
    assert list(saved_model.layout.numeric[-3:]) == EXTRA_COLUMNS
    assert saved_model.weights.numeric[-3:] == pytest.approx(
        with_extras(built).dated().ridge().weights[-3:]
    )


def test_feature_statistics_include_undeclared_columns(spark, built, extended):
    columns = with_extras(built).labelled().columns(EXTRA_COLUMNS)
    stats = (
        feature_statistics(spark, extended)
        .toPandas()
        .set_index("feature")
        .loc[EXTRA_COLUMNS]
    )
    np.testing.assert_allclose(
        stats[["mean", "stddev"]].T, [columns.mean(axis=0), columns.std(axis=0)]
    )
    gram = {(a, b): total for a, b, total in gram_matrix(spark, extended).collect()}
    assert gram[EXTRA_COLUMNS[0], EXTRA_COLUMNS[2]] == pytest.approx(
        columns[:, 0] @ columns[:, 2]
    )


def test_unseen_home_validation_predicts_each_home_out_of_fold(
    spark, built, extended, tmp_path
):
    readings = [
        row for row in built.table("readings").to_pylist() if row["homeid"] is not None
    ]
    fold_predictions = []
    for fold in range(2):
        held_out = [
            row | {"id": row["row_id"]} for row in readings if row["homeid"] % 2 == fold
        ]
        rows = {
            "readings": [row for row in readings if row["homeid"] % 2 != fold],
            "scoring_rows": held_out,
        }
        features = with_extras(
            write_tables(tmp_path / str(fold), built.rows(*SIDE_INPUTS) | rows)
        )
        train = features.labelled()
        scoring = features.scoring()
        contributions = (
            scoring.columns(EXTRA_COLUMNS) - train.columns(EXTRA_COLUMNS).mean(axis=0)
        ) @ train.ridge().weights[-3:]
        fold_predictions.append(
            features.forecast()
            .assign(fold=fold, share=contributions)
            .merge(pd.DataFrame(held_out))
        )
    rows = pd.concat(fold_predictions)
    by_home = (
        rows[np.isfinite(rows[LABEL_COL])]
        .eval(f"error = predicted - {LABEL_COL}")
        .groupby(["homeid", "fold"])
    )
    aggregations = {"n_rows": "size", "bias": "mean", "rmse": rmse}
    expected = (
        by_home["error"]
        .agg(**aggregations)
        .assign(undeclared_wh=by_home["share"].mean())
        .reset_index()
    )

    assert_tables_equal(
        validate_on_unseen_homes(spark, extended, tmp_path / "out", folds=2),
        expected,
        atol=1e-5,
    )
    predictions_df = spark.read.parquet(f"{tmp_path}/out/predictions").select(
        "row_id", "predicted"
    )
    assert_tables_equal(predictions_df, rows[["row_id", "predicted"]], atol=1e-5)


def test_unseen_home_validation_supports_other_regressors(spark, tmp_path):
    """Each home's readings are constant, so a tree can only predict the other home's value."""
    readings = [
        (i, "2021-01-01 10:00:00", i % 2, 1, "sockets", 10.0 + 30 * (i % 2))
        for i in range(8)
    ]
    folder = write_tables(
        tmp_path, dict.fromkeys(SIDE_INPUTS, []) | {"readings": readings}
    )
    result_df = validate_on_unseen_homes(spark, folder.path, regressor="tree", folds=2)
    assert sorted(values(result_df)) == [
        (0, 0, 4, 30.0, 30.0, None),
        (1, 1, 4, -30.0, 30.0, None),
    ]


@pytest.mark.parametrize(
    ("direct_width", "band_cells"),
    [(2048, 2**22), (60, 2000)],
    ids=["in memory", "in tiles"],
)
def test_standard_errors_match_dense_sandwich_estimator(
    spark, inputs, monkeypatch, direct_width, band_cells
):
    train = dense(inputs, "physics").labelled()
    fit = train.ridge()
    design = np.column_stack([np.ones(len(train.y)), train.x])
    scores = pd.DataFrame(
        design * (train.y - fit.intercept - train.x @ fit.weights)[:, None]
    )
    cluster_scores = scores.groupby(train.rows["homeid"], dropna=False).sum().to_numpy()
    std_errors = np.linalg.norm(
        np.linalg.solve(
            design.T @ design + np.diag([0] + [10] * len(fit.weights)), cluster_scores.T
        ),
        axis=1,
    )
    levels = inputs.frame("category_levels").sort_values("position")
    feature_names = [
        "intercept",
        *train.sources[:44],
        *(levels["column_name"] + "_" + levels["level"].fillna("nan")),
    ]
    expected = pd.DataFrame(
        {
            "feature": feature_names,
            "weight": [fit.intercept, *fit.weights],
            "std_error": std_errors,
        }
    )

    monkeypatch.setattr(uncertainty, "BAND_CELLS", band_cells)
    with settings(spark, {MAX_DIRECT_WIDTH.key: str(direct_width)}):
        result_df = weight_uncertainty(spark, inputs.path).drop("kind")
    assert_tables_equal(
        result_df, expected.assign(n_groups=len(cluster_scores)), atol=1e-5
    )


def test_annual_estimate_aggregates_hourly_predictions_for_every_meter(
    spark, built, tmp_path, monkeypatch
):
    counts = (
        built.frame("usable_readings").groupby(list(METER_KEY), as_index=False).size()
    )
    meters = counts[counts["size"] >= 48].merge(
        built.frame("homes")[["homeid", "location"]]
    )
    meter_hours = meters.merge(
        built.frame("hourly_temperatures"), left_on="location", right_on="locationid"
    )
    hours = meter_hours["date_hour"]
    meter_hours = meter_hours.assign(
        id=meter_hours.index, timestamp_local=hours.astype(str), month=hours.dt.month
    )
    rows = built.rows("readings", *SIDE_INPUTS) | {
        "scoring_rows": meter_hours.to_dict("records")
    }
    meter_hours = meter_hours.merge(
        dense(write_tables(tmp_path, rows), "physics").forecast()
    )
    hourly_loads = (
        meter_hours.groupby(["homeid", "location", "month", "date_hour"])["predicted"]
        .agg(["sum", "size"])
        .reset_index()
    )
    expected = hourly_loads.groupby(["homeid", "location"], as_index=False).agg(
        n_meters=("size", "max"),
        n_hours=("sum", "size"),
        n_months=("month", "nunique"),
        annual_kwh=("sum", lambda load: load.mean() * 8.76),
        peak_wh=("sum", "max"),
    )
    monkeypatch.setattr(annual, "METERS_PER_PART", 2)
    assert_tables_equal(
        annual.annual_consumption_estimate(spark, built.path), expected, atol=1e-4
    )
