"""Test holdout errors against a reference ridge model refitted on a dense matrix for each case."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.support.brute_force import dense, rmse
from tests.support.compare import assert_tables_equal
from tests.support.folders import InputFolder, write_tables
from tests.support.limits import settings
from tests.support.plans import count_spark_jobs
from wattloom.features.physics import SIDE_INPUTS, load_physics_inputs
from wattloom.models.equations import RidgeSpec
from wattloom.models.meter_sums import MeterSums
from wattloom.models.regressor import Regressor
from wattloom.plans.evaluation import holdout, replays
from wattloom.plans.evaluation.days import day_fold
from wattloom.plans.forecasting.day_ahead import day_ahead_forecast
from wattloom.schemas import LABEL_COL, METER_KEY, TIME_COL
from wattloom.session import MAX_DIRECT_WIDTH

PERIOD_COLUMNS = ("starttime", "endtime")


@pytest.fixture(scope="module")
def realistic(data_root) -> InputFolder:
    """Return a dataset large enough to evaluate forecast quality."""
    return InputFolder(data_root / "sf0.01")


@pytest.fixture(params=["direct", "wide"])
def any_width(request, spark, inputs):
    """Run the test twice: with the indicator count at the direct solver's width limit, and one above it."""
    width = inputs.table("category_levels").num_rows - (request.param == "wide")
    with settings(spark, {MAX_DIRECT_WIDTH.key: str(width)}):
        yield


def test_spark_job_count_does_not_scale_with_number_of_ridge_specs(
    spark, inputs, any_width
):
    equations = MeterSums.of(
        *load_physics_inputs(spark, inputs.path), day_fold()
    ).equations()
    specs = [
        RidgeSpec(penalty, {fold})
        for penalty in (1.0, 10.0, 100.0)
        for fold in equations.sizes
    ]
    assert (
        count_spark_jobs(spark, lambda: equations.ridges(specs))
        <= count_spark_jobs(spark, lambda: equations.ridges(specs[:1])) + 2
    )


def test_feature_group_ablation(spark, inputs, any_width):
    groups = {
        "none": [],
        "ids": ["homeid", "roomid"],
        "physics": ["physics_heat_loss", "physics_activity"],
        "weather": ["temperature", "humidity", "windspeed", "physics_heat_loss"],
        "time": ["hour", "is_active", "physics_activity"],
    } | {name: [name] for name in ("location", "room_type", "hometype")}
    errors = []
    for dropped in groups.values():
        train, test = dense(inputs, "physics").without(dropped).holdout()
        errors.append(rmse(train.ridge().predict(test.x) - test.y))
    expected = pd.DataFrame(
        {
            "dropped": list(groups),
            "rmse": errors,
            "rmse_increase": np.array(errors) - errors[0],
        }
    )
    assert_tables_equal(
        holdout.feature_group_ablation(spark, inputs.path), expected, atol=1e-6
    )


def test_error_by_segment(spark, inputs):
    train, test = dense(inputs, "physics").holdout()
    errors = train.ridge().predict(test.x) - test.y
    errors_pdf = test.rows.assign(
        y=test.y, error=errors, hour=test.rows[TIME_COL].dt.hour.astype(str)
    )
    unpivoted_pdf = errors_pdf.melt(
        ["y", "error"],
        ["location", "hometype", "room_type", "type", "hour"],
        "dimension",
        "segment",
    )
    expected = unpivoted_pdf.groupby(
        ["dimension", "segment"], dropna=False, as_index=False
    ).agg(
        n_rows=("y", "size"),
        mean_actual=("y", "mean"),
        bias=("error", "mean"),
        rmse=("error", rmse),
    )
    assert_tables_equal(
        holdout.error_by_segment(spark, inputs.path), expected, atol=1e-6
    )


def test_tuning_saves_model_with_best_penalty(spark, inputs, tmp_path, any_width):
    dataset = dense(inputs, "physics").dated()
    penalties = [0.1, 10.0, 1e3, 1e5, 1e7]
    splits = [
        (dataset.where(dataset.folds() != fold), dataset.where(dataset.folds() == fold))
        for fold in range(5)
    ]
    errors = [
        np.concatenate(
            [train.ridge(penalty).predict(test.x) - test.y for train, test in splits]
        )
        for penalty in penalties
    ]
    expected = pd.DataFrame(
        {"penalty": penalties, "n_rows": len(dataset.y), "rmse": map(rmse, errors)}
    )
    expected = expected.assign(
        mae=np.abs(errors).mean(axis=1),
        is_best=expected["rmse"] == expected["rmse"].min(),
    )
    assert_tables_equal(
        replays.tune_ridge_penalty(spark, inputs.path, tmp_path), expected, rtol=1e-8
    )

    saved_model = Regressor.load(spark, f"{tmp_path}/model")
    best_penalty = penalties[expected["rmse"].argmin()]
    assert saved_model.penalty == best_penalty
    np.testing.assert_allclose(
        saved_model.weights.numeric, dataset.ridge(best_penalty).weights[:44], atol=1e-5
    )


def test_monthly_backtest(spark, inputs, any_width):
    dataset = dense(inputs, "physics").dated()
    months = dataset.rows[TIME_COL].dt.to_period("M")
    expected = []
    for month in months.unique():
        train = dataset.where(months < month)
        test = dataset.where(months == month)
        if len(train.y) >= 1000:
            errors = train.ridge().predict(test.x) - test.y
            metrics = (rmse(errors), np.abs(errors).mean(), errors.mean())
            expected.append(
                (date(month.year, month.month, 1), len(train.y), len(test.y), *metrics)
            )
    expected = pd.DataFrame(
        expected, columns=["month", "n_train", "n_test", "rmse", "mae", "bias"]
    )
    assert_tables_equal(
        replays.monthly_backtest(spark, inputs.path), expected, atol=1e-4
    )


def test_room_profiles_outperform_ridge_on_holdout_days(spark, realistic):
    train, test = dense(realistic, "physics").holdout()
    scored = holdout.nonlinear_model_holdout(spark, realistic.path).toArrow()
    expected = test.rows[["row_id"]].assign(
        actual=test.y, ridge_predicted=train.ridge().predict(test.x)
    )
    assert_tables_equal(scored.drop_columns("predicted"), expected, atol=1e-6)
    scored = scored.to_pandas()
    assert (scored["predicted"] >= 0).all()
    assert rmse(scored["predicted"] - scored["actual"]) < 0.97 * rmse(
        scored["ridge_predicted"] - scored["actual"]
    )


def test_upper_bounds_have_90_percent_coverage_and_outperform_constant_baseline(
    spark, realistic
):
    train, test = dense(realistic, "physics").holdout()
    scored = holdout.upper_bound_forecast(spark, realistic.path).toPandas()
    assert sorted(scored["row_id"]) == sorted(test.rows["row_id"])
    assert (scored["upper_wh"] >= 0).all()
    assert 0.87 <= (scored["actual"] <= scored["upper_wh"]).mean() <= 0.93

    def pinball_loss(bound) -> float:
        return np.maximum(
            0.9 * (scored["actual"] - bound), 0.1 * (bound - scored["actual"])
        ).mean()

    assert pinball_loss(scored["upper_wh"]) < 0.9 * pinball_loss(
        np.quantile(train.y, 0.9)
    )


@pytest.mark.parametrize(
    "job", [holdout.nonlinear_model_holdout, holdout.upper_bound_forecast]
)
def test_holdout_labels_do_not_leak_into_model(spark, built, tmp_path, job):
    holdout_ids = set(dense(built, "physics").holdout()[1].rows["row_id"])
    tables = built.rows("readings", *SIDE_INPUTS)
    tables["readings"] = [
        row | {LABEL_COL: 9999.0} if row["row_id"] in holdout_ids else row
        for row in tables["readings"]
    ]
    altered = write_tables(tmp_path, tables)
    assert_tables_equal(
        job(spark, altered.path).drop("actual"),
        job(spark, built.path).drop("actual"),
        atol=1e-6,
    )


def split_last_days(folder: InputFolder) -> tuple[pd.DataFrame, pd.DataFrame]:
    readings_pdf = folder.frame("usable_readings")
    is_last_day = (
        readings_pdf[TIME_COL].dt.date
        == readings_pdf.groupby(list(METER_KEY))[TIME_COL].transform("max").dt.date
    )
    return readings_pdf[is_last_day], readings_pdf[~is_last_day]


def test_day_ahead_forecast_outperforms_mean_and_seasonal_naive_baselines(
    spark, realistic
):
    held_out, history = (
        pdf.assign(hour=pdf[TIME_COL].dt.hour) for pdf in split_last_days(realistic)
    )
    history_stats = history.groupby(list(METER_KEY), as_index=False).agg(
        n_history=(LABEL_COL, "size"), history_mean=(LABEL_COL, "mean")
    )
    expected = held_out.merge(history_stats).rename(columns={LABEL_COL: "actual"})
    scored = day_ahead_forecast(spark, realistic.path).toArrow()
    assert_tables_equal(
        scored.drop_columns("predicted"), expected[scored.column_names[:-1]], atol=1e-6
    )

    same_hour = (
        history.sort_values([TIME_COL, "row_id"])
        .groupby([*METER_KEY, "hour"], as_index=False)[LABEL_COL]
        .last()
    )
    joined_pdf = expected.merge(same_hour, how="left").merge(
        scored.select(["row_id", "predicted"]).to_pandas()
    )
    forecasts = (
        joined_pdf["predicted"],
        joined_pdf["history_mean"],
        joined_pdf[LABEL_COL].fillna(joined_pdf["history_mean"]),
    )
    model_rmse, mean_baseline_rmse, same_hour_rmse = (
        rmse(forecast - joined_pdf["actual"]) for forecast in forecasts
    )
    assert joined_pdf["predicted"].min() >= 0 and model_rmse < min(
        0.95 * mean_baseline_rmse, same_hour_rmse
    )


def test_last_day_labels_do_not_leak_into_day_ahead_forecast(spark, built, tmp_path):
    holdout_ids = set(split_last_days(built)[0]["row_id"])
    tables = built.rows("readings", *SIDE_INPUTS)
    tables["readings"] = [
        row | {LABEL_COL: 9999.0} if row["row_id"] in holdout_ids else row
        for row in tables["readings"]
    ]
    folders = write_tables(tmp_path, tables).path, built.path
    assert_tables_equal(
        *(day_ahead_forecast(spark, folder).drop("actual") for folder in folders),
        atol=1e-6,
    )
