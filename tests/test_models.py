"""Tests for regressors and solvers on small datasets with known solutions."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.regression import LinearRegression

from tests.support import brute_force
from tests.support.compare import assert_tables_equal, values
from tests.support.limits import settings
from wattloom.features.physics import NUMERIC_FEATURES, load_physics_inputs
from wattloom.features.table import FeatureTable
from wattloom.models import clusters, kernels, vectors
from wattloom.models.consumption import ConsumptionModel
from wattloom.models.effects import fit_effects
from wattloom.models.equations import NormalEquations
from wattloom.models.linear import Huber, Lasso, NonNegativeRidge, Ridge
from wattloom.models.meter_sums import MeterSums
from wattloom.models.mllib import MLlibRegressor
from wattloom.models.regressor import FeatureMismatch, Regressor
from wattloom.models.rooms import RoomProfiles, RoomQuantiles
from wattloom.models.sparse import minimise_non_negative
from wattloom.models.weights import NotConverged
from wattloom.schemas import LABEL_COL
from wattloom.session import MAX_DIRECT_WIDTH, MAX_GROUP_ROWS
from wattloom.sources.inputs import read_input
from wattloom.sources.staging import create_df_from_rows


def line(spark, xs, ys=None) -> FeatureTable:
    return FeatureTable.from_columns(
        create_df_from_rows(spark, zip(xs, ys or xs), f"x double, {LABEL_COL} double"),
        ["x"],
    )


def test_ridge_regularises_slope_but_not_intercept(spark):
    ridge = Ridge().fit(
        line(spark, [1, 2, 3, 4, 5, 6, 7], [2, 4, 6, 8, 10, None, float("nan")])
    )
    assert dict(values(ridge.listing(), "feature", "weight")) == pytest.approx(
        {"intercept": 3, "x": 1}
    )
    assert values(ridge.predict(line(spark, [4, -10])), "predicted") == pytest.approx(
        [7, 0]
    )


def test_ridge_with_zero_penalty_matches_least_squares(spark):
    assert Ridge(0.0).fit(
        line(spark, [1, 2, 3], [5, 7, 9])
    ).weights.numeric == pytest.approx([2])
    with pytest.raises(ValueError, match="penalty"):
        Ridge(-1.0)


def test_ridge_is_numerically_stable_with_large_feature_offset(spark):
    ridge = Ridge().fit(
        line(spark, [1e9 + step for step in range(1, 6)], [2, 4, 6, 8, 10])
    )
    assert ridge.weights.numeric == pytest.approx([1], abs=1e-9)


def test_predict_rejects_mismatched_features(spark):
    mismatched = FeatureTable.from_columns(
        create_df_from_rows(spark, [(1.0, 1.0)], "x double, z double"), ["x", "z"]
    )
    with pytest.raises(FeatureMismatch):
        Ridge().fit(line(spark, [1, 2])).predict(mismatched)


REGRESSORS = {
    "ridge": Ridge,
    "lasso": Lasso,
    "non-negative": NonNegativeRidge,
    "huber": Huber,
    "profiles": RoomProfiles,
    "quantiles": RoomQuantiles,
    "mllib": lambda: MLlibRegressor(LinearRegression()),
}


@pytest.mark.parametrize("make", REGRESSORS.values(), ids=REGRESSORS)
def test_regressor_conforms_to_interface(spark, tmp_path, make):
    feature_cols = ["homeid", "roomid", "hour", "temperature"]
    exprs = (
        "id % 2 AS homeid",
        "id % 3 AS roomid",
        "id % 24 AS hour",
        "id % 17 AS temperature",
    )
    df = spark.range(400).selectExpr(
        "id", *exprs, f"90D - 7 * (id % 17) AS {LABEL_COL}"
    )
    features = FeatureTable.from_columns(df, feature_cols)
    for untrained in (make(), make().fit(features.where("id < 0"))):
        assert set(values(untrained.predict(features), "predicted")) == {0.0}

    fitted = make().fit(features)
    scored_pdf = fitted.predict(features).toPandas()
    assert list(scored_pdf.columns.sort_values()) == sorted(
        [*features.rows.columns, "predicted"]
    )
    assert scored_pdf["predicted"].min() >= 0 and scored_pdf["predicted"].max() > 30
    fitted.save(str(tmp_path))
    assert_tables_equal(
        Regressor.load(spark, str(tmp_path)).predict(features), scored_pdf
    )


@pytest.mark.parametrize(("direct_width", "one_step"), [(30, True), (4, False)])
def test_wide_ridge_matches_direct_solution(spark, tmp_path, direct_width, one_step):
    """Homes are nested in towns and determine a numeric feature, which makes the wide fit ill-conditioned."""
    rng = np.random.default_rng(5)
    home_ids = np.concatenate([np.zeros(1500, dtype=int), rng.integers(90, size=3000)])
    pdf = pd.DataFrame(
        {
            "id": range(4500),
            "size": 1000.0 + 3 * home_ids,
            "cold": rng.normal(size=4500),
        }
    )
    pdf = pdf.assign(
        town=(home_ids % 9).astype(str),
        home=home_ids.astype(str),
        kind=rng.choice(["a", "b"], 4500),
    )
    pdf[LABEL_COL] = (
        200
        + 40 * np.sin(home_ids)
        + 9 * pdf["cold"]
        + 5 * (home_ids % 9)
        + rng.normal(size=4500)
    )
    x = pd.get_dummies(pdf.drop(columns=["id", LABEL_COL])).to_numpy(float)
    expected = pdf[["id"]].assign(
        predicted=brute_force.ridge(x, pdf[LABEL_COL].to_numpy()).predict(x)
    )

    df = spark.createDataFrame(pa.Table.from_pandas(pdf))
    features = FeatureTable.from_columns(df, ["size", "cold"], ["town", "home", "kind"])
    with settings(spark, {MAX_DIRECT_WIDTH.key: str(direct_width)}):
        ridge = Ridge().fit(features)
    assert not ridge.weights.is_narrow and ridge.accuracy()["converged"]
    assert (ridge.accuracy()["steps"] == 1) == one_step
    ridge.save(str(tmp_path))
    assert_tables_equal(
        Regressor.load(spark, str(tmp_path))
        .predict(features)
        .select("id", "predicted"),
        expected,
        atol=1e-3,
    )


@pytest.mark.parametrize("make", [Lasso, NonNegativeRidge])
def test_multi_block_sparse_fit_matches_single_block_fit(spark, make):
    label_expr = (
        f"double(50 + 30 * (id % 12 % 5) - id % 7 + 3 * (id % 11)) AS {LABEL_COL}"
    )
    df = spark.range(600).selectExpr(
        "id",
        "id % 7 AS falls",
        "1e4 + id % 11 AS rises",
        "string(id % 12) AS c",
        label_expr,
    )
    features = FeatureTable.from_columns(df, ["falls", "rises"], ["c"])
    expected = (
        make().fit(features).predict(features).select("id", "predicted").toArrow()
    )
    with settings(spark, {MAX_DIRECT_WIDTH.key: "11"}):
        wide_model = make().fit(features)
    assert wide_model.accuracy()["steps"] > 1
    assert_tables_equal(
        wide_model.predict(features).select("id", "predicted"), expected, atol=1e-4
    )


@pytest.mark.parametrize("max_held", [5, 200, 10_000])
def test_sum_products_is_independent_of_task_buffer_size(monkeypatch, max_held):
    monkeypatch.setattr(kernels, "CHUNK_CELLS", 200)
    monkeypatch.setattr(kernels, "MAX_HELD_ENTRIES", max_held)
    rng = np.random.default_rng(8)
    x = rng.normal(size=900)
    weights = rng.random(900)
    indicators = rng.random((900, 7)) < 0.3
    columns = [
        np.zeros(900, dtype=np.int32),
        weights,
        [np.flatnonzero(row) for row in indicators],
        x,
    ]
    batches = pa.table(columns, ["segment", "weight", "indicators", "x"]).to_batches(25)

    actual = np.zeros((9, 9))
    for entries in kernels.sum_products(batches, n_dense=1):
        np.add.at(
            actual,
            (entries["i"].to_numpy(), entries["j"].to_numpy()),
            entries["total"].to_numpy(),
        )
    design_matrix = np.column_stack([np.ones(900), x, indicators])
    np.testing.assert_allclose(
        actual, np.triu(design_matrix.T * weights @ design_matrix), atol=1e-9
    )


def test_meter_sums_match_row_level_normal_equations(spark, built):
    readings_df, side_tables = load_physics_inputs(spark, built.path)
    sums = MeterSums.of(readings_df, side_tables)
    by_meter = sums.equations().moments()
    by_row = NormalEquations.of(
        sums.recipe.transform(readings_df, side_tables)
    ).moments()
    np.testing.assert_allclose(by_meter.means, by_row.means, rtol=1e-10, atol=1e-12)
    np.testing.assert_allclose(by_meter.scatter, by_row.scatter, rtol=1e-8, atol=1e-5)


@pytest.mark.parametrize(
    "only",
    [NUMERIC_FEATURES, ("temperature", "homeid")],
    ids=["all numbers", "two numbers"],
)
def test_physics_model_supports_feature_subset(spark, built, only):
    readings_df, side_tables = load_physics_inputs(spark, built.path)
    scored_df = (
        ConsumptionModel(side_tables, only=only)
        .fit(readings_df)
        .predict(read_input(spark, built.path, "scoring_rows"))
    )
    features = brute_force.dense(built, "physics")
    expected = features.without(set(features.sources) - set(only)).forecast()
    assert_tables_equal(scored_df.select("id", "predicted"), expected, atol=1e-6)


def test_loading_physics_model_requires_side_tables(spark, built, tmp_path):
    readings_df, side_tables = load_physics_inputs(spark, built.path)
    ConsumptionModel(side_tables).fit(readings_df).save(str(tmp_path))
    with pytest.raises(ValueError, match="side tables"):
        ConsumptionModel.load(spark, str(tmp_path), None)


@pytest.mark.parametrize("seed", range(20))
def test_non_negative_solver_converges_with_collinear_features(seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(30, 6))
    x = np.column_stack([x, x[:, 0], x[:, 1] + x[:, 2], -x[:, 3]])
    hessian = x.T @ x / 30
    linear_term = x.T @ rng.normal(size=30) / 30 - 0.01
    solution, convergence = minimise_non_negative(hessian, linear_term)
    neg_gradient = linear_term - hessian @ solution
    assert (
        convergence.converged
        and solution.min() >= 0
        and neg_gradient.max() < 1e-8
        and abs(neg_gradient @ solution) < 1e-8
    )


def test_huber_is_robust_to_outliers_unlike_ridge(spark):
    xs = list(range(200))
    features = line(spark, xs, [5000 + 3 * x + 1e6 * (x % 40 == 39) for x in xs])
    assert Huber(threshold=1.0).fit(features).weights.numeric == pytest.approx(
        [3], abs=0.01
    )
    assert Ridge().fit(features).weights.numeric > 100


def make_points_df(spark, points):
    return create_df_from_rows(spark, enumerate(points), "id bigint, at array<double>")


def test_k_means_caps_cluster_count_at_distinct_points(spark):
    clustered_df, centroids = clusters.k_means(
        make_points_df(spark, [[1, 0.1], [0, 0.3], [1, 0.1], [1, 0.1]]),
        "id",
        "at",
        2,
        k=4,
    )
    assert values(clustered_df.orderBy("id"), "cluster") == [0, 1, 0, 0]
    np.testing.assert_allclose(centroids, [[1, 0.1], [0, 0.3]])


def test_k_means_runs_more_iterations_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(clusters, "FIRST_STEPS", 1)
    monkeypatch.setattr(clusters, "RESTARTS", 1)
    points = np.random.default_rng(2).random((500, 2))
    clustered_df, centroids = clusters.k_means(
        make_points_df(spark, points.tolist()), "id", "at", 2, k=4
    )
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert values(clustered_df.orderBy("id"), "cluster") == nearest.tolist()


def test_k_means_assigns_single_outlier_to_own_cluster(spark):
    blobs = np.random.default_rng(2).normal(size=(3000, 2)) + np.tile(
        [[0, 0], [30, 0], [0, 30]], (1000, 1)
    )
    clustered_df, _ = clusters.k_means(
        make_points_df(spark, [*blobs.tolist(), [900, 900]]), "id", "at", 2, k=4
    )
    assert values(clustered_df.orderBy("id"), "cluster") == [0, 1, 2] * 1000 + [3]


def test_iterative_effects_match_exact_fit_or_raise_not_converged(spark, monkeypatch):
    day_expr = "date_from_unix_date(int(id % 24 % 4 + id % 5)) AS day"
    exprs = ("string(id % 24 % 3) AS location", "id % 24 AS homeid", day_expr)
    readings_df = spark.range(900).selectExpr(
        *exprs, f"double(id % 24 * 3 + id % 5 * 11 + id % 7) AS {LABEL_COL}"
    )
    exact_df, _ = fit_effects(readings_df, 10.0)
    with settings(spark, {MAX_GROUP_ROWS.key: "3"}):
        iterative_df, convergence = fit_effects(readings_df, 10.0)
        monkeypatch.setattr(vectors, "MAX_STEPS", 1)
        with pytest.raises(NotConverged):
            fit_effects(readings_df, 10.0)
    assert convergence.converged and convergence.steps > 1
    assert_tables_equal(iterative_df, exact_df, atol=0.05)


def test_predict_resolves_four_unnamed_columns_by_position(spark, built):
    model = ConsumptionModel().fit(read_input(spark, built.path, "readings"))
    requests_df = read_input(spark, built.path, "scoring_rows").drop("id", "predicted")
    assert_tables_equal(
        model.predict(requests_df.toDF("_c0", "_c1", "_c2", "_c3")),
        model.predict(requests_df),
    )
