"""Test precomputed feature matrices, tiled Gram matrices and rank-deficient fits against NumPy."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.regression import LinearRegression

from tests.support import brute_force
from tests.support.compare import assert_tables_equal, values
from tests.support.limits import settings
from wattloom.features.table import FeatureTable
from wattloom.models.equations import NormalEquations, RidgeSpec
from wattloom.models.linear import Lasso, Ridge
from wattloom.models.matrix import MatrixModel, MatrixProductSums
from wattloom.models.mllib import MLlibRegressor
from wattloom.models.regressor import FeatureMismatch, Regressor
from wattloom.models.tiles import (
    LocalMatrix,
    TiledMatrix,
    gram_from_rows,
    solve_ridge_from_sums,
)
from wattloom.schemas import LABEL_COL
from wattloom.session import MAX_DIRECT_WIDTH
from wattloom.sources.staging import create_df_from_rows

SCHEMA = f"id bigint, x array<double>, {LABEL_COL} double"


def make_matrix_df(spark, x: np.ndarray, y: np.ndarray):
    return create_df_from_rows(spark, zip(range(len(x)), x, y), SCHEMA).repartition(3)


def generate_collinear_data(
    n_rows: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Generate labels and poorly scaled features, including a scaled copy, a sum, a constant and a full one-hot encoding."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n_rows, 5)) * [1, 100, 0.01, 5, 1] + [0, 0, 0, 1000, 0]
    x = np.column_stack(
        [
            x,
            np.eye(3)[np.arange(n_rows) % 3],
            3 * x[:, 0],
            x[:, 1] + x[:, 4],
            np.full(n_rows, 7.0),
        ]
    )
    return x, 500 + x[:, :8] @ rng.normal(size=8) + rng.normal(size=n_rows)


@pytest.mark.parametrize("n_rows", [1, 4, 200])
@pytest.mark.parametrize("penalty", [0.0, 10.0])
def test_solver_returns_minimum_norm_solution(n_rows, penalty):
    x, y = generate_collinear_data(n_rows)
    augmented = np.column_stack([np.ones(n_rows), y - y[0], x - x[0]])
    _, weights, accuracy = solve_ridge_from_sums(
        LocalMatrix(augmented.T @ augmented), penalty
    )
    assert accuracy.converged
    np.testing.assert_allclose(
        weights, brute_force.ridge(x, y, penalty).weights, atol=1e-6
    )


def test_tiled_gram_matrix_matches_numpy_and_respects_tile_size_limit(spark):
    x, y = generate_collinear_data(300)
    with settings(
        spark,
        {
            MAX_DIRECT_WIDTH.key: "8",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "40",
        },
    ):
        gram = gram_from_rows(make_matrix_df(spark, x, y).select("x"), np.zeros(11))
    assert (
        isinstance(gram, TiledMatrix)
        and values(gram.tiles.selectExpr("length(cells) AS n"), "n") == [128] * 9
    )
    np.testing.assert_allclose(gram.times(np.eye(11)), x.T @ x, rtol=1e-10)


def test_unregularized_tiled_fit_matches_in_memory_fit(spark):
    x, y = generate_collinear_data(300)
    with settings(spark, {MAX_DIRECT_WIDTH.key: "10"}):
        model = MatrixProductSums.of(make_matrix_df(spark, x, y), "x").ridge(0.0)
    expected = brute_force.ridge(x, y, 0.0)
    np.testing.assert_allclose(
        [model.intercept, *model.weights],
        [expected.intercept, *expected.weights],
        atol=1e-5,
    )


def test_regressor_interface_supports_precomputed_matrix(spark, tmp_path):
    x, y = generate_collinear_data(100)
    features = FeatureTable.from_columns(make_matrix_df(spark, x[:, :5], y), ["x"])
    expected = pd.DataFrame(
        {
            "id": range(100),
            "predicted": brute_force.ridge(x[:, :5], y, 0.0).predict(x[:, :5]),
        }
    )
    for name, regressor in {
        "ridge": Ridge(0.0),
        "mllib": MLlibRegressor(LinearRegression()),
    }.items():
        regressor.fit(features).save(f"{tmp_path}/{name}")
        scored_df = Regressor.load(spark, f"{tmp_path}/{name}").predict(features)
        assert_tables_equal(scored_df.select("id", "predicted"), expected, atol=1e-5)
    with pytest.raises(FeatureMismatch, match="differ"):
        regressor.predict(FeatureTable.from_columns(make_matrix_df(spark, x, y), ["x"]))
    with pytest.raises(FeatureMismatch, match="columns of their own"):
        Lasso().fit(features)


def test_fit_imputes_missing_features_with_zero_and_skips_unlabelled_rows(spark):
    rows = [
        (0, [None], 1.0),
        (1, [np.inf], 1.0),
        (2, [2.0], 5.0),
        (3, [-9.0], None),
        (4, [4.0], np.nan),
    ]
    rows = create_df_from_rows(spark, rows, SCHEMA)
    assert values(
        MatrixProductSums.of(rows, "x").ridge(0).predict(rows, "x"), "predicted"
    ) == pytest.approx([1, 1, 5, 0, 9])
    assert (
        values(
            MatrixProductSums.of(rows.where("id > 2"), "x")
            .ridge(10)
            .predict(rows, "x"),
            "predicted",
        )
        == [0] * 5
    )


@pytest.mark.parametrize("other", [[1.0], None])
def test_rejects_rows_with_mismatched_feature_count(spark, other):
    df = create_df_from_rows(spark, [(0, [1.0, 2.0], 1.0), (1, other, 1.0)], SCHEMA)
    for action in (
        lambda: MatrixProductSums.of(df, "x"),
        MatrixModel(0.0, np.ones(2)).predict(df, "x").collect,
    ):
        with pytest.raises(Exception, match="features, but the model has 2"):
            action()


@pytest.mark.parametrize(
    ("direct_width", "method"), [(2048, "sweep"), (20, "elimination"), (16, "sweep")]
)
def test_unregularized_weights_for_nested_categories_do_not_depend_on_width_limit(
    spark, direct_width, method
):
    """Town and size are determined by home, so the features are collinear and most weights are not identifiable."""
    rng = np.random.default_rng(5)
    home = rng.integers(20, size=900)
    pdf = pd.DataFrame(
        {"size": 1000.0 + 3 * home, "cold": rng.normal(size=900), "same": 4.0}
    )
    pdf = pdf.assign(town=(home % 17).astype(str), home=home.astype(str))
    y = 200 + 40 * np.sin(home) + 9 * pdf["cold"].to_numpy() + rng.normal(size=900)
    x = pd.get_dummies(pdf, dummy_na=True).to_numpy(float)

    df = spark.createDataFrame(pa.Table.from_pandas(pdf.assign(**{LABEL_COL: y})))
    with settings(spark, {MAX_DIRECT_WIDTH.key: str(direct_width)}):
        equations = NormalEquations.of(
            FeatureTable.from_columns(df, ["size", "cold", "same"], ["town", "home"])
        )
        (weights,) = equations.ridges([RidgeSpec(0.0)])
    expected = brute_force.ridge(x, y, 0.0)
    assert (weights.accuracy.method, weights.is_narrow) == (
        method,
        direct_width == 2048,
    )
    actual = [weights.intercept, *weights.vector()]
    np.testing.assert_allclose(
        actual, [expected.intercept, *expected.weights], atol=1e-5
    )
