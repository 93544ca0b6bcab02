"""Test the feature recipes and ridge regression as `pyspark.ml` pipeline stages."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import (
    CrossValidator,
    CrossValidatorModel,
    ParamGridBuilder,
    TrainValidationSplit,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import col, corr, rand

from tests.support.brute_force import dense
from tests.support.compare import assert_tables_equal, values
from wattloom.ml.recipes import PhysicsFeatures
from wattloom.ml.regression import FloorAtZero, RidgeRegression
from wattloom.operators.readings import labelled
from wattloom.plans.forecasting.store import publish_side_store
from wattloom.schemas import LABEL_COL
from wattloom.sources.inputs import read_input, read_inputs


def test_pipeline_matches_consumption_model_after_save_and_load(spark, built, tmp_path):
    readings_df, scoring_df = read_inputs(
        spark, built.path, "readings", "scoring_rows"
    ).values()
    Pipeline(stages=[PhysicsFeatures(sideDir=built.path), RidgeRegression()]).save(
        f"{tmp_path}/unfitted"
    )
    Pipeline.load(f"{tmp_path}/unfitted").fit(
        readings_df.withColumn("fold", rand(0))
    ).save(f"{tmp_path}/fitted")
    scored = (
        PipelineModel.load(f"{tmp_path}/fitted")
        .transform(scoring_df)
        .drop("features")
        .toArrow()
    )
    assert_tables_equal(
        scored.select(["id", "predicted"]),
        dense(built, "physics").forecast(),
        atol=1e-6,
    )
    assert_tables_equal(
        scored.drop_columns("predicted"),
        built.table("scoring_rows").drop_columns("predicted"),
    )


def test_cross_validated_pipeline_can_switch_from_side_store_to_side_dir(
    spark, built, tmp_path
):
    readings_df, scoring_df = read_inputs(
        spark, built.path, "readings", "scoring_rows"
    ).values()
    publish_side_store(spark, built.path, f"{tmp_path}/side")
    recipe = PhysicsFeatures().setSideStore(f"{tmp_path}/side/store").setOutputCol("x")
    ridge = (
        RidgeRegression()
        .setFeaturesCol("x")
        .setLabelCol(LABEL_COL)
        .setPredictionCol("wh")
        .setPenalty(1)
    )
    cv = CrossValidator(
        estimator=Pipeline(stages=[recipe, ridge]), numFolds=2, parallelism=2, seed=0
    )
    cv.setEstimatorParamMaps(
        ParamGridBuilder().addGrid(ridge.penalty, [1e18, 10.0]).build()
    )
    cv.setEvaluator(
        RegressionEvaluator(labelCol=LABEL_COL, predictionCol="wh", metricName="var")
    )
    cv.fit(labelled(readings_df)).save(f"{tmp_path}/search")

    best_model = CrossValidatorModel.load(f"{tmp_path}/search").bestModel
    feature_model, ridge_model = best_model.stages
    assert (
        not feature_model.setSideDir(built.path).isSet("sideStore")
        and ridge_model.getPenalty() == 10
    )
    scored = best_model.transform(scoring_df).select(
        "id", col("wh").alias("predicted"), vector_to_array("x").alias("x")
    )
    scored = scored.toArrow()
    assert_tables_equal(
        scored.drop_columns("x"), dense(built, "physics").forecast(), atol=1e-6
    )
    expected = (
        np.array(scored["x"].to_pylist()) @ ridge_model.coefficients.toArray()
        + ridge_model.intercept
    )
    np.testing.assert_allclose(scored["predicted"], expected.clip(0), atol=1e-6)


def test_recipe_works_with_mllib_regressor(spark, built):
    readings_df = labelled(read_input(spark, built.path, "readings")).withColumn(
        LABEL_COL, col(LABEL_COL) - 60
    )
    regressor = LinearRegression(labelCol=LABEL_COL, regParam=1.0)
    model = Pipeline(
        stages=[PhysicsFeatures(sideDir=built.path), regressor, FloorAtZero()]
    ).fit(readings_df)
    stats = (
        model.transform(readings_df)
        .agg(F.min("prediction"), corr("prediction", LABEL_COL))
        .first()
    )
    assert stats[0] == 0 and stats[1] > 0.1


def test_penalty_grid_search_on_vector_assembler_features(spark):
    df = spark.range(0, 200, 1, 2).selectExpr(
        "id % 2 AS a", "0 AS b", "0 AS c", f"3D + 8 * (id % 2) AS {LABEL_COL}"
    )
    df = VectorAssembler(inputCols=[*"abc"], outputCol="features").transform(df)
    ridge = RidgeRegression()
    grid = ParamGridBuilder().addGrid(ridge.penalty, [1000.0, 0.0]).build()
    evaluator = RegressionEvaluator(labelCol=LABEL_COL, predictionCol="predicted")
    best_model = (
        TrainValidationSplit(
            estimator=ridge, estimatorParamMaps=grid, evaluator=evaluator, seed=0
        )
        .fit(df)
        .bestModel
    )
    assert best_model.getOrDefault(
        "penalty"
    ) == 0 and best_model.fitted.weights == pytest.approx([8, 0, 0])
    assert values(best_model.transform(df), "predicted") == pytest.approx([3, 11] * 100)


def test_recipe_requires_side_dir_or_side_store(spark):
    with pytest.raises(ValueError, match="sideDir or sideStore"):
        PhysicsFeatures().fit(spark.createDataFrame(pd.DataFrame({"homeid": [1]})))
