"""Steps that demonstrate the model API on small, interpretable feature sets."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession

from wattloom.features.physics import load_physics_inputs, with_physics_terms
from wattloom.features.table import FeatureTable
from wattloom.ml.recipes import PhysicsFeatures
from wattloom.ml.regression import FloorAtZero
from wattloom.models.consumption import ConsumptionModel, build_fallback_features
from wattloom.models.linear import DEFAULT_PENALTY, Ridge
from wattloom.operators.enrich import SideTables
from wattloom.operators.readings import labelled, union_train_and_scoring
from wattloom.schemas import LABEL_COL, PREDICTION_COL, SCORE, TRAIN
from wattloom.sources.inputs import read_input, read_inputs
from wattloom.sources.outputs import OutputStore

PHYSICS_TERMS = ("physics_heat_loss", "physics_activity")


def _build_physics_feature_table(spark: SparkSession, input_dir: str) -> FeatureTable:
    tables = read_inputs(
        spark,
        input_dir,
        "readings",
        "scoring_rows",
        "homes",
        "rooms",
        "persons",
        "weather",
    )
    combined_df = union_train_and_scoring(tables["readings"], tables["scoring_rows"])
    side_tables = SideTables(tables, ["temperature"], ages=None)
    return FeatureTable.from_columns(
        with_physics_terms(combined_df, side_tables), PHYSICS_TERMS
    )


def fallback_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each reading's fallback features, used when the side tables are unavailable."""
    features = build_fallback_features(read_input(spark, input_dir, "readings"))
    return features.rows.select("row_id", *features.layout.numeric)


def prepared_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a feature table from precomputed columns (the two physics terms) without a recipe."""
    return _build_physics_feature_table(spark, input_dir).published().drop("indicators")


def ridge_fit(
    spark: SparkSession, input_dir: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Fit a ridge regression on the two physics terms and return its coefficients."""
    return (
        Ridge(penalty)
        .fit(_build_physics_feature_table(spark, input_dir).split(TRAIN))
        .listing()
    )


def ridge_predict(
    spark: SparkSession, input_dir: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Fit a ridge regression on the two physics terms and return predictions for the scoring rows."""
    features = _build_physics_feature_table(spark, input_dir)
    predictions = (
        Ridge(penalty).fit(features.split(TRAIN)).predict(features.split(SCORE))
    )
    return predictions.selectExpr("row_id AS id", PREDICTION_COL)


def pluggable_estimator(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    max_depth: int = 5,
) -> DataFrame:
    """Fit and save a `pyspark.ml` decision tree pipeline on the physics terms, then apply it to the scoring rows."""
    tables = read_inputs(spark, input_dir, "readings", "scoring_rows")
    train_df = labelled(tables["readings"])
    output_store = OutputStore(spark, output_dir, "pluggable_estimator")
    if train_df.isEmpty():
        return unfitted_predict(spark, input_dir)
    recipe = PhysicsFeatures(
        sideDir=str(input_dir), only=[*PHYSICS_TERMS, "floorarea", "num_residents"]
    )
    tree = DecisionTreeRegressor(
        labelCol=LABEL_COL, predictionCol=PREDICTION_COL, maxDepth=max_depth, seed=0
    )
    with output_store.drafting("pipeline") as staging_path:
        Pipeline(stages=[recipe, tree, FloorAtZero(predictionCol=PREDICTION_COL)]).fit(
            train_df
        ).save(staging_path)
    model = PipelineModel.load(output_store.path("pipeline"))
    return model.transform(tables["scoring_rows"].drop(PREDICTION_COL)).select(
        "id", PREDICTION_COL
    )


def unfitted_predict(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return an unfitted ridge model's predictions for the scoring rows."""
    return (
        Ridge()
        .predict(build_fallback_features(read_input(spark, input_dir, "scoring_rows")))
        .select("id", PREDICTION_COL)
    )


def consumption_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the raw scoring rows with the physics model's predictions, without saving any artifacts."""
    readings, side_tables = load_physics_inputs(spark, input_dir)
    return (
        ConsumptionModel(side_tables)
        .fit(readings)
        .predict(read_input(spark, input_dir, "scoring_rows", extra=True))
    )
