"""Holdout evaluation: train on four of every five days and test on the fifth."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, hour, when

from wattloom.features.encoded import (
    CALENDAR_RECIPE,
    CYCLIC_RECIPE,
    PERIOD_COLUMNS,
    EncodedRecipe,
)
from wattloom.features.physics import CATEGORICAL_COLUMNS, load_physics_inputs
from wattloom.functions.numbers import at_least_zero
from wattloom.models.consumption import ConsumptionModel
from wattloom.models.equations import NormalEquations, RidgeSpec
from wattloom.models.errors import error_measures
from wattloom.models.linear import DEFAULT_PENALTY, Ridge
from wattloom.models.meter_sums import MeterSums
from wattloom.models.rooms import ROOM_FEATURES, RoomProfiles, RoomQuantiles
from wattloom.models.scoring import PhysicsScorer
from wattloom.operators.enrich import SideTables
from wattloom.operators.readings import labelled, with_split_column
from wattloom.operators.side_store import open_all_inputs
from wattloom.plans.evaluation.days import held_out, is_training_day
from wattloom.schemas import LABEL_COL, PREDICTION_COL, ROOM_KEY, TIME_COL, TRAIN
from wattloom.session import run_concurrently
from wattloom.sources.staging import create_df_from_rows

FEATURE_GROUPS = {
    "none": (),
    "ids": ROOM_KEY,
    "physics": ("physics_heat_loss", "physics_activity"),
    "weather": ("temperature", "humidity", "windspeed", "physics_heat_loss"),
    "time": ("hour", "is_active", "physics_activity"),
    **{name: (name,) for name in CATEGORICAL_COLUMNS},
}
_COMPARISON_METRICS = ("n_rows", "rmse", "mae", "r_squared")


def compare_recipes(
    spark: SparkSession, input_dir: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Return holdout metrics for ridge regression on each feature recipe and for a mean baseline."""
    tables, side_tables = open_all_inputs(spark, input_dir, "readings")
    readings = tables["readings"]
    physics_results, other_results = run_concurrently(
        spark,
        lambda: _evaluate_physics_recipe(readings, side_tables, penalty),
        lambda: _evaluate_other_recipes(readings, side_tables, penalty),
    )
    schema = "recipe string, n_train bigint, n_test bigint, rmse double, mae double, r_squared double"
    return create_df_from_rows(spark, physics_results + other_results, schema)


def _evaluate_physics_recipe(
    readings: DataFrame, side_tables: SideTables, penalty: float
) -> list[tuple]:
    ridge = Ridge(penalty)
    model = ConsumptionModel(side_tables, ridge).fit(readings, is_training_day())
    metrics = (
        model.predict(held_out(readings))
        .agg(*error_measures(*_COMPARISON_METRICS))
        .first()
    )
    return (
        [("physics", ridge.n_rows, *metrics)]
        if ridge.n_rows and metrics["n_rows"]
        else []
    )


def _evaluate_other_recipes(
    readings: DataFrame, side_tables: SideTables, penalty: float
) -> list[tuple]:
    """Evaluate the four non-physics recipes. They use subsets of one feature set, so a single pass fits them all."""
    combined_recipe = EncodedRecipe(
        lambda time: CYCLIC_RECIPE.time_columns(time)
        | CALENDAR_RECIPE.time_columns(time),
        CYCLIC_RECIPE.numeric,
        CALENDAR_RECIPE.encoded,
    )
    features = combined_recipe.without(PERIOD_COLUMNS).from_raw(
        with_split_column(readings, TRAIN), side_tables
    )
    equations = NormalEquations.of(features.where(is_training_day()))
    if not equations.n_rows():
        return []
    extra_cols = [
        name for table in side_tables.extra_columns(readings) for name in table.columns
    ]
    features_by_recipe = {
        "cyclic": (*CYCLIC_RECIPE.numeric, *CYCLIC_RECIPE.encoded, *extra_cols),
        "calendar": (*CALENDAR_RECIPE.numeric, *CALENDAR_RECIPE.encoded, *extra_cols),
        "fallback": ROOM_KEY,
        "mean": (),
    }
    test_df = labelled(features.rows).where(~is_training_day())
    specs = [
        RidgeSpec(penalty, without=set(features.layout.names) - set(subset))
        for subset in features_by_recipe.values()
    ]
    for recipe, weights in zip(features_by_recipe, equations.ridges(specs)):
        test_df = weights.score(test_df, recipe)
    stack_args = ", ".join(f"'{recipe}', {recipe}" for recipe in features_by_recipe)
    scored = test_df.selectExpr(
        LABEL_COL,
        f"stack({len(features_by_recipe)}, {stack_args}) AS (recipe, estimate)",
    )
    scored = scored.withColumn(PREDICTION_COL, at_least_zero(col("estimate")))
    metric_rows = (
        scored.groupBy("recipe").agg(*error_measures(*_COMPARISON_METRICS)).collect()
    )
    return [(recipe, equations.n_rows(), *metrics) for recipe, *metrics in metric_rows]


def feature_group_ablation(
    spark: SparkSession, input_dir: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Measure the increase in holdout RMSE when the physics model is refitted without each feature group."""
    readings, side_tables = load_physics_inputs(spark, input_dir)
    meter_sums = MeterSums.of(readings, side_tables, when(is_training_day(), 0))
    equations = meter_sums.equations()
    groups, rmse_by_group = list(FEATURE_GROUPS), {}
    if equations.n_rows():
        models = equations.ridges(
            [RidgeSpec(penalty, without=FEATURE_GROUPS[name]) for name in groups]
        )
        scorer = PhysicsScorer(meter_sums.recipe, side_tables, models)
        test_df = scorer.prepare(held_out(readings))
        variants = test_df.selectExpr(
            "*", f"explode(sequence(0, {len(groups) - 1})) AS variant"
        )
        metrics_df = (
            scorer.predict(variants, "variant")
            .groupBy("variant")
            .agg(*error_measures("rmse"))
        )
        rmse_by_group = {
            groups[variant]: rmse for variant, rmse in sorted(metrics_df.collect())
        }
    test_df = [
        (name, rmse, rmse - rmse_by_group["none"])
        for name, rmse in rmse_by_group.items()
    ]
    return create_df_from_rows(
        spark, test_df, "dropped string, rmse double, rmse_increase double"
    )


def error_by_segment(
    spark: SparkSession, input_dir: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Return the physics model's holdout metrics by location, home type, room, circuit and hour."""
    readings, side_tables = load_physics_inputs(spark, input_dir)
    model = ConsumptionModel(side_tables, Ridge(penalty)).fit(
        readings, is_training_day()
    )
    scored = model.predict(held_out(readings), keep=CATEGORICAL_COLUMNS)
    metric_names = ["n_rows", "mean_actual", "bias", "rmse"]
    return (
        scored.groupBy(
            *CATEGORICAL_COLUMNS, "type", hour(TIME_COL).cast("string").alias("hour")
        )
        .agg(*error_measures(*metric_names))
        .unpivot(
            metric_names, [*CATEGORICAL_COLUMNS, "type", "hour"], "dimension", "segment"
        )
        .groupBy("dimension", "segment")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            expr("sum(n_rows * mean_actual) / sum(n_rows) AS mean_actual"),
            expr("sum(n_rows * bias) / sum(n_rows) AS bias"),
            expr("sqrt(sum(n_rows * rmse * rmse) / sum(n_rows)) AS rmse"),
        )
    )


def nonlinear_model_holdout(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return holdout predictions from ridge and from a model of each room's daily profile and cold-weather response."""
    readings, side_tables = load_physics_inputs(spark, input_dir)
    ridge_model = ConsumptionModel(side_tables, Ridge())
    profile_model = ConsumptionModel(side_tables, RoomProfiles(), only=ROOM_FEATURES)
    run_concurrently(
        spark,
        *(
            partial(model.fit, readings, is_training_day())
            for model in (ridge_model, profile_model)
        ),
    )
    scored = profile_model.predict(
        ridge_model.predict(held_out(readings)).withColumnRenamed(
            PREDICTION_COL, "ridge_predicted"
        )
    )
    return scored.selectExpr(
        "row_id", f"{LABEL_COL} AS actual", "ridge_predicted", PREDICTION_COL
    )


def upper_bound_forecast(
    spark: SparkSession, input_dir: str, quantile: float = 0.9
) -> DataFrame:
    """Predict an upper bound for each held-out reading at the given quantile."""
    readings, side_tables = load_physics_inputs(spark, input_dir)
    model = ConsumptionModel(
        side_tables, RoomQuantiles(quantile), only=ROOM_FEATURES
    ).fit(readings, is_training_day())
    scored = model.predict(held_out(readings))
    return scored.selectExpr(
        "row_id", f"{LABEL_COL} AS actual", f"{PREDICTION_COL} AS upper_wh"
    )
