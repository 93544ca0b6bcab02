"""Cross-validation grouped by home, to measure how well the model generalises to unseen homes."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, lit, pmod

from wattloom.features.physics import NUMERIC_FEATURES, load_physics_inputs
from wattloom.models.consumption import ConsumptionModel
from wattloom.models.errors import error_measures
from wattloom.models.linear import Lasso, LeastSquares, Ridge
from wattloom.models.meter_sums import MeterSums, compute_meter_totals
from wattloom.models.mllib import MLlibRegressor
from wattloom.models.regressor import Regressor
from wattloom.models.scoring import PhysicsScorer
from wattloom.operators.enrich import SideTables, select_undeclared_columns
from wattloom.operators.readings import labelled
from wattloom.schemas import LABEL_COL, PREDICTION_COL
from wattloom.session import TIME_FORMAT_CONF, configured, run_concurrently
from wattloom.sources.outputs import OutputStore
from wattloom.sources.staging import stage

REGRESSORS = {
    "ridge": Ridge,
    "lasso": Lasso,
    "tree": lambda: MLlibRegressor(DecisionTreeRegressor(seed=0)),
}
UNDECLARED_LABEL = "undeclared_wh"


def validate_on_unseen_homes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    time_format: str | None = None,
    regressor: str = "ridge",
    folds: int = 5,
) -> DataFrame:
    """Return the physics model's out-of-fold metrics per home, with the mean contribution of undeclared columns.

    `regressor` is ridge, lasso or tree; contributions are null for a tree. Each fold's model is saved under `models`,
    and each reading's out-of-fold prediction under `predictions`.
    """
    if regressor not in REGRESSORS:
        raise ValueError(
            f"unknown regressor {regressor}; choose from {', '.join(REGRESSORS)}"
        )
    with configured(spark, {TIME_FORMAT_CONF: time_format}):
        readings, side_tables = load_physics_inputs(spark, input_dir)
    output = OutputStore(spark, output_dir, "validate_on_unseen_homes")
    scored = output.write(
        "predictions",
        predict_held_out_homes(
            output, readings, side_tables, REGRESSORS[regressor], folds
        ),
    )
    metric_exprs = *error_measures("n_rows", "bias", "rmse"), avg(
        UNDECLARED_LABEL
    ).alias(UNDECLARED_LABEL)
    return labelled(scored).groupBy("homeid", "fold").agg(*metric_exprs)


def predict_held_out_homes(
    output: OutputStore,
    readings: DataFrame,
    side_tables: SideTables,
    make_regressor: Callable[[], Regressor],
    n_folds: int,
) -> DataFrame:
    """Score each reading with a home ID using a median, vocabulary and weights fitted on the other folds only.

    A home's fold is its ID modulo `n_folds`. For least squares, all folds are fitted from one pass over the readings.
    """
    readings, fold_expr = readings.where("homeid IS NOT NULL"), pmod(
        "homeid", lit(n_folds)
    ).cast("int")
    meter_totals = (
        stage(compute_meter_totals(readings, side_tables)).table
        if isinstance(make_regressor(), LeastSquares)
        else None
    )

    def save_and_reload(model: ConsumptionModel, fold: int) -> ConsumptionModel:
        with output.drafting(f"models/{fold}") as staging_dir:
            model.save(staging_dir)
        return ConsumptionModel.load(
            output.spark, output.path(f"models/{fold}"), side_tables
        )

    def fit_predict_from_rows(fold: int, test_df: DataFrame) -> DataFrame:
        model = save_and_reload(
            ConsumptionModel(side_tables, make_regressor()).fit(
                readings.where(fold_expr != fold)
            ),
            fold,
        )
        return model.predict(test_df).withColumn(
            UNDECLARED_LABEL, lit(None).cast("double")
        )

    def fit_predict_from_sums(fold: int, test_df: DataFrame) -> DataFrame:
        meter_sums = MeterSums.of_totals(
            meter_totals.where(fold_expr != fold),
            side_tables,
            select_undeclared_columns(readings).columns,
        )
        equations = meter_sums.equations()
        model = save_and_reload(
            ConsumptionModel.of_parts(
                side_tables,
                meter_sums.recipe,
                make_regressor().fit_equations(equations),
            ),
            fold,
        )
        if (weights := model.regressor.weights) is None:
            return test_df.withColumns(
                dict.fromkeys((PREDICTION_COL, UNDECLARED_LABEL), lit(0.0))
            )
        extra_cols = weights.layout.numeric[len(NUMERIC_FEATURES) :]
        mean_contributions = equations.mean_contributions(weights)
        centred_extra_weights = weights.part(
            extra_cols, intercept=-sum(mean_contributions[name] for name in extra_cols)
        )
        scorer = PhysicsScorer(
            model.recipe, side_tables, [weights, centred_extra_weights]
        )
        return scorer.predict(scorer.prepare(test_df)).withColumn(
            UNDECLARED_LABEL, scorer.estimate(1)
        )

    def predict_fold(fold: int) -> DataFrame:
        scored = (
            fit_predict_from_rows if meter_totals is None else fit_predict_from_sums
        )(fold, readings.where(fold_expr == fold))
        return scored.select(
            "row_id",
            "homeid",
            fold_expr.alias("fold"),
            LABEL_COL,
            PREDICTION_COL,
            UNDECLARED_LABEL,
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            output.spark, *(partial(predict_fold, fold) for fold in range(n_folds))
        ),
    )
