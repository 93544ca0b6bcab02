"""Evaluations that fit many models. Each scans the readings twice: once for all fits and once for all predictions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_date

from wattloom.features.physics import load_physics_inputs
from wattloom.functions.times import month_start
from wattloom.models.consumption import ConsumptionModel
from wattloom.models.equations import RidgeSpec
from wattloom.models.errors import error_measures
from wattloom.models.linear import DEFAULT_PENALTY, Ridge
from wattloom.models.meter_sums import MeterSums
from wattloom.models.scoring import PhysicsScorer
from wattloom.operators.lookup import Lookup
from wattloom.plans.evaluation.days import N_FOLDS, dated, day_fold
from wattloom.plans.forecasting.physics import MODEL
from wattloom.schemas import TIME_COL
from wattloom.sources.outputs import OutputStore
from wattloom.sources.staging import create_df_from_rows

PENALTIES = (0.1, 10.0, 1e3, 1e5, 1e7)


def tune_ridge_penalty(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    penalties: Sequence[float] = PENALTIES,
) -> DataFrame:
    """Select a penalty by five-fold cross-validation grouped by day, then refit on all folds and save the model.

    Ties on RMSE are broken in favour of the largest penalty.
    """
    readings, side_tables = load_physics_inputs(spark, input_dir)
    meter_sums = MeterSums.of(readings, side_tables, day_fold())
    equations = meter_sums.equations()
    specs = [
        RidgeSpec(penalty, set(range(N_FOLDS)) - {fold})
        for penalty in penalties
        for fold in range(N_FOLDS)
    ]
    scorer = PhysicsScorer(meter_sums.recipe, side_tables, equations.ridges(specs))
    rows = scorer.prepare(dated(readings).withColumn("fold", day_fold()))
    variants = rows.selectExpr(
        "*", f"explode(sequence(0, {len(penalties) - 1})) AS variant"
    )
    scored = scorer.predict(variants, f"variant * {N_FOLDS} + fold")
    metrics_df = scored.groupBy("variant").agg(*error_measures("n_rows", "rmse", "mae"))
    metrics_by_penalty = {
        float(penalties[row["variant"]]): row for row in sorted(metrics_df.collect())
    }
    best_penalty = min(
        metrics_by_penalty,
        key=lambda penalty: (metrics_by_penalty[penalty]["rmse"], -penalty),
        default=None,
    )
    if best_penalty is not None:
        with OutputStore(spark, output_dir, "tune_ridge_penalty").drafting(
            MODEL
        ) as staging_dir:
            ConsumptionModel.of_parts(
                side_tables,
                meter_sums.recipe,
                Ridge(best_penalty).fit_equations(equations),
            ).save(staging_dir)
    rows = [
        (penalty, *row[1:], penalty == best_penalty)
        for penalty, row in metrics_by_penalty.items()
    ]
    return create_df_from_rows(
        spark,
        rows,
        "penalty double, n_rows bigint, rmse double, mae double, is_best boolean",
    )


def monthly_backtest(
    spark: SparkSession,
    input_dir: str,
    penalty: float = DEFAULT_PENALTY,
    min_history: int = 1000,
) -> DataFrame:
    """Run an expanding-window backtest, evaluating each month with a model trained on all earlier months."""
    readings, side_tables = load_physics_inputs(spark, input_dir)
    month_start_day = unix_date(month_start(TIME_COL))
    meter_sums = MeterSums.of(readings, side_tables, month_start_day)
    equations = meter_sums.equations()
    months = list(equations.sizes)
    train_sizes = [0, *accumulate(equations.sizes.values())]
    eligible_indices = [
        month_idx
        for month_idx in range(len(months))
        if train_sizes[month_idx] >= min_history
    ]
    test_months = [
        (months[month_idx], model_idx, train_sizes[month_idx])
        for model_idx, month_idx in enumerate(eligible_indices)
    ]
    models = equations.ridges(
        [
            RidgeSpec(penalty, months[:month_idx])
            for month_idx in eligible_indices or [0]
        ]
    )
    scorer = PhysicsScorer(meter_sums.recipe, side_tables, models)
    model_lookup = Lookup(
        create_df_from_rows(spark, test_months, "day int, model int, n_train bigint"),
        len(test_months),
        {},
        ("day",),
    )
    test_df = model_lookup.attach(
        dated(readings).withColumn("day", month_start_day), "inner"
    )
    return (
        scorer.predict(scorer.prepare(test_df), "model")
        .groupBy("day", "n_train")
        .agg(*error_measures("n_rows", "rmse", "mae", "bias"))
        .selectExpr(
            "date_from_unix_date(day) AS month",
            "n_train",
            "n_rows AS n_test",
            "rmse",
            "mae",
            "bias",
        )
    )
