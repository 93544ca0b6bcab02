"""Additive home and day effects within each location.

Minimises sum((consumption - mean - home effect - day effect)^2) + penalty * sum(effect^2). Given the day effects,
each home effect has a closed form, so only the day effects are solved for. Locations are independent: each small
location is solved in a single task, and large ones by conjugate gradients with matrix-vector products run in Spark.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wattloom.models import kernels
from wattloom.models.vectors import conjugate_gradients
from wattloom.models.weights import SolverAccuracy
from wattloom.operators.lookup import Lookup
from wattloom.operators.ranks import split_large_groups
from wattloom.schemas import LABEL_COL
from wattloom.sources.staging import stage, stage_with_metrics

TOLERANCE = 1e-4
_DAY_KEYS = ("location", "day")


def _sum_over_home_sql(expr: str) -> str:
    """Return SQL for a window sum per home. Each home has one row per day, so the date range bounds partition size."""
    return f"sum({expr}) OVER (PARTITION BY homeid)"


def fit_effects(
    readings_df: DataFrame, penalty: float
) -> tuple[DataFrame, SolverAccuracy]:
    """Fit home and day effects to readings with `location`, `homeid` and `day` columns.

    Returns one row per home and day with `n`, `home_effect` and `day_effect`, and a guaranteed upper bound on
    the optimality gap. Raises an error if the tolerance is not met.
    """
    agg_exprs = (
        "count(*) AS n",
        f"avg({LABEL_COL}) AS mean",
        f"var_pop({LABEL_COL}) AS variance",
    )
    home_days, metrics = stage_with_metrics(
        readings_df.groupBy("location", "homeid", "day").agg(*map(F.expr, agg_exprs)),
        mean=F.expr("coalesce(try_divide(sum(n * mean), sum(n)), 0)"),
        noise=F.expr("coalesce(sum(n * variance), 0)"),
    )
    centred_sum = (col("n") * (col("mean") - metrics["mean"])).alias("excess")
    home_days = home_days.derive(
        home_days.table.select("location", "homeid", "day", "n", centred_sum)
    )

    small_df, large_df = split_large_groups(home_days, ["location"])
    solve = kernels.day_effects_of_location
    day_effects = small_df.groupBy("location").applyInArrow(
        lambda table: solve(table, penalty),
        "location string, day date, effect double, steps long",
    )
    if large_df is not None:
        day_effects = day_effects.unionByName(
            _solve_large_day_effects(
                large_df, penalty, TOLERANCE * metrics["noise"] / 4
            )
        )
    day_effects, solver_metrics = stage_with_metrics(
        day_effects.withColumnRenamed("effect", "day_effect"),
        steps=F.expr("coalesce(max(steps), 0)"),
    )

    home_effect_sql = f"{_sum_over_home_sql('excess - n * day_effect')} / ({_sum_over_home_sql('n')} + {penalty})"
    joined_df = (
        Lookup.of(day_effects, *_DAY_KEYS)
        .only("day_effect")
        .attach(home_days.table, ids=["homeid"])
    )
    fitted_df = stage(
        joined_df.withColumn("home_effect", F.expr(home_effect_sql))
    ).table
    return (
        fitted_df,
        _compute_accuracy(
            fitted_df, penalty, metrics["noise"], solver_metrics["steps"]
        ).required(),
    )


def _solve_large_day_effects(
    home_days_df: DataFrame, penalty: float, max_gap: float
) -> DataFrame:
    """Solve all large locations as one linear system, with vectors stored as one row per location and day."""
    home_days_df = stage(
        home_days_df.withColumn(
            "home_share", F.expr(f"n / ({_sum_over_home_sql('n')} + {penalty}D)")
        )
    ).table

    def subtract_home_effect_sql(expr: str) -> str:
        return f"{expr} - home_share * {_sum_over_home_sql(expr)}"

    terms_df = home_days_df.selectExpr(
        *_DAY_KEYS,
        f"{subtract_home_effect_sql('excess')} AS net",
        "n * (1 - home_share) AS own",
    )
    agg_exprs = (
        "sum(net) AS target",
        f"sum(own) + {penalty}D AS diagonal",
        "count(*) AS _n",
    )
    # The optimality gap is at most |residual|^2 / penalty, which determines the residual tolerance.
    gap_bound = F.expr(f"sum(target * target / diagonal) * max(diagonal) / {penalty}D")
    day_totals, metrics = stage_with_metrics(
        terms_df.groupBy(*_DAY_KEYS).agg(*map(F.expr, agg_exprs)), worst_gap=gap_bound
    )

    def multiply(vector_df: DataFrame) -> DataFrame:
        joined_df = Lookup.of(day_totals.derive(vector_df), *_DAY_KEYS).attach(
            home_days_df, ids=["homeid"], sizes=lambda: day_totals.table
        )
        grouped = joined_df.selectExpr(
            *_DAY_KEYS, f"{subtract_home_effect_sql('n * value')} AS net", "value"
        ).groupBy(*_DAY_KEYS)
        return grouped.agg(F.expr(f"sum(net) + {penalty}D * first(value) AS value"))

    def precondition(residuals_df: DataFrame) -> DataFrame:
        return residuals_df.join(day_totals.table, list(_DAY_KEYS)).selectExpr(
            *_DAY_KEYS, "value / diagonal AS value"
        )

    tolerance = (
        max(math.sqrt(max_gap / metrics["worst_gap"]), 1e-10)
        if metrics["worst_gap"]
        else 1.0
    )
    rhs_df = day_totals.table.selectExpr(*_DAY_KEYS, "target AS value")
    effects_df, accuracy = conjugate_gradients(
        rhs_df, _DAY_KEYS, multiply, precondition, tolerance
    )
    return effects_df.selectExpr(
        *_DAY_KEYS, "value AS effect", f"{accuracy.steps}L AS steps"
    )


def _compute_accuracy(
    fitted_df: DataFrame, penalty: float, within_group_ss: float, n_iterations: int
) -> SolverAccuracy:
    """Bound the relative optimality gap using the gradient. The home-effect gradient is 0 by construction."""
    residual_sql = "(excess - n * (home_effect + day_effect))"
    daily_df = fitted_df.groupBy("location", "day").agg(
        F.expr(f"sum({residual_sql}) - {penalty} * first(day_effect) AS slope"),
        F.expr(f"sum({residual_sql} * {residual_sql} / n) AS misfit"),
    )
    gap, lack_of_fit_ss = daily_df.selectExpr(
        f"sum(slope * slope) / {penalty}", "sum(misfit)"
    ).first()
    relative_gap = (
        gap / max(within_group_ss + lack_of_fit_ss - gap, gap) if gap else 0.0
    )
    return SolverAccuracy(
        "elimination and conjugate gradients", n_iterations, relative_gap, TOLERANCE
    )
