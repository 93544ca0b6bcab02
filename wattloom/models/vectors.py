"""Conjugate gradient solvers. The distributed solver stores vectors as DataFrames, so they can have any length."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, zeroifnull

from wattloom.models.weights import MAX_STEPS, SolverAccuracy
from wattloom.sources.staging import IterationCheckpointer

# A linear operator on sparse vectors. Each vector has key columns and a `value` column; missing rows are treated as 0.
LinearMap = Callable[[DataFrame], DataFrame]


def conjugate_gradients(
    rhs_df: DataFrame,
    keys: Sequence[str],
    multiply: LinearMap,
    precondition: LinearMap,
    tolerance: float,
) -> tuple[DataFrame, SolverAccuracy]:
    """Solve a positive definite system to a relative residual of `tolerance`. `rhs_df` must have a row per unknown."""
    checkpointer = IterationCheckpointer(rhs_df.sparkSession)

    def apply_linear_map(
        state_df: DataFrame, column: str, linear_map: LinearMap
    ) -> tuple[DataFrame, float]:
        """Store `linear_map` applied to `column` as `mapped`. Return the new state and the two columns' dot product."""
        mapped_df = linear_map(
            state_df.selectExpr(*keys, f"{column} AS value")
        ).selectExpr(*keys, "value AS mapped")
        joined_df = (
            state_df.drop("mapped")
            .join(mapped_df, list(keys), "left")
            .withColumn("mapped", zeroifnull("mapped"))
        )
        return checkpointer.advance(
            joined_df, expr(f"coalesce(sum({column} * mapped), 0D)")
        )

    state_df = rhs_df.selectExpr(
        *keys, "0D AS solution", "value AS residual", "0D AS direction"
    )
    state_df, initial_rho = apply_linear_map(state_df, "residual", precondition)
    rho, beta, steps = initial_rho, 0.0, 0
    solution, residual, direction, mapped = map(
        col, ("solution", "residual", "direction", "mapped")
    )
    while rho > tolerance**2 * initial_rho and steps < MAX_STEPS:
        state_df = state_df.withColumn("direction", mapped + beta * direction)
        state_df, curvature = apply_linear_map(state_df, "direction", multiply)
        alpha, previous_rho = rho / curvature, rho
        state_df = state_df.withColumns(
            {
                "solution": solution + alpha * direction,
                "residual": residual - alpha * mapped,
            }
        )
        state_df, rho = apply_linear_map(state_df, "residual", precondition)
        beta, steps = rho / previous_rho, steps + 1
    accuracy = SolverAccuracy(
        "conjugate gradients",
        steps,
        math.sqrt(abs(rho / initial_rho)) if initial_rho else 0.0,
        tolerance,
    )
    return state_df.selectExpr(*keys, "solution AS value"), accuracy.required()


def local_conjugate_gradients(
    rhs: np.ndarray, multiply: Callable, precondition: Callable, tolerance: float
) -> tuple[np.ndarray, SolverAccuracy]:
    """Solve an in-memory system like `conjugate_gradients`, without running a Spark job per iteration."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = precondition(rhs)
    steps = 0
    initial_rho = rho = residual @ direction
    while rho > tolerance**2 * initial_rho and steps < MAX_STEPS:
        mapped_direction = multiply(direction)
        alpha = rho / (direction @ mapped_direction)
        previous_rho = rho
        solution = solution + alpha * direction
        residual = residual - alpha * mapped_direction
        preconditioned_residual = precondition(residual)
        rho = residual @ preconditioned_residual
        direction = preconditioned_residual + rho / previous_rho * direction
        steps = steps + 1
    accuracy = SolverAccuracy(
        "conjugate gradients",
        steps,
        math.sqrt(abs(rho / initial_rho)) if initial_rho else 0.0,
        tolerance,
    )
    return solution, accuracy.required()
