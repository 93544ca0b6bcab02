"""Sparse least squares with a lasso penalty or a non-negativity constraint."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, row_number

from wattloom.models.variables import CONSTANT, FIRST_FEATURE, NOISE_THRESHOLD, TARGET
from wattloom.models.weights import MAX_STEPS, SolverAccuracy
from wattloom.session import MAX_DIRECT_WIDTH
from wattloom.sources.staging import (
    IterationCheckpointer,
    create_df_from_columns,
    create_df_from_rows,
)

TOLERANCE = 1e-8


def minimise_non_negative(
    hessian: np.ndarray, rhs: np.ndarray, tolerance: float = 1e-9
) -> tuple[np.ndarray, SolverAccuracy]:
    """Minimise `x @ hessian @ x / 2 - rhs @ x` subject to x >= 0 with the Lawson-Hanson active-set method."""
    # A tiny ridge term keeps the system solvable when features are exactly collinear.
    hessian = hessian + 1e-12 * np.eye(len(rhs))
    x, steps = np.zeros(len(rhs)), 0
    while True:
        neg_gradient = rhs - hessian @ x
        violations = np.where(x > 0, 0.0, neg_gradient)
        if violations.max(initial=0.0) <= tolerance or steps > 10 * len(rhs):
            error = np.where(x > 0, np.abs(neg_gradient), violations).max(initial=0.0)
            return (
                x,
                SolverAccuracy("active set", steps, float(error), tolerance).required(),
            )
        is_free = x > 0
        is_free[violations.argmax()] = True
        while True:
            candidate = np.zeros(len(rhs))
            candidate[is_free] = np.linalg.solve(
                hessian[np.ix_(is_free, is_free)], rhs[is_free]
            )
            blocking = np.flatnonzero(candidate < 0)
            if not len(blocking):
                break
            step_sizes = x[blocking] / (x[blocking] - candidate[blocking])
            x = np.maximum(x + step_sizes.min() * (candidate - x), 0.0)
            is_free[blocking[step_sizes.argmin()]] = False
        x, steps = candidate, steps + 1


@dataclass(frozen=True)
class SparseProblem:
    """Ridge `penalty` on raw weights and lasso `strength` on standardised weights. `is_signed` allows negative weights."""

    penalty: float = 0.0
    strength: float = 0.0
    is_signed: bool = False

    def minimise(
        self, hessian: np.ndarray, rhs: np.ndarray
    ) -> tuple[np.ndarray, SolverAccuracy]:
        """Solve exactly for the standardised weights of a problem that fits in memory."""
        # Writing a signed weight as the difference of two non-negative parts makes its penalty linear.
        signs = np.array([1.0, -1.0][: 1 + self.is_signed])
        split_problem = (
            np.kron(np.outer(signs, signs), hessian),
            np.kron(signs, rhs) - self.strength,
        )
        split_weights, accuracy = minimise_non_negative(*split_problem)
        return signs @ split_weights.reshape(len(signs), len(rhs)), accuracy

    def solve(self, gram_entries: DataFrame) -> tuple[DataFrame, SolverAccuracy]:
        """Solve each segment from its staged Gram matrix entries, for any number of features.

        Uses block coordinate descent: each step minimises exactly over the features with the largest KKT violations,
        as many as fit in memory, so one step is enough if all fit. Returns a `value` per `segment` and `variable`.
        The `CONSTANT` variable holds the intercept, and features without a row have weight 0.
        """
        spark = gram_entries.sparkSession
        checkpointer = IterationCheckpointer(gram_entries.sparkSession)
        intercepts, state = self._start(gram_entries)
        block_size = max(
            int(MAX_DIRECT_WIDTH.of(spark) / math.sqrt(len(intercepts) or 1)), 2
        )
        feature_gram = gram_entries.where(col("i") >= FIRST_FEATURE)
        symmetric_gram = feature_gram.union(
            feature_gram.where("i <> j").select("segment", "j", "i", "total")
        )
        violation_window = Window.partitionBy("segment").orderBy(
            desc("miss"), F.abs("value").desc(), "variable"
        )

        neg_gradient_sql = "pull / (scale * label_scale)"
        violation_at_zero_sql = f"greatest({f'abs({neg_gradient_sql})' if self.is_signed else neg_gradient_sql} - {self.strength}D, 0D)"
        violation = expr(
            f"IF(value = 0, {violation_at_zero_sql}, abs({neg_gradient_sql} - {self.strength}D * sign(value)))"
        )
        for steps in range(MAX_STEPS):
            state, error = checkpointer.advance(
                state.withColumn("miss", violation), expr("coalesce(max(miss), 0D)")
            )
            if error <= TOLERANCE:
                break
            block = state.withColumn("rank", row_number().over(violation_window)).where(
                col("rank") <= block_size
            )
            updates = self._moves(block.toArrow().to_pandas(), feature_gram)
            mean_shifts = (
                (updates["mean"] * updates["move"]).groupby(updates["segment"]).sum()
            )
            intercepts = {
                segment: value - mean_shifts.get(segment, 0.0)
                for segment, value in intercepts.items()
            }
            state = self._moved(state, symmetric_gram, updates, mean_shifts)
        intercept_rows = [
            (segment, CONSTANT, value) for segment, value in intercepts.items()
        ]
        intercepts_df = create_df_from_rows(
            spark, intercept_rows, "segment int, variable int, value double"
        )
        accuracy = SolverAccuracy(
            "active sets in blocks", steps, error, TOLERANCE
        ).required()
        return (
            intercepts_df.union(state.select("segment", "variable", "value")),
            accuracy,
        )

    def _start(self, gram_entries: DataFrame) -> tuple[dict[int, float], DataFrame]:
        """Return each segment's mean label and each non-constant feature's mean, scale and `pull` (half the negative gradient)."""

        def sum_entry(i: int | str, j: int | str, alias: str) -> Column:
            return expr(f"sum(IF(i = {i} AND j = {j}, total, 0D)) AS {alias}")

        label_sums = (
            sum_entry(CONSTANT, CONSTANT, "n"),
            sum_entry(CONSTANT, TARGET, "y"),
            sum_entry(TARGET, TARGET, "yy"),
        )
        label_sums = (
            gram_entries.where(col("j") <= TARGET)
            .groupBy("segment")
            .agg(*label_sums)
            .collect()
        )
        label_stats = [
            (
                segment,
                n,
                y / n,
                math.sqrt(max(yy - y * y / n, NOISE_THRESHOLD * yy)) or 1.0,
            )
            for segment, n, y, yy in label_sums
        ]
        label_stats_df = create_df_from_rows(
            gram_entries.sparkSession,
            label_stats,
            "segment int, n double, label double, label_scale double",
        )
        feature_stats_df = (
            gram_entries.where(f"j >= {FIRST_FEATURE} AND (i <= {TARGET} OR i = j)")
            .groupBy("segment", col("j").alias("variable"))
            .agg(
                sum_entry(CONSTANT, "j", "x"),
                sum_entry(TARGET, "j", "xy"),
                sum_entry("j", "j", "xx"),
            )
            .join(broadcast(label_stats_df), "segment")
            .where(f"xx - x * x / n > {NOISE_THRESHOLD} * xx")
        )
        scale_sql = f"sqrt(xx - x * x / n + {self.penalty}D) AS scale"
        state_exprs = (
            "n",
            "label_scale",
            "x / n AS mean",
            scale_sql,
            "xy - x * label AS pull",
            "0D AS value",
        )
        return {
            segment: mean for segment, _, mean, _ in label_stats
        }, feature_stats_df.selectExpr("segment", "variable", *state_exprs)

    def _moves(self, block: pd.DataFrame, feature_gram: DataFrame) -> pd.DataFrame:
        """Solve the block's subproblem and return its features with each weight update in `move`."""
        block_keys = create_df_from_columns(
            feature_gram.sparkSession,
            [block["segment"], block["variable"]],
            "segment int, i int",
        )
        for index_col in ("i", "j"):
            feature_gram = feature_gram.join(
                broadcast(block_keys.toDF("segment", index_col)),
                ["segment", index_col],
                "left_semi",
            )
        feature_gram = feature_gram.toArrow().to_pandas().groupby("segment")
        updates = []
        for segment, group in block.sort_values("variable").groupby("segment"):
            mean, scale, neg_gradient, weights = (
                group[name].to_numpy() for name in ("mean", "scale", "pull", "value")
            )
            n, label_scale, entries = (
                group["n"].iloc[0],
                group["label_scale"].iloc[0],
                feature_gram.get_group(segment),
            )
            i, j = (
                np.searchsorted(group["variable"], entries[index_col])
                for index_col in ("i", "j")
            )
            block_gram = np.zeros((len(group), len(group)))
            block_gram[i, j] = block_gram[j, i] = entries["total"]
            scatter = (
                block_gram
                - n * np.outer(mean, mean)
                + self.penalty * np.eye(len(group))
            )
            solution, _ = self.minimise(
                scatter / np.outer(scale, scale),
                (neg_gradient + scatter @ weights) / (scale * label_scale),
            )
            updates.append(group.assign(move=solution * label_scale / scale - weights))
        return pd.concat(updates)

    def _moved(
        self,
        state: DataFrame,
        symmetric_gram: DataFrame,
        updates: pd.DataFrame,
        mean_shifts: pd.Series,
    ) -> DataFrame:
        spark = state.sparkSession
        join_keys = ["segment", "variable"]
        updates = create_df_from_columns(
            spark,
            [updates[name] for name in (*join_keys, "move")],
            "segment int, j int, move double",
        )
        mean_shifts = create_df_from_rows(
            spark, mean_shifts.items(), "segment int, shift double"
        )
        gradient_terms = symmetric_gram.join(
            broadcast(updates), ["segment", "j"]
        ).groupBy("segment", col("i").alias("variable"))
        joined_df = (
            state.join(
                gradient_terms.agg(expr("sum(total * move) AS effect")),
                join_keys,
                "left",
            )
            .join(broadcast(updates.toDF(*join_keys, "move")), join_keys, "left")
            .join(broadcast(mean_shifts), "segment")
            .fillna(0.0, ["effect", "move"])
        )
        neg_gradient = expr(
            f"pull - (effect - n * mean * shift + {self.penalty}D * move)"
        )
        return joined_df.withColumns(
            {"pull": neg_gradient, "value": expr("value + move")}
        ).select(state.columns)
