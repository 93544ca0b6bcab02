"""Linear regressors: ridge, lasso, ridge with non-negative weights, and a fit that resists outliers."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Collection, Sequence
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from wattloom.features.table import FeatureTable
from wattloom.functions.sql_text import quoted
from wattloom.models import kernels
from wattloom.models.equations import NormalEquations
from wattloom.models.matrix import MatrixProductSums
from wattloom.models.regressor import Regressor
from wattloom.models.sparse import SparseProblem
from wattloom.models.weights import MAX_STEPS, SolverAccuracy, LinearWeights
from wattloom.schemas import LABEL_COL
from wattloom.sources.staging import create_df_from_rows, stage_columnar

DEFAULT_PENALTY = 10.0


class LinearRegressor(Regressor):
    """A regressor that predicts an intercept plus a weighted sum of the features."""

    weights: LinearWeights | None = None

    @property
    def is_fitted(self) -> bool:
        return self.weights is not None

    def listing(self) -> DataFrame:
        """Return the weights by `feature` and `kind`, or an empty DataFrame if there was no training data."""
        if self.weights is None:
            return create_df_from_rows(
                self.layout.spark, [], "feature string, kind string, weight double"
            )
        return self.weights.listing()

    def accuracy(self) -> dict:
        """Return the solver's convergence diagnostics."""
        return (self.weights or LinearWeights.zeros(self.layout)).accuracy.facts()

    def _estimate(self, df: DataFrame, output_col: str) -> DataFrame:
        return self.weights.score(df, output_col)

    def _save_state(self, path: str) -> None:
        self.weights.save(path)

    def _load_state(self, path: str) -> None:
        self.weights = LinearWeights.load(self.layout, path)


class LeastSquares(LinearRegressor):
    """A linear regressor that can be fitted from the normal equations alone."""

    n_rows: int = 0

    def fit_equations(
        self, equations: NormalEquations, segments: Collection[int] | None = None
    ) -> Self:
        """Fit from precomputed normal equations, using the given segments (default: all)."""
        self.layout, self.n_rows = equations.layout, equations.n_rows(segments)
        self.weights = self._solve(equations, segments) if self.n_rows else None
        return self

    def _learn(self, train: FeatureTable) -> None:
        self.fit_equations(NormalEquations.of(train))

    @abstractmethod
    def _solve(
        self, equations: NormalEquations, segments: Collection[int] | None
    ) -> LinearWeights:
        """Solve for the weights. The segments are guaranteed to contain at least one row."""


class Ridge(LeastSquares):
    """Minimises Σ(label − b − x·w)² + penalty·Σw², for any number of indicators or a pre-assembled matrix of any width.

    Features are unscaled and b is unpenalised. `without` lists features or encoded columns to exclude.
    """

    def __init__(self, penalty: float = DEFAULT_PENALTY, without: Sequence[str] = ()):
        if not penalty >= 0:
            raise ValueError(f"the penalty must be at least 0, not {penalty}")
        self.penalty = penalty
        self.without = tuple(without)

    def settings(self) -> dict:
        return {"penalty": self.penalty, "without": self.without}

    @property
    def takes_matrix(self) -> bool:
        return not self.without

    def _learn(self, train: FeatureTable) -> None:
        if not self.layout.packed:
            return super()._learn(train)
        model = MatrixProductSums.of(train.rows, self.layout.packed).ridge(self.penalty)
        self.weights = model.accuracy and LinearWeights.of_vector(
            self.layout, model.intercept, model.weights, model.accuracy
        )

    def _solve(
        self, equations: NormalEquations, segments: Collection[int] | None
    ) -> LinearWeights:
        return equations.ridge(self.penalty, segments, self.without)


class NonNegativeRidge(LeastSquares):
    """Ridge regression with non-negative weights, for features that can only increase consumption."""

    def __init__(self, penalty: float = DEFAULT_PENALTY):
        self.penalty = penalty

    def settings(self) -> dict:
        return {"penalty": self.penalty}

    def _solve(
        self, equations: NormalEquations, segments: Collection[int] | None
    ) -> LinearWeights:
        return equations.sparse(SparseProblem(self.penalty), segments)


class Lasso(LeastSquares):
    """Minimises Σ(label − b − x·w)²/2n + strength·t·Σ s|w|, which sets weak features' weights to exactly 0.

    s and t are the standard deviations of the feature and the label, so `strength` acts as a correlation threshold:
    a feature whose correlation with the residual is below it is not selected.
    """

    def __init__(self, strength: float = 0.02):
        self.strength = strength

    def settings(self) -> dict:
        return {"strength": self.strength}

    def _solve(
        self, equations: NormalEquations, segments: Collection[int] | None
    ) -> LinearWeights:
        return equations.sparse(
            SparseProblem(strength=self.strength, is_signed=True), segments
        )


class Huber(LinearRegressor):
    """Ridge regression on numeric features with Huber loss, which is linear for residuals beyond `threshold`.

    Each iteration is one pass over a staged copy of the data. The solver starts with iteratively reweighted least
    squares, which guarantees descent, and moves towards Newton's method while the objective keeps decreasing.
    """

    def __init__(
        self,
        threshold: float = 100.0,
        penalty: float = DEFAULT_PENALTY,
        tolerance: float = 1e-7,
    ):
        self.threshold = threshold
        self.penalty = penalty
        self.tolerance = tolerance

    def settings(self) -> dict:
        return {
            name: getattr(self, name) for name in ("threshold", "penalty", "tolerance")
        }

    def _learn(self, train: FeatureTable) -> None:
        if train.layout.vocabulary.width:
            raise ValueError("the Huber fit takes numeric features only")
        columns = (LABEL_COL, *train.layout.numeric)
        staged_df = stage_columnar(
            train.rows.selectExpr(
                *(f"{quoted(name)} AS x{idx}" for idx, name in enumerate(columns))
            )
        )
        self.weights = self._descend(staged_df, len(columns))

    def _descend(self, df: DataFrame, size: int) -> LinearWeights | None:
        penalties = np.diag([0.0] + [self.penalty] * (size - 1))
        candidate = np.zeros(size)
        damping = 1.0
        best_objective = np.inf
        for step in range(1, MAX_STEPS + 1):
            loss, neg_gradient, *hessians = self._sums(df, candidate)
            if not np.any(hessians):
                return None
            objective = loss + candidate @ penalties @ candidate
            if objective <= best_objective:
                (
                    best_weights,
                    best_objective,
                    descent,
                    (inlier_hessian, outlier_hessian),
                ) = (
                    candidate,
                    objective,
                    neg_gradient - penalties @ candidate,
                    hessians,
                )
                # The predicted decrease from a full Newton step estimates the optimality gap.
                predicted_decrease = descent @ _solve_semidefinite(
                    inlier_hessian + penalties + 1e-6 * outlier_hessian, descent
                )
                error = (
                    float(predicted_decrease / best_objective)
                    if best_objective
                    else 0.0
                )
                if error <= self.tolerance:
                    break
                damping = damping / 16 if step > 1 else damping
            else:
                damping = min(1.0, max(256 * damping, 1 / 16))
            candidate = best_weights + _solve_semidefinite(
                inlier_hessian + penalties + damping * outlier_hessian, descent
            )
        accuracy = SolverAccuracy(
            "damped Newton", step, error, self.tolerance
        ).required()
        return LinearWeights.of_vector(
            self.layout, best_weights[0], best_weights[1:], accuracy
        )

    def _sums(self, df: DataFrame, weights: np.ndarray) -> tuple:
        size = len(weights)
        kernel = partial(kernels.huber_sums, weights=weights, threshold=self.threshold)
        sums = (
            df.mapInArrow(kernel, "position int, total double")
            .groupBy("position")
            .sum("total")
            .toArrow()
        )
        totals = np.bincount(
            sums[0].to_numpy(), sums[1].to_numpy(), 1 + size + 2 * size * size
        )
        return (
            totals[0],
            totals[1 : 1 + size],
            *totals[1 + size :].reshape(2, size, size),
        )


def _solve_semidefinite(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    scale = np.sqrt(np.where(np.diag(matrix) > 0, np.diag(matrix), 1.0))
    return (
        np.linalg.lstsq(matrix / np.outer(scale, scale), rhs / scale, rcond=1e-14)[0]
        / scale
    )
