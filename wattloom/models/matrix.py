"""Ridge regression on a pre-assembled feature matrix: one array or ML vector column of any width, not a column per feature."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_size, col, concat, greatest, lit

from wattloom.functions.arrays import (
    as_array,
    require_width,
    is_array_or_vector,
    weighted_sum,
)
from wattloom.functions.numbers import is_finite
from wattloom.functions.sql_text import quoted
from wattloom.models.regressor import FeatureMismatch
from wattloom.models.tiles import SquareMatrix, gram_from_rows, solve_ridge_from_sums
from wattloom.models.variables import CONSTANT, FIRST_FEATURE, TARGET
from wattloom.models.weights import SolverAccuracy
from wattloom.schemas import LABEL_COL, PREDICTION_COL
from wattloom.sources.files import Files


@dataclass(frozen=True, eq=False)
class MatrixModel:
    """An intercept and one weight per feature index. If `weights` is None, the model is unfitted and predicts 0."""

    intercept: float = 0.0
    weights: np.ndarray | None = None
    accuracy: SolverAccuracy | None = None

    def predict(
        self, df: DataFrame, features_col: str, output_col: str = PREDICTION_COL
    ) -> DataFrame:
        """Add the prediction column, floored at 0. A null or wrong-width feature vector fails the job."""
        if self.weights is None:
            return df.withColumn(output_col, lit(0.0))
        return df.withColumn(
            output_col,
            greatest(
                weighted_sum(df, features_col, self.intercept, self.weights), lit(0)
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        weights = None if self.weights is None else self.weights.tolist()
        Files(spark).write_json(
            f"{path}/matrix_model.json",
            {"intercept": self.intercept, "weights": weights},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> MatrixModel:
        saved = Files(spark).read_json(f"{path}/matrix_model.json")
        return cls(
            saved["intercept"],
            None if saved["weights"] is None else np.array(saved["weights"], float),
        )


@dataclass(frozen=True, eq=False)
class MatrixProductSums:
    """Gram matrix of the constant 1, the label and the features, shifted by `origin`. Fields are None for empty input."""

    products: SquareMatrix | None = None
    origin: np.ndarray | None = None

    @classmethod
    def of(
        cls, df: DataFrame, features_col: str, label_col: str = LABEL_COL
    ) -> MatrixProductSums:
        """Compute the Gram matrix over the rows with a finite label. The result can be reused for any penalty.

        All labelled rows must have the same width. Null and non-finite feature values are treated as 0.
        """
        if not is_array_or_vector(df, features_col):
            raise FeatureMismatch(f"{features_col} is neither an array nor a vector")
        features = as_array(df, features_col)
        label = col(quoted(label_col)).cast("double")
        df = df.where(is_finite(label))
        variables = concat(array(lit(1.0), label), features)
        if (first_row := df.select(variables).first()) is None:
            return cls()
        if first_row[0] is None:
            raise FeatureMismatch(f"a labelled row has no {features_col}")
        # Shifting by the first row preserves precision for features far from 0 and makes constant features exactly 0.
        origin = np.nan_to_num(np.array(first_row[0], float), posinf=0, neginf=0)
        origin[CONSTANT] = 0
        validated = require_width(
            variables, array_size(features), len(origin) - FIRST_FEATURE
        )
        return cls(
            gram_from_rows(df.select(validated.alias("variables")), origin), origin
        )

    def ridge(self, penalty: float) -> MatrixModel:
        """Minimise Σ(label − b − x·w)² + penalty·Σw². With collinear features, return the minimum-norm solution."""
        if not penalty >= 0:
            raise ValueError(f"the penalty must be at least 0, not {penalty}")
        if self.products is None:
            return MatrixModel()
        intercept, weights, accuracy = solve_ridge_from_sums(self.products, penalty)
        offset = self.origin[TARGET] - self.origin[FIRST_FEATURE:] @ weights
        return MatrixModel(float(intercept + offset), weights, accuracy)
