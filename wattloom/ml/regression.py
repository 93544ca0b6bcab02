"""Pipeline stages for this library's ridge regression and for clipping MLlib predictions at 0."""

from __future__ import annotations

from typing import Self

from pyspark.ml import Estimator, Transformer
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattloom.functions.numbers import at_least_zero
from wattloom.functions.sql_text import quoted
from wattloom.ml.persistence import PersistableModel
from wattloom.models.linear import DEFAULT_PENALTY, Ridge
from wattloom.models.matrix import MatrixModel, MatrixProductSums
from wattloom.models.mllib import from_vector
from wattloom.schemas import LABEL_COL, PREDICTION_COL


class _RidgeParams(HasFeaturesCol, HasLabelCol, HasPredictionCol):
    penalty = Param(
        Params._dummy(),
        "penalty",
        "the factor of the squared weights, 0 or more",
        TypeConverters.toFloat,
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(
            labelCol=LABEL_COL, predictionCol=PREDICTION_COL, penalty=DEFAULT_PENALTY
        )
        self._set(**params)

    def getPenalty(self) -> float:
        return self.getOrDefault(self.penalty)

    def setFeaturesCol(self, name: str) -> Self:
        return self._set(featuresCol=name)

    def setPredictionCol(self, name: str) -> Self:
        return self._set(predictionCol=name)


class RidgeRegression(
    _RidgeParams, Estimator, DefaultParamsReadable, DefaultParamsWritable
):
    """Minimises sum((label - b - dot(x, w))^2) + penalty * sum(w^2) exactly, over the rows with a finite label.

    Unlike `LinearRegression`, it scales neither the features nor the penalty and has no limit on the number of
    features. The features column can be any vector or array column. For vectors built by a recipe, one-hot features
    are aggregated by counting instead of multiplying.
    """

    def setPenalty(self, penalty: float) -> Self:
        return self._set(penalty=penalty)

    def setLabelCol(self, name: str) -> Self:
        return self._set(labelCol=name)

    def _fit(self, dataset: DataFrame) -> RidgeRegressionModel:
        model = self._copyValues(RidgeRegressionModel())
        penalty = self.getPenalty()
        columns = self.getFeaturesCol(), self.getLabelCol()
        if (features := from_vector(dataset, *columns)) is None:
            model.fitted = MatrixProductSums.of(dataset, *columns).ridge(penalty)
        elif weights := Ridge(penalty).fit(features).weights:
            model.fitted = MatrixModel(weights.intercept, weights.vector())
        return model


class RidgeRegressionModel(_RidgeParams, PersistableModel):
    """Appends a non-negative prediction. If fitted without labelled rows, it has no coefficients and predicts 0."""

    fitted = MatrixModel()

    @property
    def intercept(self) -> float:
        return self.fitted.intercept

    @property
    def coefficients(self) -> DenseVector:
        return DenseVector([] if self.fitted.weights is None else self.fitted.weights)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.fitted.predict(
            dataset, self.getFeaturesCol(), self.getPredictionCol()
        )

    def save_learned(self, spark: SparkSession, path: str) -> None:
        self.fitted.save(spark, path)

    def load_learned(self, spark: SparkSession, path: str) -> None:
        self.fitted = MatrixModel.load(spark, path)


class FloorAtZero(
    Transformer, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Clips negative predictions from any regressor to 0."""

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getPredictionCol(), at_least_zero(col(quoted(self.getPredictionCol())))
        )
