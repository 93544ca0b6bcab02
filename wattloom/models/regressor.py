"""Common interface for all regressors."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import replace
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wattloom.features.table import FeatureTable, Layout
from wattloom.functions.numbers import at_least_zero
from wattloom.operators.readings import labelled
from wattloom.schemas import PREDICTION_COL
from wattloom.sources.files import Files


class FeatureMismatch(ValueError):
    """Raised when a table's feature layout does not match what the model expects."""


class Regressor(ABC):
    """Base class for regressors that fit and predict on feature tables and can be saved and loaded.

    Rows without a finite label are excluded from training. Predictions are never negative or null.
    A regressor that is unfitted, or was fitted on an empty table, predicts 0.
    """

    _kinds: ClassVar[dict[str, type[Regressor]]] = {}
    layout: Layout | None = None
    takes_matrix = False

    def __init_subclass__(cls) -> None:
        Regressor._kinds[cls.__name__] = cls

    def fit(self, train: FeatureTable) -> Self:
        if train.layout.packed and not self.takes_matrix:
            raise FeatureMismatch(
                f"this {type(self).__name__} needs its features in columns of their own"
            )
        self.layout = train.layout
        self._learn(replace(train, rows=labelled(train.rows)))
        return self

    def predict(
        self, features: FeatureTable, output_col: str = PREDICTION_COL
    ) -> DataFrame:
        """Return the table's rows with predictions in `output_col`."""
        if self.layout is not None and not self.layout.same_as(features.layout):
            raise FeatureMismatch(
                "the table's features or their levels differ from those of the fitted model"
            )
        if not self.is_fitted:
            return features.rows.withColumn(output_col, lit(0.0))
        return self._estimate(features.rows, output_col).withColumn(
            output_col, at_least_zero(col(output_col))
        )

    def save(self, path: str) -> None:
        """Save the regressor to a directory that does not already contain one."""
        if self.layout is None:
            raise ValueError("fit the regressor before saving it")
        self.layout.save(path)
        if self.is_fitted:
            self._save_state(path)
        metadata = {
            "kind": type(self).__name__,
            "settings": self.settings(),
            "is_fitted": self.is_fitted,
        }
        Files(self.layout.spark).write_json(f"{path}/regressor.json", metadata)

    @staticmethod
    def load(spark: SparkSession, path: str) -> Regressor:
        """Load a saved regressor of any registered subclass."""
        metadata = Files(spark).read_json(f"{path}/regressor.json")
        regressor = Regressor._kinds[metadata["kind"]](**metadata["settings"])
        regressor.layout = Layout.load(spark, path)
        if metadata["is_fitted"]:
            regressor._load_state(path)
        return regressor

    def settings(self) -> dict:
        """Return the constructor arguments."""
        return {}

    @property
    @abstractmethod
    def is_fitted(self) -> bool:
        """Whether the regressor has fitted state."""

    @abstractmethod
    def _learn(self, train: FeatureTable) -> None:
        """Fit on labelled rows. The table may be empty."""

    @abstractmethod
    def _estimate(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add raw predictions, which may be negative, as `output_col`."""

    @abstractmethod
    def _save_state(self, path: str) -> None:
        """Save the fitted state."""

    @abstractmethod
    def _load_state(self, path: str) -> None:
        """Load the state written by `_save_state`."""
