"""Model persistence following the `pyspark.ml` layout: params as metadata, with the fitted state stored alongside."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.ml import Model
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import SparkSession


class PersistableModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for models that are constructed without arguments and then load their state from a directory."""

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)

    @abstractmethod
    def save_learned(self, spark: SparkSession, path: str) -> None:
        """Save the fitted state that is not stored in params."""

    @abstractmethod
    def load_learned(self, spark: SparkSession, path: str) -> None:
        """Load the fitted state written by `save_learned`."""


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.save_learned(self.sparkSession, f"{path}/data")


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> PersistableModel:
        model = super().load(path)
        model.load_learned(self.sparkSession, f"{path}/data")
        return model
