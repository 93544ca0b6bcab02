"""Pipeline stages that build a feature vector from raw readings using any of the three recipes.

Undeclared columns become features only if they have the `reading_` prefix that `read_input` adds. Others, such as
cross-validation fold columns, are passed through unchanged.
"""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import replace
from typing import Self

from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wattloom.features.encoded import ENCODED_RECIPES, PERIOD_COLUMNS
from wattloom.features.physics import (
    SIDE_INPUTS,
    PhysicsRecipe,
    build_physics_side_tables,
)
from wattloom.features.table import FeatureTable, Layout
from wattloom.ml.persistence import PersistableModel
from wattloom.models.mllib import with_vector
from wattloom.operators.columns import with_backup_columns
from wattloom.operators.enrich import (
    SideTables,
    select_undeclared_columns,
    with_forward_filled_weather,
)
from wattloom.operators.readings import to_readings_schema
from wattloom.operators.side_store import SIDE_DATASETS, SideStore
from wattloom.operators.weather import MEASURES, METRICS
from wattloom.schemas import TRAIN
from wattloom.sources.inputs import read_inputs


def _select_source_columns(df: DataFrame) -> DataFrame:
    return df.drop(
        *(
            name
            for name in select_undeclared_columns(df).columns
            if not name.startswith("reading_")
        )
    )


class _RecipeParams(HasOutputCol):
    """Shared recipe params. Side tables are referenced by path, not copied, so a saved stage can use newer ones."""

    sideDir = Param(
        Params._dummy(),
        "sideDir",
        "the input folder that holds the side tables",
        TypeConverters.toString,
    )
    sideStore = Param(
        Params._dummy(),
        "sideStore",
        "a published store to use instead",
        TypeConverters.toString,
    )
    _metrics = METRICS

    def __init__(self, **params):
        super().__init__()
        self._setDefault(outputCol="features")
        self._set(**params)
        self._opened: dict[tuple, SideTables] = {}

    def setSideDir(self, input_dir: str) -> Self:
        """Set the input directory for the side tables and clear `sideStore`."""
        self.clear(self.sideStore)
        return self._set(sideDir=input_dir)

    def setSideStore(self, path: str) -> Self:
        return self._set(sideStore=path)

    def setOutputCol(self, name: str) -> Self:
        return self._set(outputCol=name)

    def _side_tables(self, spark: SparkSession) -> SideTables:
        """Return the side tables from a cache shared by this stage, its copies and the models it fits."""
        source_param = self.sideStore if self.isSet(self.sideStore) else self.sideDir
        if not self.isSet(source_param):
            raise ValueError("set sideDir or sideStore")
        path = self.getOrDefault(source_param)
        if (cache_key := (spark, source_param.name, path)) not in self._opened:
            store = SideStore(spark, path) if source_param.name == "sideStore" else None
            self._opened[cache_key] = (
                store.side_tables(self._metrics)
                if store
                else self._prepare(spark, path)
            )
        return self._opened[cache_key]

    def _prepare(self, spark: SparkSession, input_dir: str) -> SideTables:
        return SideTables(read_inputs(spark, input_dir, *SIDE_DATASETS, extra=True))

    def _handed_to[M: _RecipeModel](self, model: M) -> M:
        model._opened = self._opened
        return self._copyValues(model)


class _RecipeModel(PersistableModel):
    def _transform(self, dataset: DataFrame) -> DataFrame:
        df, restore_exprs = with_backup_columns(dataset.drop(self.getOutputCol()))
        features = self._features(df, self._side_tables(dataset.sparkSession))
        vector_df = with_vector(features, "_vector").selectExpr(
            *restore_exprs, "_vector"
        )
        return vector_df.withColumnRenamed("_vector", self.getOutputCol())

    @abstractmethod
    def _features(self, df: DataFrame, side_tables: SideTables) -> FeatureTable: ...


class _PhysicsParams(_RecipeParams):
    only = Param(
        Params._dummy(),
        "only",
        "if set, the only numeric features to make",
        TypeConverters.toListString,
    )
    _metrics = MEASURES

    def _prepare(self, spark: SparkSession, input_dir: str) -> SideTables:
        return build_physics_side_tables(
            read_inputs(spark, input_dir, *SIDE_INPUTS, extra=True)
        )


class PhysicsFeatures(
    _PhysicsParams, Estimator, DefaultParamsReadable, DefaultParamsWritable
):
    """Learns the median floor area and the vocabulary for the physics recipe."""

    def _fit(self, dataset: DataFrame) -> PhysicsFeaturesModel:
        model = self._handed_to(PhysicsFeaturesModel())
        feature_subset = self.extractParamMap().get(self.only)
        model.recipe = PhysicsRecipe.fit(
            _select_source_columns(dataset),
            self._side_tables(dataset.sparkSession),
            feature_subset,
        )
        return model


class PhysicsFeaturesModel(_PhysicsParams, _RecipeModel):
    """Appends the feature vector described by `recipe.layout` to raw rows, leaving other columns unchanged."""

    recipe: PhysicsRecipe

    def _features(self, df: DataFrame, side_tables: SideTables) -> FeatureTable:
        return self.recipe.transform(df, side_tables)

    def save_learned(self, spark: SparkSession, path: str) -> None:
        self.recipe.save(path)

    def load_learned(self, spark: SparkSession, path: str) -> None:
        self.recipe = PhysicsRecipe.load(spark, path)


class _EncodedParams(_RecipeParams):
    time = Param(
        Params._dummy(),
        "time",
        "how times are encoded: cyclic or calendar",
        TypeConverters.toString,
    )
    without = Param(
        Params._dummy(),
        "without",
        "text columns that get no indicators",
        TypeConverters.toListString,
    )

    def __init__(self, **params):
        super().__init__(**params)
        self._setDefault(time="cyclic", without=list(PERIOD_COLUMNS))


class EncodedFeatures(
    _EncodedParams, Estimator, DefaultParamsReadable, DefaultParamsWritable
):
    """Learns the cyclic or calendar recipe's vocabulary from the training rows. Unseen categories get no indicator."""

    def _fit(self, dataset: DataFrame) -> EncodedFeaturesModel:
        side_tables = self._side_tables(dataset.sparkSession)
        model = self._handed_to(EncodedFeaturesModel())
        recipe = ENCODED_RECIPES[self.getOrDefault(self.time)].with_extras(
            side_tables.extra_columns(_select_source_columns(dataset))
        )
        model.layout = recipe.without(self.getOrDefault(self.without)).learn_layout(
            _select_source_columns(dataset), side_tables
        )
        return model


class EncodedFeaturesModel(_EncodedParams, _RecipeModel):
    """Appends the feature vector to raw rows. Missing weather values are forward-filled in `row_id` or `id` order."""

    layout: Layout

    def _features(self, df: DataFrame, side_tables: SideTables) -> FeatureTable:
        vocabulary = self.layout.vocabulary
        recipe = ENCODED_RECIPES[self.getOrDefault(self.time)]
        recipe = replace(
            recipe, numeric=self.layout.numeric, encoded=tuple(vocabulary.sizes)
        )
        readings_df = (
            df if "row_id" in df.columns else to_readings_schema(df)
        ).withColumn("split", lit(TRAIN))
        return recipe.from_carried(
            with_forward_filled_weather(readings_df, side_tables),
            side_tables,
            vocabulary,
        )

    def save_learned(self, spark: SparkSession, path: str) -> None:
        self.layout.save(path)

    def load_learned(self, spark: SparkSession, path: str) -> None:
        self.layout = Layout.load(spark, path)
