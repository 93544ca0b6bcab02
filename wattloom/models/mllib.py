"""Adapt any `pyspark.ml` regressor to this library's fit/predict interface."""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler, VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    transform,
    unwrap_udt,
    when,
    zeroifnull,
    zip_with,
)

from wattloom.features.table import FeatureTable, Layout
from wattloom.features.vocabulary import Vocabulary
from wattloom.functions.arrays import as_array
from wattloom.functions.numbers import finite_or_null
from wattloom.functions.sql_text import quoted
from wattloom.models.regressor import Regressor
from wattloom.schemas import LABEL_COL
from wattloom.sources.staging import stage_columnar

# Vector metadata key for the numeric feature count, followed by the indicator count of each encoded column.
_SIZES_METADATA_KEY = "wattloom_sizes"


def with_vector(features: FeatureTable, output_col: str = "features") -> DataFrame:
    """Add an ML vector column containing the numeric features followed by the one-hot indicators."""
    if features.layout.packed:
        values = transform(
            as_array(features.rows, features.layout.packed),
            lambda x: zeroifnull(finite_or_null(x)),
        )
        return features.rows.withColumn(output_col, array_to_vector(values))
    spans = list(features.layout.vocabulary.spans.values())
    numeric_cols = {
        f"_number_{i}": col(quoted(name))
        for i, name in enumerate(features.layout.numeric)
    }
    index_cols, one_hot_cols = (
        [f"_{prefix}_{i}" for i in range(len(spans))] for prefix in ("index", "block")
    )
    # Unseen categories get an extra index, which the encoder drops. Size metadata lets it skip a pass over the data.
    index_exprs = (
        expr(
            f"coalesce(get(filter(indicators, at -> at BETWEEN {span[0]} AND {span[-1]}), 0) - {span[0]}, {len(span)})"
        ).alias(
            name, metadata={"ml_attr": {"type": "nominal", "num_vals": len(span) + 1}}
        )
        for name, span in zip(index_cols, spans)
    )
    df = features.rows.select("*", *index_exprs).withColumns(numeric_cols)
    if spans:
        df = (
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols)
            .fit(df)
            .transform(df)
        )
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, *one_hot_cols], outputCol=output_col
    )
    df = assembler.transform(df).drop(*numeric_cols, *index_cols, *one_hot_cols)
    return df.withMetadata(
        output_col,
        df.schema[output_col].metadata
        | {_SIZES_METADATA_KEY: [len(numeric_cols), *map(len, spans)]},
    )


def from_vector(
    df: DataFrame, features_col: str, label_col: str
) -> FeatureTable | None:
    """Unpack a `with_vector` column into labelled features with placeholder names. Return None for any other column."""
    vector = col(quoted(features_col))
    metadata = df.select(quoted(features_col)).schema[0].metadata
    if _SIZES_METADATA_KEY not in metadata:
        return None
    n_numeric, *category_sizes = metadata[_SIZES_METADATA_KEY]
    vector_struct = unwrap_udt(vector)
    indices = coalesce(
        vector_struct["indices"], transform(vector_struct["values"], lambda _, i: i)
    )
    label = col(quoted(label_col)).cast("double").alias(LABEL_COL)
    non_zero_indices = zip_with(
        indices,
        vector_struct["values"],
        lambda i, value: when(value != 0, i - n_numeric),
    )
    df = df.select(
        label,
        vector.alias("vector"),
        F.filter(non_zero_indices, lambda i: i >= 0).alias("indicators"),
    )
    if numeric_cols := tuple(f"x{i}" for i in range(n_numeric)):
        df = VectorSlicer(
            inputCol="vector", outputCol="numbers", indices=list(range(n_numeric))
        ).transform(df)
        df = df.withColumn("numbers", vector_to_array("numbers"))
    df = df.selectExpr(
        LABEL_COL,
        "indicators",
        *(f"numbers[{i}] AS {name}" for i, name in enumerate(numeric_cols)),
    )
    return FeatureTable(
        df, Layout(numeric_cols, Vocabulary.unnamed(df.sparkSession, category_sizes))
    )


class MLlibRegressor(Regressor):
    """Wrapper for an estimator such as `GBTRegressor()`. Overrides its features, label and prediction columns."""

    takes_matrix = True

    def __init__(self, estimator: Estimator | None = None):
        self.estimator = estimator
        self.model: PipelineModel | None = None

    @property
    def is_fitted(self) -> bool:
        return self.model is not None

    def _learn(self, train: FeatureTable) -> None:
        # Estimators scan their input several times, so stage it to avoid recomputing the upstream joins.
        feature_cols = (
            [train.layout.packed] if train.layout.packed else train.layout.numeric
        )
        staged_df = stage_columnar(
            train.rows.selectExpr(LABEL_COL, "indicators", *map(quoted, feature_cols))
        )
        estimator = self.estimator.copy().setParams(
            featuresCol="_vector", labelCol=LABEL_COL, predictionCol="_estimate"
        )
        assembled_df = with_vector(FeatureTable(staged_df, train.layout), "_vector")
        self.model = (
            None
            if staged_df.isEmpty()
            else Pipeline(stages=[estimator]).fit(assembled_df)
        )

    def _estimate(self, df: DataFrame, output_col: str) -> DataFrame:
        scored_df = self.model.transform(
            with_vector(FeatureTable(df, self.layout), "_vector")
        )
        return scored_df.withColumn(output_col, col("_estimate")).drop(
            "_vector", "_estimate"
        )

    def _save_state(self, path: str) -> None:
        self.model.save(f"{path}/mllib")

    def _load_state(self, path: str) -> None:
        self.model = PipelineModel.load(f"{path}/mllib")
