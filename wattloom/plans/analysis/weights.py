"""Analyse physics feature weights using Huber regression, lasso and clustered standard errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wattloom.features.physics import numeric_feature_names, load_physics_inputs
from wattloom.models.consumption import ConsumptionModel
from wattloom.models.linear import DEFAULT_PENALTY, Huber, Lasso
from wattloom.models.meter_sums import MeterSums
from wattloom.models.uncertainty import clustered_standard_errors
from wattloom.models.variables import CONSTANT, FIRST_FEATURE
from wattloom.models.weights import LinearWeights
from wattloom.operators.enrich import select_undeclared_columns
from wattloom.sources.outputs import OutputStore
from wattloom.sources.staging import create_df_from_rows, ensure_parallelism

ROBUST_FEATURES = (
    "floorarea",
    "temperature",
    "humidity",
    "windspeed",
    "num_residents",
    "num_appliances",
    "is_active",
    "physics_heat_loss",
    "physics_activity",
)


def robust_consumption_fit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    threshold: float = 100.0,
) -> DataFrame:
    """Fit weights robust to meter spikes using Huber loss, which is linear for residuals beyond `threshold` Wh."""
    readings, side_tables = load_physics_inputs(spark, input_dir)
    model = Huber(threshold)
    ConsumptionModel(side_tables, model, only=ROBUST_FEATURES).fit(
        ensure_parallelism(readings, "row_id")
    )
    OutputStore(spark, output_dir, "robust_consumption_fit").report(
        "accuracy", **model.accuracy()
    )
    return model.listing().select("feature", "weight")


def sparse_consumption_fit(
    spark: SparkSession, input_dir: str, strength: float = 0.02
) -> DataFrame:
    """Fit a lasso on the numeric features and flag those with non-zero weights as selected."""
    readings, side_tables = load_physics_inputs(spark, input_dir)
    model = Lasso(strength)
    ConsumptionModel(
        side_tables,
        model,
        only=numeric_feature_names(
            select_undeclared_columns(readings).columns, side_tables
        ),
    ).fit(readings)
    return model.listing().selectExpr("feature", "weight", "weight <> 0 AS selected")


def weight_uncertainty(
    spark: SparkSession, input_dir: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Return the physics model's weights with standard errors clustered by home, as a home's readings are correlated.

    Readings without a home form one additional cluster. Per-home sums are derived from the per-meter sums already
    computed for the fit, which avoids a second scan of the readings.
    """
    meter_sums = MeterSums.of(*load_physics_inputs(spark, input_dir))
    equations = meter_sums.equations()
    if (weights := equations.ridge(penalty)) is None:
        return create_df_from_rows(
            spark,
            [],
            "feature string, kind string, weight double, std_error double, n_groups bigint",
        )
    std_errors, n_groups = clustered_standard_errors(
        equations, penalty, meter_sums.residual_products(weights)
    )
    std_errors = LinearWeights.of_vector(
        weights.layout,
        std_errors[CONSTANT],
        std_errors[FIRST_FEATURE:],
        weights.accuracy,
    )
    weights_df = weights.listing().join(
        std_errors.listing().withColumnRenamed("weight", "std_error"),
        ["feature", "kind"],
    )
    return weights_df.withColumn("n_groups", lit(n_groups).cast("bigint"))
