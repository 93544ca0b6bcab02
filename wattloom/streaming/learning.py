"""Streaming jobs that update models incrementally. Each saves its models under `models/`, keyed by batch ID."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from wattloom.features.physics import SIDE_INPUTS, build_physics_side_tables
from wattloom.features.table import FeatureTable
from wattloom.models.consumption import ConsumptionModel
from wattloom.models.equations import NormalEquations
from wattloom.models.errors import error_measures
from wattloom.models.kernels import PRODUCTS_SCHEMA
from wattloom.models.linear import DEFAULT_PENALTY, Ridge
from wattloom.models.meter_sums import (
    MeterSums,
    merge_meter_totals,
    compute_meter_totals,
)
from wattloom.models.regressor import Regressor
from wattloom.models.weights import LinearWeights
from wattloom.operators.enrich import SideTables, select_undeclared_columns
from wattloom.operators.ranks import null_safe_join
from wattloom.operators.readings import labelled
from wattloom.sources.inputs import read_inputs, stream_input
from wattloom.sources.outputs import OutputStore
from wattloom.streaming.enrichment import LIVE_FEATURES, make_batch_enricher
from wattloom.streaming.running import run_foreach_batch

_DRIFT_CHECKS_SCHEMA = (
    "batch bigint, model_batch bigint, location string, n_rows bigint, rmse double, bias double, "
    "fitted_rmse double, fitted_bias double, drifted boolean"
)


class _BatchResultStore:
    """Stores results under a common path prefix, with one entry per batch that produced output."""

    def __init__(self, output: OutputStore, name: str):
        self.output, self.name = output, name

    def entry(self, batch_id: int) -> str:
        return f"{self.name}/{batch_id:010d}"

    def path(self, batch_id: int) -> str:
        return self.output.path(self.entry(batch_id))

    def batches(self) -> list[int]:
        return [
            int(name) for name in self.output.files.names(self.output.path(self.name))
        ]

    def has(self, batch_id: int) -> bool:
        return self.output.has(self.entry(batch_id))


class IncrementalRidge:
    """Ridge regression over all batches so far. Accumulates sufficient statistics to avoid rereading past batches."""

    def __init__(self, output: OutputStore, penalty: float = DEFAULT_PENALTY):
        self.output, self.penalty = output, penalty
        self.models = _BatchResultStore(output, "models")

    def apply(self, features: FeatureTable, batch_id: int) -> None:
        processed_ids = self.models.batches()
        if batch_id in processed_ids:
            return
        # Sums from different batches are only additive if they are centered on the same origin.
        equations = NormalEquations.of(replace(features, origin={}))
        if processed_ids:
            sums = self.output.spark.read.schema(PRODUCTS_SCHEMA).parquet(
                f"{self.models.path(processed_ids[-1])}/sums"
            )
            equations = NormalEquations(
                sums.unionByName(equations.entries.table),
                features.layout,
                equations.origin,
            )
        with self.output.drafting(self.models.entry(batch_id)) as staging_dir:
            equations.entries.table.write.parquet(f"{staging_dir}/sums")
            Ridge(self.penalty).fit_equations(equations).save(staging_dir)
            self.output.files.write_json(
                f"{staging_dir}/training.json", {"n_rows": equations.n_rows()}
            )

    def latest_weights(self) -> DataFrame:
        path = self.models.path(max(self.models.batches()))
        n_rows = self.output.files.read_json(f"{path}/training.json")["n_rows"]
        return (
            Regressor.load(self.output.spark, path)
            .listing()
            .selectExpr("feature", "weight", f"{n_rows}L AS n_rows")
        )


def stream_model_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Save a ridge model after each batch of labelled readings, equivalent to a full refit on all readings so far."""
    stream = stream_input(spark, input_dir, "readings", files_per_batch)
    enrich = make_batch_enricher(spark, input_dir)
    output = OutputStore(spark, output_dir, "stream_model_refresh")
    ridge = IncrementalRidge(output, penalty)

    def refresh_model(batch_df: DataFrame, batch_id: int) -> None:
        ridge.apply(
            FeatureTable.from_columns(
                enrich(batch_df).where("floorarea IS NOT NULL"), LIVE_FEATURES
            ),
            batch_id,
        )

    run_foreach_batch(stream, output, refresh_model, interval)
    return ridge.latest_weights()


@dataclass(frozen=True)
class DriftPolicy:
    """Per-location drift thresholds that trigger retraining.

    A location with at least `min_rows` rows in a batch has drifted if it was absent from the training data,
    or if its RMSE has increased or its bias has shifted by more than `tolerance` times its training RMSE.
    """

    tolerance: float = 0.25
    min_rows: int = 100


class DriftMonitor:
    """Evaluates the active model on each batch before training on that batch, and retrains it on drift.

    Retraining covers all readings so far without rereading them: each batch saves its per-meter totals, and each
    model saves the merged totals it was trained on. Every step commits one result, so a batch replayed after
    a restart runs only its unfinished steps.
    """

    def __init__(
        self, output: OutputStore, side_tables: SideTables, policy: DriftPolicy
    ):
        self.output = output
        self.side = side_tables
        self.policy = policy
        self.spark = output.spark
        self.totals, self.checks, self.models = (
            _BatchResultStore(output, name) for name in ("totals", "checks", "models")
        )

    def apply(self, readings: DataFrame, batch_id: int) -> None:
        if self.models.has(batch_id):
            return
        side_tables = self.side.needed_by(readings)
        model_batch_id = max(self.models.batches(), default=None)
        if not self.totals.has(batch_id):
            self.output.write(
                self.totals.entry(batch_id), compute_meter_totals(readings, side_tables)
            )
        if model_batch_id is not None and not self.checks.has(batch_id):
            self.output.write(
                self.checks.entry(batch_id),
                self._check(readings, side_tables, batch_id, model_batch_id),
            )
        if (
            model_batch_id is None
            or not self.log([batch_id]).where("drifted").isEmpty()
        ):
            self._retrain(
                batch_id, model_batch_id, select_undeclared_columns(readings).columns
            )

    def log(self, batch_ids: list[int] | None = None) -> DataFrame:
        """Return one drift check per evaluated batch and location; `model_batch` identifies the model evaluated."""
        return self.spark.read.schema(_DRIFT_CHECKS_SCHEMA).parquet(
            *map(self.checks.path, batch_ids or self.checks.batches())
        )

    def _check(
        self,
        readings: DataFrame,
        side_tables: SideTables,
        batch_id: int,
        model_batch_id: int,
    ) -> DataFrame:
        path = self.models.path(model_batch_id)
        scored = ConsumptionModel.load(self.spark, path, side_tables).predict(
            labelled(readings), keep=["location"]
        )
        batch_metrics = scored.groupBy("location").agg(
            *error_measures("n_rows", "rmse", "bias")
        )
        training_metrics = self.spark.read.parquet(f"{path}/errors")
        training_metrics = training_metrics.selectExpr(
            "location", "rmse AS fitted_rmse", "bias AS fitted_bias"
        )
        exceeds_tolerance = f"greatest(rmse - fitted_rmse, abs(bias - fitted_bias)) > {self.policy.tolerance} * fitted_rmse"
        drifted_sql = f"n_rows >= {self.policy.min_rows} AND coalesce({exceeds_tolerance}, true) AS drifted"
        joined_metrics = null_safe_join(
            batch_metrics, training_metrics, ["location"], "left"
        )
        return joined_metrics.selectExpr(
            f"{batch_id}L AS batch",
            f"{model_batch_id}L AS model_batch",
            "*",
            drifted_sql,
        )

    def _retrain(
        self, batch_id: int, model_batch_id: int | None, extra_cols: list[str]
    ) -> None:
        previous_paths = (
            []
            if model_batch_id is None
            else [f"{self.models.path(model_batch_id)}/totals"]
        )
        new_paths = (
            self.totals.path(i)
            for i in self.totals.batches()
            if model_batch_id is None or i > model_batch_id
        )
        with self.output.drafting(self.models.entry(batch_id)) as staging_dir:
            merge_meter_totals(
                self.spark.read.parquet(*previous_paths, *new_paths)
            ).write.parquet(f"{staging_dir}/totals")
            sums = MeterSums.of_totals(
                self.spark.read.parquet(f"{staging_dir}/totals"), self.side, extra_cols
            )
            ridge = Ridge().fit_equations(sums.equations())
            ConsumptionModel.of_parts(self.side, sums.recipe, ridge).save(staging_dir)
            sums.errors_by_location(
                ridge.weights or LinearWeights.zeros(ridge.layout)
            ).write.parquet(f"{staging_dir}/errors")


def retrain_on_drift(
    stream: DataFrame,
    side_tables: SideTables,
    output: OutputStore,
    policy: DriftPolicy,
    interval: str | None = None,
) -> DataFrame:
    """Run a `DriftMonitor` over a stream of raw readings and return its log. The first batch trains the first model."""
    monitor = DriftMonitor(output, side_tables, policy)
    run_foreach_batch(stream, output, monitor.apply, interval)
    return monitor.log()


def stream_drift_retraining(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    tolerance: float = DriftPolicy.tolerance,
    min_rows: int = DriftPolicy.min_rows,
) -> DataFrame:
    """Monitor the physics model's per-location errors on incoming readings, and retrain and replace it on drift."""
    stream = stream_input(spark, input_dir, "readings", files_per_batch, extra=True)
    side_tables = build_physics_side_tables(
        read_inputs(spark, input_dir, *SIDE_INPUTS, extra=True)
    )
    output = OutputStore(spark, output_dir, "stream_drift_retraining")
    return retrain_on_drift(
        stream, side_tables, output, DriftPolicy(tolerance, min_rows), interval
    )
