"""Statistics of the physics features over the labelled readings."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from wattloom.features.physics import LinearFeature, PhysicsRecipe, load_physics_inputs
from wattloom.functions.sql_text import double_literal, quoted, text_literal
from wattloom.models.equations import NormalEquations
from wattloom.models.meter_sums import (
    MeterSums,
    merge_meter_totals,
    labelled_signals,
    get_signal_names,
    id_origin_aggregates,
    get_varying_features,
)
from wattloom.operators.columns import replace_columns
from wattloom.operators.enrich import select_undeclared_columns
from wattloom.schemas import LABEL_COL, METER_KEY, ROOM_KEY
from wattloom.session import run_concurrently
from wattloom.sources.staging import stage, stage_with_metrics

_SIGNAL_AGGREGATES = {
    "mean": "avg({0})",
    "variance": "var_pop({0})",
    "covariance": f"covar_pop({{0}}, {LABEL_COL})",
    "low": "min({0})",
    "high": "max({0})",
}


def feature_statistics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise each numeric physics feature and its correlation with consumption to identify uninformative ones.

    Readings are pre-aggregated by meter to avoid unpivoting every reading into one row per feature.
    """
    readings, side_tables = load_physics_inputs(spark, input_dir)
    extra_cols = select_undeclared_columns(readings).columns
    features = {
        name: feature
        for name, feature in get_varying_features(extra_cols).items()
        if name != LABEL_COL
    }

    def summarise_meters() -> tuple:
        signals = get_signal_names(extra_cols)
        aggs = (
            f"{sql.format(name)} AS {name}_{stat}"
            for name in signals
            for stat, sql in _SIGNAL_AGGREGATES.items()
        )
        nonzero_aggs = (
            f"count_if({feature.signal} <> {feature.root}D) AS nonzero_{i}"
            for i, feature in enumerate(features.values())
        )
        return stage_with_metrics(
            labelled_signals(readings, side_tables)
            .groupBy(*METER_KEY)
            .agg(*map(expr, ("count(*) AS n", *aggs, *nonzero_aggs))),
            mean=expr(f"try_divide(sum(n * {LABEL_COL}_mean), sum(n))"),
            varies=expr(
                f"coalesce(min({LABEL_COL}_low) < max({LABEL_COL}_high), false)"
            ),
            **id_origin_aggregates(),
        )

    recipe, (meters, global_stats) = run_concurrently(
        spark, lambda: PhysicsRecipe.fit(readings, side_tables), summarise_meters
    )
    meters = recipe.with_fixed_features(meters.table, side_tables)
    meters = meters.withColumn(
        "label_offset", col(f"{LABEL_COL}_mean") - (global_stats["mean"] or 0.0)
    )
    shared_cols = ["n", "label_offset", f"{LABEL_COL}_variance"]
    fixed_stat_exprs = (
        "mean",
        "0D AS variance",
        "0D AS covariance",
        "mean AS low",
        "mean AS high",
    )
    fixed_cols = [
        quoted(name) for name in recipe.layout.numeric if name not in features
    ]
    fixed_df = meters.unpivot(shared_cols, fixed_cols, "feature", "mean")
    fixed_df = fixed_df.selectExpr(
        *shared_cols, "feature", *fixed_stat_exprs, "IF(mean = 0, 0, n) AS nonzero"
    )
    scaled_stats_sql = ", ".join(
        _scaled_feature_stats_sql(i, *item) for i, item in enumerate(features.items())
    )
    varying_df = meters.selectExpr(
        *shared_cols, f"stack({len(features)}, {scaled_stats_sql})"
    )

    origin_sql = " ".join(
        f"WHEN '{name}' THEN {double_literal(global_stats[name])}" for name in ROOM_KEY
    )
    stats_df = fixed_df.union(varying_df).withColumn(
        "offset", expr(f"mean - CASE feature {origin_sql} ELSE 0D END")
    )
    totals = stats_df.groupBy("feature").agg(
        F.sum("nonzero").alias("n_nonzero"),
        F.min("low").alias("minimum"),
        F.max("high").alias("maximum"),
        expr("sum(n * mean) / sum(n) AS mean"),
        expr(
            "sum(n * (variance + offset * offset)) / sum(n) - pow(sum(n * offset) / sum(n), 2) AS variance"
        ),
        expr("sum(n * (covariance + offset * label_offset)) / sum(n) AS covariance"),
        expr(
            f"sum(n * ({LABEL_COL}_variance + label_offset * label_offset)) / sum(n) AS label_variance"
        ),
    )
    stddev = expr("IF(minimum = maximum, 0D, sqrt(greatest(variance, 0D)))")
    correlation = f"IF({global_stats['varies']}, try_divide(covariance, stddev * sqrt(label_variance)), NULL)"
    columns = (
        "feature",
        "n_nonzero",
        "mean",
        "stddev",
        "minimum",
        "maximum",
        f"{correlation} AS label_correlation",
    )
    return totals.withColumn("stddev", stddev).selectExpr(*columns)


def _scaled_feature_stats_sql(index: int, name: str, feature: LinearFeature) -> str:
    """Build SQL that derives a varying feature's per-meter statistics from those of its signal."""
    signal, slope = feature.signal, feature.slope
    mean, low, high = (
        f"{feature.at(f'{signal}_{stat}')} + 0D" for stat in ("mean", "low", "high")
    )
    return (
        f"{text_literal(name)}, {mean}, {slope} * {slope} * {signal}_variance, {slope} * {signal}_covariance, "
        f"least({low}, {high}), greatest({low}, {high}), IF({slope} = 0, 0, nonzero_{index})"
    )


def gram_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the sparse Gram matrix of features, intercept and label, omitting pairs that are never both non-zero.

    Ridge regression can be solved from this matrix for any penalty without rescanning the data. Readings are grouped
    by meter and sparsity pattern, so within a group a variable is either always zero or never zero. The pattern only
    determines which pairs are returned; with many rooms, sums are merged per meter before computing the products.
    """
    readings, side_tables = load_physics_inputs(spark, input_dir)
    features = get_varying_features(select_undeclared_columns(readings).columns)
    pattern_sql = ", ".join(
        f"IF({feature.signal} <> {feature.root}D, '1', '0')"
        for feature in features.values()
    )
    sums = MeterSums.of(readings, side_tables, expr(f"concat({pattern_sql})"))
    sums = replace(
        sums, sums=sums.sums.withColumnRenamed("segment", "pattern"), origin={}
    )

    layout = sums.recipe.layout
    nonzero_flags = {name: f"double({quoted(name)} <> 0)" for name in layout.numeric}
    for i, (name, feature) in enumerate(features.items(), 1):
        nonzero_flags[name] = (
            f"double(substring(pattern, {i}, 1) = '1' AND {feature.slope} <> 0)"
        )
    mask_df = replace_columns(sums.mean_rows(), nonzero_flags)
    meter_sums = (
        sums
        if side_tables.rooms.is_broadcast
        else replace(
            sums, sums=stage(merge_meter_totals(sums.sums.drop("pattern"))).table
        )
    )
    products, cooccurrences = run_concurrently(
        spark,
        meter_sums.equations,
        lambda: NormalEquations.of_groups(mask_df, layout, {}),
    )

    dense_cols = ("intercept", LABEL_COL, *layout.numeric)
    literals = ", ".join(map(text_literal, dense_cols))
    names = ", ".join(
        f"coalesce(get(array({literals}), {idx}), concat('indicator_', {idx} - {len(dense_cols)}))"
        for idx in "ij"
    )
    sorted_names = (f"least({names}) AS feature_a", f"greatest({names}) AS feature_b")
    pairs = (
        cooccurrences.summed().drop("total").join(products.summed(), ["i", "j"], "left")
    )
    return pairs.selectExpr(*sorted_names, "coalesce(total, 0D) AS product_sum")
