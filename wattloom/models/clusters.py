"""MLlib k-means over all points, with restarts because a single run often converges to a poor local minimum."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, lit

from wattloom.functions.sql_text import double_array_literal
from wattloom.models.weights import SolverAccuracy
from wattloom.session import run_concurrently
from wattloom.sources.staging import stage, stage_with_metrics

RESTARTS = 12
FIRST_STEPS = 10
# Maximum fraction of points that may be closer to another centroid than to their assigned one.
CONVERGENCE_TOLERANCE = 0.001


def k_means(
    points_df: DataFrame, key: str, column: str, size: int, k: int
) -> tuple[DataFrame, np.ndarray]:
    """Cluster the length-`size` arrays in `column` into `k` clusters, or fewer if there are fewer distinct points.

    Returns the points with their `cluster` and `distance` to its centroid, and the centroids, each the
    mean of its points. Clusters are numbered in order of their minimum `key`. The best restart is refitted
    with an increasing iteration limit until it converges.
    """
    staged = stage(points_df)
    if not staged.n_rows:
        return staged.table.selectExpr("*", "0 AS cluster", "0D AS distance"), np.zeros(
            (0, size)
        )
    vector_df = staged.table.withColumn("_vector", array_to_vector(col(column)))

    def fit(seed: int, max_iter: int = FIRST_STEPS) -> KMeansModel:
        return KMeans(
            k=k,
            seed=seed,
            maxIter=max_iter,
            tol=1e-12,
            featuresCol="_vector",
            predictionCol="_at",
        ).fit(vector_df)

    models = run_concurrently(
        points_df.sparkSession, *(partial(fit, seed) for seed in range(RESTARTS))
    )
    model = min(models, key=lambda candidate: candidate.summary.trainingCost)
    while True:
        clustered_df, centroids, n_misassigned = _evaluate_assignments(
            model.transform(vector_df).drop("_vector"), key, column, size
        )
        accuracy = SolverAccuracy(
            "k-means",
            model.summary.numIter,
            n_misassigned / staged.n_rows,
            CONVERGENCE_TOLERANCE,
        )
        if accuracy.converged or accuracy.steps < model.getMaxIter():
            accuracy.required()
            return clustered_df, centroids
        model = fit(model.getSeed(), 4 * accuracy.steps)


def _evaluate_assignments(
    assigned_df: DataFrame, key: str, column: str, size: int
) -> tuple[DataFrame, np.ndarray, int]:
    """Return the points with final cluster IDs, the centroids, and the count of points closer to another centroid."""
    centroid_expr = expr(
        f"array({', '.join(f'avg({column}[{i}])' for i in range(size))})"
    )
    centroids_df = assigned_df.groupBy("_at").agg(
        F.min(key).alias("lowest"), centroid_expr.alias("centre")
    )
    _, labels, centroids = zip(
        *sorted(centroids_df.select("lowest", "_at", "centre").collect())
    )
    squared_distance_sql = f"aggregate(zip_with({column}, centre, (a, b) -> (a - b) * (a - b)), 0D, (total, each) -> total + each)"
    relabelled_df = assigned_df.withColumns(
        {
            "cluster": (array_position(lit(list(labels)), col("_at")) - 1).cast("int"),
            "_gaps": expr(
                f"transform({double_array_literal(centroids)}, centre -> sqrt({squared_distance_sql}))"
            ),
        }
    ).withColumn("distance", expr("_gaps[cluster]"))
    staged, metrics = stage_with_metrics(
        relabelled_df, n_misplaced=expr("count_if(distance > array_min(_gaps) + 1e-7)")
    )
    return (
        staged.table.drop("_at", "_gaps"),
        np.array(centroids),
        metrics["n_misplaced"],
    )
