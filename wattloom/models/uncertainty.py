"""Cluster-robust standard errors for ridge weights (Liang and Zeger, 1986)."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, struct

from wattloom.models import tile_kernels
from wattloom.models.equations import NormalEquations
from wattloom.models.tiles import SquareMatrix, gram_from_entries, varying_features
from wattloom.models.variables import CONSTANT, FIRST_FEATURE
from wattloom.sources.staging import stage

# Number of cells of the inverse matrix to broadcast at a time.
BAND_CELLS = 2**22


def clustered_standard_errors(
    equations: NormalEquations, penalty: float, scores_df: DataFrame
) -> tuple[np.ndarray, int]:
    """Return each variable's standard error (the intercept's at index `CONSTANT`) and the number of groups.

    `scores_df` has (`group`, `variable`, `value`) rows that add up to each group's score s = sum(residual * variable).
    The covariance is the sandwich estimator inv(A) @ sum(outer(s, s)) @ inv(A), where A is the penalised Gram matrix.
    Its diagonal is computed as sum((inv(A) @ s)^2), because forming sum(outer(s, s)) first would let rounding error
    dominate the standard errors of indicators that sum to the constant.
    """
    layout = equations.layout
    size = FIRST_FEATURE + layout.width
    score_sums_df = scores_df.groupBy("group", "variable").agg(
        F.sum("value").alias("value")
    )
    group_scores = score_sums_df.groupBy("group").agg(
        collect_list(struct("variable", "value")).alias("s")
    )
    group_scores = stage(group_scores.select("s.variable", "s.value"))
    inverse = _invert_penalised_sums(
        gram_from_entries(equations.summed(), size), penalty
    )

    variances = []
    for column_indices in np.array_split(
        np.arange(size), min(-(-size * size // BAND_CELLS), size)
    ):
        contrasts = np.equal.outer(np.arange(size), column_indices).astype(float)
        # Features are shifted by an origin, but the intercept is the fitted value where the unshifted features are 0.
        for index, name in enumerate(layout.numeric, FIRST_FEATURE):
            contrasts[index, column_indices == CONSTANT] = -equations.origin.get(
                name, 0.0
            )
        matrix_bc = layout.spark.sparkContext.broadcast(inverse.times(contrasts))
        kernel = partial(tile_kernels.squared_images, matrix=matrix_bc)
        squares_df = group_scores.table.mapInArrow(kernel, "column long, total double")
        variances.append(
            squares_df.groupBy("column")
            .sum("total")
            .toArrow()
            .sort_by("column")[1]
            .to_numpy()
        )
        matrix_bc.destroy()
    return np.sqrt(np.concatenate(variances)), group_scores.n_rows


def _invert_penalised_sums(sums: SquareMatrix, penalty: float) -> SquareMatrix:
    """Invert the penalised Gram matrix. Constant features never get a weight, so their rows and columns are 0."""
    varying_mask = varying_features(sums)
    free_mask = varying_mask | (np.arange(sums.size) == CONSTANT)
    scale = free_mask / np.sqrt(
        np.where(free_mask, sums.diagonal() + penalty * varying_mask, 1)
    )
    swept, pivot_mask = sums.rescaled(
        scale, scale, plus=penalty * varying_mask * scale**2
    ).swept(free_mask, tolerance=1e-15)
    return swept.rescaled(pivot_mask * scale, -(pivot_mask * scale))
