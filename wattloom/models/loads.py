"""What one unit of each kind of thing adds to an observed total: ridge with non-negative weights on counts.

Counts stay in long form and only kinds that someone has together are multiplied, so there may be any number of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wattloom.models.sparse import SparseProblem
from wattloom.models.variables import CONSTANT, FIRST_FEATURE, TARGET
from wattloom.operators.lookup import Lookup
from wattloom.operators.ranks import with_running_counts
from wattloom.schemas import LABEL_COL
from wattloom.sources.staging import stage


def fit_unit_loads(
    totals_df: DataFrame,
    units_df: DataFrame,
    keys: Sequence[str],
    category_col: str,
    penalty: float,
) -> tuple[DataFrame, DataFrame]:
    """Regress the label of `totals_df` on the `units` of each category, joined on `keys`, separately per `segment`.

    Both inputs are scanned several times. Returns the `load` per segment and category, and the intercept (`base`)
    per segment. A category is included if it appears in that segment and has a positive count in any input row.
    """
    categories = stage(
        units_df.where("units > 0").selectExpr("0 AS _all", category_col).distinct()
    )
    indexed_df = with_running_counts(categories, ["_all"], [category_col]).selectExpr(
        category_col, f"int(n_before + {FIRST_FEATURE}) AS variable"
    )
    join_keys = [*keys, "segment"]
    counts_df = (
        Lookup.of(categories.derive(indexed_df), category_col)
        .attach(units_df, "inner", ids=keys)
        .join(totals_df, list(keys))
    )
    values_df = totals_df.selectExpr(
        *join_keys, f"stack(2, {CONSTANT}, 1D, {TARGET}, {LABEL_COL}) AS (i, a)"
    )
    values_df = values_df.union(
        counts_df.selectExpr(*join_keys, "variable", "coalesce(double(units), 0D)")
    )
    pairs_df = values_df.join(values_df.toDF(*join_keys, "j", "b"), join_keys).where(
        "i <= j"
    )
    entries_df = stage(
        pairs_df.groupBy("segment", "i", "j").agg(expr("sum(a * b) AS total"))
    ).table

    weights_df, _ = SparseProblem(penalty).solve(entries_df)
    segment_categories_df = (
        entries_df.where("i = j")
        .selectExpr("segment", "i AS variable")
        .join(indexed_df, "variable")
    )
    loads_df = segment_categories_df.join(weights_df, ["segment", "variable"], "left")
    intercepts_df = weights_df.where(col("variable") == CONSTANT).selectExpr(
        "segment", "value AS base"
    )
    return (
        loads_df.selectExpr("segment", category_col, "coalesce(value, 0D) AS load"),
        intercepts_df,
    )
