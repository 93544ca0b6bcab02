"""Exact ranks and medians within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expr,
    lit,
    spark_partition_id,
    xxhash64,
)

from wattloom.operators.lookup import Lookup
from wattloom.session import MAX_GROUP_ROWS
from wattloom.sources.staging import StagedTable, stage


def split_large_groups(
    staged: StagedTable, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task and oversized groups (None if there are none).

    Groups are identified by hash to support null keys. A collision can only misclassify a small group as large.
    """
    max_rows = MAX_GROUP_ROWS.of(staged.table.sparkSession)
    if staged.n_rows <= max_rows:
        return staged.table, None
    hashed_df = staged.table.withColumn("_group", xxhash64(lit(0), *keys))
    large_groups = Lookup.of(
        hashed_df.groupBy("_group").count().where(col("count") > max_rows), "_group"
    )
    if not large_groups.n_rows:
        return staged.table, None
    return large_groups.attach(hashed_df, "left_anti").drop(
        "_group"
    ), large_groups.attach(hashed_df, "left_semi").drop("_group")


def null_safe_join(
    left: DataFrame, right: DataFrame | Lookup, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on grouping keys using null-safe equality."""
    if isinstance(right, Lookup):
        right = broadcast(right.table) if right.is_broadcast else right.table
    right = right.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    join_condition = expr(" AND ".join(f"{key} <=> _right_{key}" for key in keys))
    return left.join(right, join_condition, how).drop(
        *(f"_right_{key}" for key in keys)
    )


def _running_count_columns(
    keys: Sequence[str], order_by: Sequence[Column | str], weight: Column
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return {
        "n_before": F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, 0))
        - weight,
        "n_group": F.sum(weight).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
    }


def _running_counts_by_slice(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column,
    middle_only: bool,
) -> DataFrame:
    """Compute running counts per range partition, offset by the group's totals in the preceding partitions."""
    # Range boundaries are resampled on each evaluation, so stage the result to keep the partitions stable.
    partitioned_df = stage(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    ).table
    totals_df = partitioned_df.groupBy("_slice", *keys).agg(
        F.sum(weight).alias("_weight")
    )
    totals_df = totals_df.withColumns(
        _running_count_columns(keys, ["_slice"], col("_weight"))
    )
    if middle_only:
        totals_df = totals_df.where(_contains_median(col("_weight")))
    offsets = Lookup.of(
        totals_df.selectExpr("_slice", *keys, "n_before AS _offset", "n_group")
    )
    n_before = (
        col("_offset")
        + _running_count_columns(["_slice", *keys], order_by, weight)["n_before"]
    )
    counts_df = null_safe_join(partitioned_df, offsets, ["_slice", *keys]).withColumn(
        "n_before", n_before
    )
    return counts_df.drop("_slice", "_offset")


def _contains_median(weight: Column) -> Column:
    return col("n_group").between(2 * col("n_before"), 2 * (col("n_before") + weight))


def with_running_counts(
    staged: StagedTable,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weight: str | None = None,
    middle_only: bool = False,
) -> DataFrame:
    """Add `n_before`, the total weight of the group's preceding rows, and `n_group`, the group's total weight.

    `order_by` must be unique within a group. Without a `weight` column, every row has weight 1. If only the
    rows around each group's median are needed, `middle_only` avoids sorting the rest of a large group.
    """
    row_weight = col(weight) if weight else lit(1)
    small_df, large_df = split_large_groups(staged, keys)
    counts_df = small_df.withColumns(_running_count_columns(keys, order_by, row_weight))
    return (
        counts_df
        if large_df is None
        else counts_df.unionByName(
            _running_counts_by_slice(large_df, keys, order_by, row_weight, middle_only)
        )
    )


def max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def with_bounded_running_counts(
    df: DataFrame,
    largest_group_size: int,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weight: str | None = None,
) -> DataFrame:
    """Add the same columns as `with_running_counts`, staging `df` only if its largest group must be split."""
    if largest_group_size > MAX_GROUP_ROWS.of(df.sparkSession):
        return with_running_counts(stage(df), keys, order_by, weight)
    return df.withColumns(
        _running_count_columns(keys, order_by, col(weight) if weight else lit(1))
    )


def count_values(
    df: DataFrame, keys: Sequence[str], value: Column | str, weight: str | None = None
) -> StagedTable:
    """Return one row per group and non-null `value`, with its row count or total weight as `n`."""
    values_df = df.withColumn(
        "value", col(value) if isinstance(value, str) else value
    ).where("value IS NOT NULL")
    return stage(
        values_df.groupBy(*keys, "value").agg(
            (F.sum(weight) if weight else count("*")).alias("n")
        )
    )


def median_from_running_counts(
    counts_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Compute each group's median from value counts with running counts in ascending or descending order."""
    return (
        counts_df.where(_contains_median(col("n")))
        .groupBy(*keys)
        .agg(avg("value").alias(output_col))
    )


def median_from_value_counts(
    value_counts: StagedTable, keys: Sequence[str], output_col: str
) -> DataFrame:
    return median_from_running_counts(
        with_running_counts(value_counts, keys, ["value"], "n", middle_only=True),
        keys,
        output_col,
    )


def grouped_median(
    df: DataFrame,
    keys: Sequence[str],
    value: Column | str,
    output_col: str = "median",
    weight: str | None = None,
) -> DataFrame:
    """Compute each group's exact median, ignoring nulls and averaging the two middle values for even counts.

    Spark's built-in `median` holds all of a group's distinct values in the memory of one task.
    """
    return median_from_value_counts(
        count_values(df, keys, value, weight), keys, output_col
    )


def overall_median(
    df: DataFrame, value: str, weight: str | None = None
) -> float | None:
    """Return the exact median of a column, or None if it has no non-null values."""
    result_rows = grouped_median(
        df.withColumn("_all", lit(0)), ["_all"], value, weight=weight
    ).collect()
    return result_rows[0]["median"] if result_rows else None
