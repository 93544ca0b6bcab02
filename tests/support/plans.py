"""Helpers for inspecting Spark physical plans and execution metrics."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession


def _seq_to_list(scala_seq) -> list:
    return [scala_seq.apply(i) for i in range(scala_seq.size())]


def _walk_plan(node) -> Iterator:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    for child in _seq_to_list(node.children()):
        yield from _walk_plan(child)


def _find_plan_nodes(df: DataFrame, prefix: str) -> list:
    return [
        node
        for node in _walk_plan(df._jdf.queryExecution().executedPlan())
        if node.nodeName().startswith(prefix)
    ]


def shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the output columns of each shuffle in the DataFrame's physical plan."""
    return [
        {column.name() for column in _seq_to_list(node.output())}
        for node in _find_plan_nodes(df, "Exchange")
    ]


def shuffle_partition_counts(df: DataFrame, column: str) -> list[int]:
    """Return the partition count of each shuffle whose output includes `column`."""
    shuffles = zip(_find_plan_nodes(df, "Exchange"), shuffled_columns(df))
    return [node.numPartitions() for node, names in shuffles if column in names]


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Collect the DataFrame and count the rows written by shuffles whose output includes `column`."""
    df.collect()
    shuffles = (
        node
        for node in _find_plan_nodes(df, "Exchange")
        if column in (attr.name() for attr in _seq_to_list(node.output()))
    )
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Collect the DataFrame and count the rows output by its Parquet scans."""
    df.collect()
    return sum(
        node.metrics().apply("numOutputRows").value()
        for node in _find_plan_nodes(df, "Scan parquet")
    )


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))
