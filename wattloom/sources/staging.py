"""Stage intermediate results in the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import math
import tempfile
import threading
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from pathlib import Path
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from wattloom.functions.sql_text import quoted
from wattloom.session import SMALL_TABLE_BYTES, MAX_TASK_ROWS
from wattloom.sources.files import Files

_ROW_OVERHEAD_BYTES = 32
# Array elements of these types are narrower than the standard 8-byte slot.
_ITEM_BYTES = {"tinyint": 1, "smallint": 2}
_setup_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`). Local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors can reach"
                )
            checkpoint_dir = Files(spark).make_temporary_folder(
                Path(tempfile.gettempdir()).as_uri(), "wattloom"
            )
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


@dataclass(frozen=True)
class StagedTable:
    """A materialized DataFrame with size statistics that operators use to choose an execution strategy."""

    table: DataFrame
    n_rows: int
    variable_bytes: Mapping[str, int]

    @property
    def n_bytes(self) -> int:
        """An upper bound on the table's in-memory size in Spark's row format."""
        columns = self.table.columns
        fixed_bytes = self.n_rows * (_ROW_OVERHEAD_BYTES + 8 * len(columns))
        return fixed_bytes + sum(self.variable_bytes.get(name, 0) for name in columns)

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast or collect."""
        return self.n_bytes <= SMALL_TABLE_BYTES.of(self.table.sparkSession)

    def derive(self, table: DataFrame, **bytes_per_row: int) -> Self:
        """Propagate the size bound to a derived DataFrame with at most the same number of rows.

        `bytes_per_row` must provide an upper bound for each new variable-width column.
        """
        added_bytes = {name: size * self.n_rows for name, size in bytes_per_row.items()}
        return replace(
            self, table=table, variable_bytes={**self.variable_bytes, **added_bytes}
        )


def _variable_size_sql(value_sql: str, data_type: DataType) -> str | None:
    """Return SQL for a value's size in bytes beyond its 8-byte slot, or None for fixed-width types."""
    if isinstance(data_type, (StringType, BinaryType)):
        size_sql = f"octet_length({value_sql}) + 8L"
    elif isinstance(data_type, StructType):
        field_sizes = (
            _variable_size_sql(f"{value_sql}.{quoted(field.name)}", field.dataType)
            for field in data_type
        )
        size_sql = " + ".join(
            [f"{8 + 9 * len(data_type)}L", *filter(None, field_sizes)]
        )
    elif isinstance(data_type, ArrayType):
        item_size = _variable_size_sql("item", data_type.elementType) or "0"
        slot_bytes = _ITEM_BYTES.get(data_type.elementType.simpleString(), 8)
        size_sql = f"aggregate({value_sql}, {24 - slot_bytes}L, (total, item) -> total + {slot_bytes + 1} + {item_size})"
    elif isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        size_sql = _variable_size_sql(
            f"map_entries({value_sql})", ArrayType(entry_type)
        )
    else:
        return None
    return f"coalesce({size_sql}, 0L)"


def estimate_row_bytes(table: DataFrame) -> Column:
    """Return an expression for each row's contribution to `StagedTable.n_bytes`."""
    size_exprs = filter(
        None,
        (
            _variable_size_sql(quoted(field.name), field.dataType)
            for field in table.schema
        ),
    )
    return F.expr(
        " + ".join([f"{_ROW_OVERHEAD_BYTES + 8 * len(table.columns)}L", *size_exprs])
    )


def stage_with_metrics(
    table: DataFrame, **aggregates: Column
) -> tuple[StagedTable, dict]:
    """Like `stage`, but also return the values of `aggregates`, computed in the same pass."""
    size_exprs = {
        f.name: expr
        for f in table.schema
        if (expr := _variable_size_sql(quoted(f.name), f.dataType))
    }
    stats_sql = ", ".join(
        ["count(*)", *(f"coalesce(sum({expr}), 0)" for expr in size_exprs.values())]
    )
    observation = Observation()
    metric_cols = (aggregate.alias(name) for name, aggregate in aggregates.items())
    get_checkpoint_dir(table.sparkSession)
    staged_df = table.observe(
        observation, F.expr(f"array({stats_sql}) AS _measures"), *metric_cols
    ).checkpoint()
    metrics = observation.get
    n_rows, *n_bytes = metrics.pop("_measures")
    return StagedTable(staged_df, n_rows, dict(zip(size_exprs, n_bytes))), metrics


def stage(table: DataFrame) -> StagedTable:
    """Checkpoint a DataFrame and collect its size statistics in a single pass."""
    return stage_with_metrics(table)[0]


def stage_columnar(
    table: DataFrame,
    partition_by: Sequence[str] = (),
    files: Files | None = None,
    max_file_rows: int = 0,
) -> DataFrame:
    """Materialize a DataFrame as temporary Parquet files. Prefer this for large tables that are read repeatedly.

    `max_file_rows` limits the rows per file, so that even a single partition can be read in parallel.
    """
    spark = table.sparkSession
    path = (files or Files(spark)).make_temporary_folder(
        get_checkpoint_dir(spark), "wattloom-staged"
    ) + "/rows"
    writer = (table.hint("rebalance", *partition_by) if partition_by else table).write
    writer.option("maxRecordsPerFile", max_file_rows).partitionBy(
        *partition_by
    ).parquet(path)
    return spark.read.schema(table.schema).parquet(path)


class IterationCheckpointer:
    """Checkpoints each step of an iterative computation, retaining only the latest result."""

    def __init__(self, spark: SparkSession):
        self._current = Files(spark)
        self._spare = Files(spark)

    def advance(self, table: DataFrame, metric: Column) -> tuple[DataFrame, float]:
        """Checkpoint the next iteration and return it with the aggregate `metric`, computed in the same pass."""
        observation = Observation()
        staged_df = stage_columnar(
            table.observe(observation, metric.alias("measure")), files=self._spare
        )
        self._current.remove_temporary_folders()
        self._current, self._spare = self._spare, self._current
        return staged_df, observation.get["measure"]


def create_df_from_columns(
    spark: SparkSession, columns: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python columns, using Arrow so that reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(list(columns), schema=to_arrow_schema(struct)), struct
    )


def create_df_from_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows."""
    columns = [list(column) for column in zip(*rows)] or [
        [] for _ in StructType.fromDDL(schema)
    ]
    return create_df_from_columns(spark, columns, schema)


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` if there are too few input splits for CPU-heavy work. Large inputs are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def estimate_num_partitions(df: DataFrame) -> int:
    """Return a partition count that caps tasks at about `MAX_TASK_ROWS` rows, never below the session's setting.

    Spark sizes shuffles by compressed bytes, which greatly underestimates the memory of tasks that buffer their rows.
    """
    spark = df.sparkSession
    return max(
        math.ceil(df.count() / MAX_TASK_ROWS.of(spark)),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
