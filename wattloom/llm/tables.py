"""DataFrame helpers for row keys, result columns and skewed joins."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)
from pyspark.sql.types import IntegralType

MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 256


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(input_dir).rstrip('/')}/{name}.parquet")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def as_text_column(column: str) -> Column:
    """Cast a column to string, which also handles untyped all-null columns."""
    return col(column).cast("string")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. A direct reference in a lambda would be re-evaluated per element."""
    return transform(array(value), lambda x: func(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing any existing columns with the same names."""
    temp_col = unique_column_name(df, "result")
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.drop(*fields).select("*", f"{temp_col}.*").drop(temp_col)


def row_key(docs: DataFrame, id_col: str, text_col: str) -> Column:
    """Return a bigint key for joining results back to their rows. Rows share a key only if id and text are equal.

    Uses the id itself if the ids are unique, non-null integers, and a hash of the id and text otherwise.
    """
    if isinstance(docs.select(id_col).schema[0].dataType, IntegralType):
        id_counts = docs.groupBy(col(id_col).alias("id")).count()
        if id_counts.where("id IS NULL OR count > 1").isEmpty():
            return col(id_col).cast("long")
    return xxhash64(id_col, as_text_column(text_col), isnull(id_col), isnull(text_col))


def select_keyed_texts(docs: DataFrame, key: Column, text_col: str) -> DataFrame:
    """Select `key` and `text`, sorted within partitions so that a retried task produces the same batches."""
    return docs.select(
        key.alias("key"), as_text_column(text_col).alias("text")
    ).sortWithinPartitions("key")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_col: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed `df` to `lookup_df`, which must have one row per key, by salting the hot keys.

    Up to `MAX_HOT_KEYS` of the most frequent keys are broadcast, and their rows are spread across tasks by hashing
    `salt_col`. Any key beyond that limit accounts for less than 1 / `MAX_HOT_KEYS` of the rows. Pass `sizes` to
    supply precomputed `n_rows` counts per key.
    """
    if sizes is None:
        sizes = df.groupBy(join_key).agg(count("*").alias("n_rows"))
    hot_keys = (
        sizes.where(col("n_rows") > ROWS_PER_SALT)
        .orderBy(desc("n_rows"), join_key)
        .limit(MAX_HOT_KEYS)
    )
    salts_per_key = least(
        ceil(col("n_rows") / ROWS_PER_SALT),
        lit(4 * get_shuffle_partitions(df.sparkSession)),
    )
    hot_keys = broadcast(hot_keys.select(join_key, salts_per_key.alias("_n_salts")))
    n_salts = coalesce("_n_salts", lit(1))
    df = df.join(hot_keys, join_key, "left").withColumn(
        "_salt", pmod(xxhash64(salt_col), n_salts)
    )
    lookup_df = lookup_df.join(hot_keys, join_key, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return df.join(lookup_df, [join_key, "_salt"], how).drop("_salt", "_n_salts")
