"""Lookup tables bucketed by their join keys, so later joins do not have to shuffle them."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from wattloom.functions.sql_text import quoted
from wattloom.operators.lookup import (
    ROW_ID_COLUMNS,
    Lookup,
    KeyCountsProvider,
    all_not_null_sql,
    row_hash_sql,
)
from wattloom.sources.files import Files


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, as bucketing requires a catalog table. Dropping an external table keeps its files."""
    name = f"wattloom_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@dataclass(frozen=True)
class BucketedLookup(Lookup):
    """A stored lookup with integer keys and one row per key. Its size is saved as metadata, so opening it runs no job."""

    @staticmethod
    def write(lookup: Lookup, path: str, n_buckets: int) -> None:
        """Write one sorted file per bucket. Joins with the table will have `n_buckets` tasks."""
        keys = lookup.keys
        spark = lookup.table.sparkSession
        table = lookup.table.dropna(subset=keys).repartition(n_buckets, *keys)
        with _temporary_catalog_table(spark) as name:
            table.write.bucketBy(n_buckets, *keys).sortBy(*keys).saveAsTable(
                name, "parquet", path=f"{path}/rows"
            )
        schema_ddl = ", ".join(
            f"{quoted(column)} {dtype}" for column, dtype in table.dtypes
        )
        metadata = {
            "n_rows": lookup.n_rows,
            "variable_bytes": lookup.variable_bytes,
            "keys": keys,
        }
        Files(spark).write_json(
            f"{path}/lookup.json",
            {"columns": schema_ddl, "n_buckets": n_buckets, **metadata},
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> BucketedLookup:
        metadata = Files(spark).read_json(f"{path}/lookup.json")
        keys = ", ".join(metadata["keys"])
        location = f"{path}/rows".replace("\\", "\\\\").replace("'", "\\'")
        bucket_spec = f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {metadata['n_buckets']} BUCKETS"
        with _temporary_catalog_table(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({metadata['columns']}) USING parquet {bucket_spec} LOCATION '{location}'"
            )
            return cls(
                spark.table(name),
                metadata["n_rows"],
                metadata["variable_bytes"],
                tuple(metadata["keys"]),
            )

    def needed_by(self, rows: DataFrame) -> Lookup:
        """Prune the lookup to the keys in `rows` only if the result can be broadcast, as pruning loses the bucketing."""
        pruned = super().needed_by(rows)
        return pruned if pruned.is_broadcast else self

    def attach(
        self,
        rows: DataFrame,
        how: str = "left",
        ids: Sequence[str] = ROW_ID_COLUMNS,
        sizes: KeyCountsProvider | None = None,
    ) -> DataFrame:
        """Join like `Lookup.attach`, but in a left join shuffle only `rows`, to match the lookup's buckets.

        The few hot keys use a broadcast join instead. Rows with a hot or null key need no specific bucket, so they
        are spread across all buckets to avoid skew.
        """
        if self.is_broadcast or how != "left":
            return super().attach(rows, how, ids, sizes)
        keys = list(self.keys)
        value_columns = self.table.drop(*self.keys).columns
        lookup_df = self.table.selectExpr(
            *keys, f"struct({', '.join(map(quoted, value_columns))}) AS _found"
        )
        left_columns, needs_bucket, match_expr = (
            rows.drop(*keys).columns,
            all_not_null_sql(keys),
            "_found",
        )
        if (hot_keys := self.hot_keys(rows, ids, sizes)) is not None:
            hot_lookup_df = lookup_df.join(
                broadcast(hot_keys), keys, "left_semi"
            ).withColumnRenamed("_found", "_sent")
            rows = rows.join(broadcast(hot_keys), keys, "left").join(
                broadcast(hot_lookup_df), keys, "left"
            )
            needs_bucket, match_expr = (
                f"{needs_bucket} AND _n_parts IS NULL",
                "coalesce(_sent, _found)",
            )
        shuffle_keys = (
            f"IF({needs_bucket}, bigint({key}), {row_hash_sql(rows, ids)}) AS _route_{key}"
            for key in keys
        )
        lookup_df = lookup_df.withColumnsRenamed(
            {key: f"_stored_{key}" for key in keys}
        ).hint("merge")
        join_condition = " AND ".join(
            [needs_bucket, *(f"_route_{key} = _stored_{key}" for key in keys)]
        )
        joined = rows.selectExpr("*", *shuffle_keys).join(
            lookup_df, expr(join_condition), "left"
        )
        return joined.selectExpr(
            *keys,
            *map(quoted, left_columns),
            *(f"{match_expr}.{quoted(c)} AS {quoted(c)}" for c in value_columns),
        )
