"""Skew-tolerant joins between a lookup table and a large DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit

from wattloom.functions.sql_text import quoted
from wattloom.session import MAX_GROUP_ROWS, SMALL_TABLE_BYTES
from wattloom.sources.staging import (
    StagedTable,
    stage,
    stage_columnar,
    stage_with_metrics,
)

# Hot keys are detected from a 1-in-N sample. Sampling only affects partitioning; all rows are still joined.
SAMPLE_ONE_IN = 128
ROW_ID_COLUMNS = ("row_id", "id", "line_no")

# Lazily provides a DataFrame with the join keys and a column `_n` that sums to each key's approximate row count.
KeyCountsProvider = Callable[[], DataFrame]


@dataclass(frozen=True)
class Lookup(StagedTable):
    """A lookup table with its size statistics and join keys."""

    keys: tuple[str, ...]

    @classmethod
    def of(cls, table: DataFrame | StagedTable, *keys: str) -> Lookup:
        staged = table if isinstance(table, StagedTable) else stage(table)
        return cls(staged.table, staged.n_rows, staged.variable_bytes, keys)

    def only(self, *columns: str) -> Lookup:
        """Select the join keys and `columns`, which may bring the lookup under the broadcast threshold."""
        selects_all = list(columns) == [
            name for name in self.table.columns if name not in self.keys
        ]
        return (
            self
            if selects_all
            else self.derive(self.table.selectExpr(*self.keys, *columns))
        )

    @property
    def is_broadcast(self) -> bool:
        """Whether the table is small enough to broadcast and the session allows broadcast joins."""
        return self.is_small and allows_broadcasts(self.table.sparkSession)

    @property
    def _shuffle_join(self) -> str:
        """The join hint. A hash join avoids sorting and spills, but each lookup partition must fit in memory."""
        spark = self.table.sparkSession
        partition_bytes = self.n_bytes / int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        return (
            "shuffle_hash"
            if 2 * partition_bytes < SMALL_TABLE_BYTES.of(spark)
            else "merge"
        )

    def needed_by(self, rows: DataFrame) -> Lookup:
        """Filter a large lookup to the keys in `rows` if they can be broadcast, so it is scanned but not shuffled."""
        if self.is_broadcast:
            return self
        batch_keys = Lookup.of(rows.select(*self.keys).distinct(), *self.keys)
        return (
            Lookup.of(batch_keys.attach(self.table, "left_semi"), *self.keys)
            if batch_keys.is_broadcast
            else self
        )

    def attach(
        self,
        rows: DataFrame,
        how: str = "left",
        ids: Sequence[str] = ROW_ID_COLUMNS,
        sizes: KeyCountsProvider | None = None,
    ) -> DataFrame:
        """Join the lookup table to `rows` (left, inner, semi or anti). Null keys never match.

        A table that cannot be broadcast uses a salted join: each hot key is split across salt buckets, only
        the lookup rows of hot keys are replicated, and rows with null keys are spread across partitions. The
        salt is derived from the row, so it is deterministic on retry and allows predicate pushdown. No downstream
        step can rely on the salted partitioning, so adaptive execution can always split any remaining skew.

        `ids` are columns that distinguish rows with the same key. If `rows` has none of them, it is assumed to
        have only a few rows per key. Hot keys are detected from `sizes`, or else by `sample_by_hash` on batch input.
        """
        keys = list(self.keys)
        if self.is_broadcast:
            return rows.join(broadcast(self.table), keys, how)
        lookup_df, n_salts_sql = self.table, "1"
        if (hot_keys_df := self.hot_keys(rows, ids, sizes)) is not None:
            rows, lookup_df = (
                df.join(broadcast(hot_keys_df), keys, "left")
                for df in (rows, lookup_df)
            )
            n_salts_sql = "coalesce(_n_parts, 1)"
        hash_sql = row_hash_sql(rows, ids)
        salted_df = rows.selectExpr(
            "*",
            f"IF({all_not_null_sql(keys)}, pmod({hash_sql}, {n_salts_sql}), {hash_sql}) AS _salt",
        )
        replicated_df = lookup_df.selectExpr(
            "*", f"explode(sequence(0, {n_salts_sql} - 1)) AS _salt"
        ).drop("_n_parts")
        return (
            salted_df.drop("_n_parts")
            .join(replicated_df.hint(self._shuffle_join), [*keys, "_salt"], how)
            .drop("_salt")
        )

    def hot_keys(
        self, rows: DataFrame, ids: Sequence[str], sizes: KeyCountsProvider | None
    ) -> DataFrame | None:
        can_estimate_skew = set(ids) & set(rows.columns) and (
            sizes or not rows.isStreaming
        )
        return (
            _find_hot_keys(
                sizes() if sizes else sample_by_hash(rows, ids), list(self.keys)
            )
            if can_estimate_skew
            else None
        )


def allows_broadcasts(spark: SparkSession) -> bool:
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def all_not_null_sql(keys: list[str]) -> str:
    return " AND ".join(f"{key} IS NOT NULL" for key in keys)


def row_hash_sql(rows: DataFrame, ids: Sequence[str]) -> str:
    """Build SQL that hashes the `ids` columns present in `rows`, falling back to all primitive columns."""
    ids = [name for name in ids if name in rows.columns]
    return f"hash({', '.join(ids or (quoted(name) for name, dtype in rows.dtypes if '<' not in dtype))})"


def sample_by_hash(rows: DataFrame, ids: Sequence[str] = ROW_ID_COLUMNS) -> DataFrame:
    """Return a deterministic sample with row weight `_n`. Spark pushes this filter below any upstream joins."""
    ids = [name for name in ids if name in rows.columns]
    return rows.where(
        f"pmod(xxhash64({', '.join(ids)}), {SAMPLE_ONE_IN}) = 0"
    ).withColumn("_n", lit(SAMPLE_ONE_IN))


def _find_hot_keys(counts_df: DataFrame, keys: list[str]) -> DataFrame | None:
    """Return the hot keys and their salt bucket counts, or None if there are none.

    A hot key has more rows than an average shuffle partition, so there are always fewer hot keys than partitions.
    """
    spark = counts_df.sparkSession
    estimates_df = (
        counts_df.where(all_not_null_sql(keys))
        .groupBy(*keys)
        .agg(F.sum("_n").alias("_n"))
    )
    sizes, stats = stage_with_metrics(
        estimates_df,
        total=expr("coalesce(sum(_n), 0)"),
        largest=expr("coalesce(max(_n), 0)"),
    )
    skew_threshold = max(
        stats["total"] // int(spark.conf.get("spark.sql.shuffle.partitions")),
        MAX_GROUP_ROWS.of(spark),
    )
    if stats["largest"] <= skew_threshold:
        return None
    n_salts_sql = f"CAST(ceil(4 * _n / {skew_threshold}) AS INT) AS _n_parts"
    return sizes.table.where(f"_n > {skew_threshold}").selectExpr(*keys, n_salts_sql)


def stage_if_shuffled(rows: DataFrame, *lookups: Lookup) -> DataFrame:
    """Stage `rows` for reuse if any lookup needs a shuffle join. Broadcast joins are cheap to recompute."""
    return (
        rows if all(lookup.is_broadcast for lookup in lookups) else stage_columnar(rows)
    )
