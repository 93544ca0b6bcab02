"""A versioned, partitioned Parquet table with atomic batch appends."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from wattloom.sources.files import Files

DEFAULT_BUCKETS = 16
FOLDERS_PER_COMPACTION = 8
VERSION_COL = "_version"


@dataclass(frozen=True)
class PartitionSpec:
    """A partition column name (`label`) and its SQL expression (`rule`). The partition count must be bounded.

    Files are sorted by the `order` columns to enable data skipping on them. The default is a single partition.
    """

    label: str = "part"
    rule: str = "0"
    order: tuple[str, ...] = ()

    @classmethod
    def by_period(cls, time: str, period: str = "month") -> PartitionSpec:
        """Partition by a time column truncated to its 'year', 'month', 'week' or 'date'."""
        if period not in ("year", "month", "week", "date"):
            raise ValueError(f"cannot partition by {period}")
        return cls(
            period,
            (
                f"to_date({time})"
                if period == "date"
                else f"trunc(to_date({time}), '{period}')"
            ),
            (time,),
        )

    @classmethod
    def by_hash(cls, *keys: str, buckets: int = DEFAULT_BUCKETS) -> PartitionSpec:
        return cls("bucket", f"pmod(xxhash64({', '.join(keys)}), {buckets})")


@dataclass(frozen=True)
class MergeSpec:
    """Rules for merging rows with the same `keys` across batches. The keys must determine the partition.

    `rules` maps columns to associative SQL aggregates; all other columns take their value from the latest batch.
    A merged row that fails the `present` predicate is a tombstone.
    """

    keys: Sequence[str]
    rules: Mapping[str, str] = field(default_factory=dict)
    present: str = "true"

    def merged(self, rows: DataFrame) -> DataFrame:
        value_cols = [name for name in rows.columns if name not in self.keys]
        agg_exprs = (
            expr(self.rules.get(name, f"max_by({name}, {VERSION_COL})")).alias(name)
            for name in value_cols
        )
        return rows.groupBy(*self.keys).agg(*agg_exprs).select(rows.columns)


class VersionedTable:
    """A table of Parquet folders under `data/`, with numbered manifests of the active folders under `versions/`.

    Each batch writes only its own rows, then atomically commits the next manifest. Readers see the previous
    version until the commit, and an interrupted run leaves only orphaned folders. Similarly sized folders are
    compacted once several accumulate, so write amplification is logarithmic. Nothing is deleted;
    `unused_folders` lists what a retention job may remove.

    `partitioning` and `merging` are only needed for writing. `mark` is the high-water mark across all batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: PartitionSpec | None = None,
        merging: MergeSpec | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partitioning = partitioning
        self._files = Files(spark)
        versions = self._files.names(f"{path}/versions")
        self._state = {
            "version": 0,
            "mark": None,
            "rule": None,
            "merging": merging and asdict(merging),
            "folders": {},
        }
        if versions:
            self._state = self._files.read_json(f"{path}/versions/{versions[-1]}")
        if partitioning and self._state["rule"] not in (None, partitioning.rule):
            raise ValueError(
                f"{path} is partitioned by {self._state['rule']}, not by {partitioning.rule}"
            )
        self.merging = self._state["merging"] and MergeSpec(**self._state["merging"])

    @property
    def mark(self) -> int | None:
        return self._state["mark"]

    def folders(self) -> list[str]:
        """Return the active folders, ordered by partition and then by age."""
        return [
            f"{self.path}/{name}"
            for _, sizes in sorted(self._state["folders"].items())
            for name in sizes
        ]

    def unused_folders(self) -> list[str]:
        """Return unreferenced folders from earlier versions and interrupted runs. Only call while no job is writing."""
        write_dirs = (
            f"{self.path}/data/{name}"
            for name in self._files.names(f"{self.path}/data")
        )
        return sorted(
            {
                f"{path}/{name}"
                for path in write_dirs
                for name in self._files.names(path)
            }
            - {*self.folders()}
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Filters on the keys are pushed down to the Parquet scan."""
        if not self._state["version"]:
            raise FileNotFoundError(f"{self.path} holds no table yet")
        partitions = self._state["folders"].values()
        folders_to_merge = {
            name
            for sizes in partitions
            if self.merging and len(sizes) > 1
            for name in sizes
        }
        df = self._scan(
            {name for sizes in partitions for name in sizes} - folders_to_merge
        )
        df = df.union(self._merged(folders_to_merge)) if folders_to_merge else df
        return df.where(self.merging.present).drop(VERSION_COL) if self.merging else df

    def append(self, rows: DataFrame, mark: int | None = None) -> None:
        """Append a batch. If `merging` is set, the batch must have at most one row per key."""
        version = self._state["version"] + 1
        rows = rows.withColumn(VERSION_COL, lit(version)) if self.merging else rows
        to_compact = {
            name
            for sizes in self._state["folders"].values()
            for name in _select_folders_to_compact(sizes)
        }
        folders = {
            partition: {
                name: size for name, size in sizes.items() if name not in to_compact
            }
            for partition, sizes in self._state["folders"].items()
        }
        for df in [self._merged(to_compact), rows] if to_compact else [rows]:
            for partition, name in self._write(df, version, df is not rows):
                folders.setdefault(partition, {})[name] = self._files.size(
                    f"{self.path}/{name}"
                )
        manifest = self._state | {
            "version": version,
            "mark": max(
                (value for value in (self.mark, mark) if value is not None),
                default=None,
            ),
            "schema": rows.schema.jsonValue(),
            "rule": self.partitioning.rule,
            "folders": folders,
        }
        self._files.write_json(f"{self.path}/versions/{version:08d}.json", manifest)
        self._state = manifest

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        paths = (f"{self.path}/{name}" for name in sorted(folders))
        return self.spark.read.schema(
            StructType.fromJson(self._state["schema"])
        ).parquet(*paths)

    def _merged(self, folders: Iterable[str]) -> DataFrame:
        return (
            self.merging.merged(self._scan(folders))
            if self.merging
            else self._scan(folders)
        )

    def _write(
        self, rows: DataFrame, version: int, is_compaction: bool
    ) -> list[tuple[str, str]]:
        """Write new partition folders and return the partition value and relative path of each."""
        write_dir = f"data/{version:08d}-{uuid.uuid4().hex[:12]}"
        partition_col = self.partitioning.label
        rows = rows.withColumn(partition_col, expr(self.partitioning.rule))
        if is_compaction or self.partitioning != PartitionSpec():
            # Rebalance to write one file per small partition and split large partitions across tasks.
            rows = rows.hint("rebalance", partition_col).sortWithinPartitions(
                partition_col, *self.partitioning.order
            )
        rows.write.partitionBy(partition_col).parquet(f"{self.path}/{write_dir}")
        return [
            (name.partition("=")[2], f"{write_dir}/{name}")
            for name in self._files.names(f"{self.path}/{write_dir}")
        ]


def _select_folders_to_compact(sizes: Mapping[str, int]) -> list[str]:
    """Select a partition's newest folders for compaction, stopping at one much larger than their combined size.

    Return an empty list if fewer than `FOLDERS_PER_COMPACTION` folders qualify.
    """
    candidates, total_bytes = [], 0
    for name, size in reversed(sizes.items()):
        if len(candidates) >= FOLDERS_PER_COMPACTION // 2 and size > 2 * total_bytes:
            break
        candidates = [*candidates, name]
        total_bytes = total_bytes + size
    return candidates if len(candidates) >= FOLDERS_PER_COMPACTION else []
