"""Materialize intermediate DataFrames in shared cluster storage and clean them up when no longer needed."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from wattloom.session import configured
from wattloom.sources.files import Files
from wattloom.sources.staging import get_checkpoint_dir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchDir:
    """A temporary directory for Parquet tables, deleted when the `with` block exits or the application ends."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._files = Files(spark)
        self._folder = self._files.make_temporary_folder(
            get_checkpoint_dir(spark), "wattloom-corpus"
        )
        self._numbers = count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._files.remove_temporary_folders()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame as Parquet and release its shuffle files, which the stored copy does not need."""
        return self.store_all([df])

    def store_all(self, dfs: Iterable[DataFrame]) -> DataFrame:
        """Materialize and union one or more same-schema DataFrames, in turn so only one has shuffle files at a time."""
        paths = []
        for df in dfs:
            paths.append(f"{self._folder}/{next(self._numbers)}")
            with configured(self._spark, {_SHUFFLE_CLEANUP_CONF: "true"}):
                df.write.parquet(paths[-1])
        return self._spark.read.schema(df.schema).parquet(*paths)


def materialize_result(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that backs an operator's result, keeping its files until the application ends."""
    return ScratchDir(df.sparkSession).store(df)
