"""Output storage for a job's tables, models and reports."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from wattloom.session import RESULTS_DIR_CONF
from wattloom.sources.files import Files, make_temp_path
from wattloom.sources.staging import get_checkpoint_dir

log = logging.getLogger(__name__)


class OutputStore:
    """A write-once store for job outputs in one directory.

    Each output is written to a hidden temporary path and renamed on success, so any visible output is complete.
    Nothing is ever overwritten. If `output_dir` is None, a unique directory named after `job_name` is used under
    `spark.wattloom.resultsDir`. If that is also unset, outputs are treated as scratch data in the checkpoint directory.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str | None, job_name: str = "output"
    ):
        self.spark = spark
        self.files = Files(spark)
        if output_dir is None:
            parent = (
                spark.conf.get(RESULTS_DIR_CONF, None)
                or f"{get_checkpoint_dir(spark)}/wattloom-results"
            )
            output_dir = f"{parent}/{job_name}-{uuid.uuid4().hex}"
            log.info("%s writes to %s", job_name, output_dir)
        self.folder = str(output_dir).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def has(self, name: str) -> bool:
        return self.files.exists(self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @contextmanager
    def drafting(self, name: str) -> Iterator[str]:
        """Yield a temporary path to write to, and publish it as `name` if the block succeeds."""
        if self.has(name):
            raise FileExistsError(
                f"{self.path(name)} exists already; choose another output folder"
            )
        temp_path = make_temp_path(self.path(name))
        yield temp_path
        self.files.publish(temp_path, self.path(name))

    def write(self, name: str, table: DataFrame) -> DataFrame:
        """Write a Parquet table and return a DataFrame backed by the written files."""
        with self.drafting(name) as temp_path:
            table.write.parquet(temp_path)
        return self.spark.read.schema(table.schema).parquet(self.path(name))

    def write_with(
        self, name: str, table: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Like `write`, but also return `n_rows` and the aggregates in `metrics`, computed in the same pass."""
        observation = Observation()
        metric_cols = (
            metric.alias(key)
            for key, metric in {"n_rows": count("*"), **metrics}.items()
        )
        return (
            self.write(name, table.observe(observation, *metric_cols)),
            observation.get,
        )

    def write_csv(self, name: str, table: DataFrame) -> DataFrame:
        """Write a numeric table as CSV with a header and return a DataFrame backed by the written files."""
        with self.drafting(name) as temp_path:
            table.write.csv(temp_path, header=True)
        return self.spark.read.csv(self.path(name), schema=table.schema, header=True)

    def set_aside(self, name: str, df: DataFrame, description: str) -> int:
        """Quarantine rows for review, log a warning if there are any, and return the row count."""
        n_rows = self.write_with(name, df)[1]["n_rows"]
        if n_rows:
            log.warning("%d %s; see %s", n_rows, description, self.path(name))
        return n_rows

    def pinned(self, name: str, value):
        """Return the value stored under `name`, persisting `value` on the first run in this directory."""
        if not self.has(f"{name}.json"):
            self.files.write_json(self.path(f"{name}.json"), value)
        return self.files.read_json(self.path(f"{name}.json"))

    def report(self, name: str, **details) -> None:
        """Log run details and save them under `reports/`, alongside the reports of earlier runs."""
        log.info("%s: %s", name, details)
        self.files.write_json(
            self.path(f"reports/{name}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}.json"),
            details,
        )
