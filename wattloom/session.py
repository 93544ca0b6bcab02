"""Spark session setup, configurable size thresholds, and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Streaming state never evicts keys, so store it on disk and checkpoint only each micro-batch's changes.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, and interpreting them is slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **ROCKSDB_STATE_SETTINGS,
}

# Config keys for the input timestamp format, strict timestamp and count validation, and the default output directory.
TIME_FORMAT_CONF = "spark.wattloom.timeFormat"
STRICT_CONF = "spark.wattloom.strict"
RESULTS_DIR_CONF = "spark.wattloom.resultsDir"
# A published store from which jobs read precomputed side tables instead of building them from their input directory.
SIDE_STORE_CONF = "spark.wattloom.sideStore"


@dataclass(frozen=True)
class SizeThreshold:
    """A size at which an operator changes to its distributed form. Results never depend on it."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


SMALL_TABLE_BYTES = SizeThreshold("spark.wattloom.smallTableBytes", 128 * 2**20)
MAX_GROUP_ROWS = SizeThreshold("spark.wattloom.groupRows", 200_000)
MAX_TASK_ROWS = SizeThreshold("spark.wattloom.taskRows", 250_000)
MAX_DIRECT_WIDTH = SizeThreshold("spark.wattloom.directWidth", 2048)


def build_session(
    app_name: str = "wattloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, values: Mapping[str, str | None]) -> Iterator[None]:
    """Temporarily override session settings within a `with` block. None leaves a setting unchanged."""
    previous_values = {
        key: spark.conf.get(key, None)
        for key, value in values.items()
        if value is not None
    }
    for key in previous_values:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key, value in previous_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def submit_in_background[T](spark: SparkSession, func: Callable[[], T]) -> Future[T]:
    """Run `func` in a background thread that inherits the caller's Spark job group and tags."""
    pool = ThreadPoolExecutor(max_workers=1)
    future = pool.submit(inheritable_thread_target(spark)(func))
    pool.shutdown(wait=False)
    return future


def run_concurrently(
    spark: SparkSession, *funcs: Callable[[], object], at_once: int = 12
) -> list:
    """Run independent Spark actions concurrently, wait for all of them, and return their results in order."""
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
    return [future.result() for future in futures]
