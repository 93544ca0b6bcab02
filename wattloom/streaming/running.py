"""Helpers for running streaming queries that write to an output directory."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager, ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from wattloom.session import ROCKSDB_STATE_SETTINGS, configured
from wattloom.sources.outputs import OutputStore
from wattloom.sources.versioned import VersionedTable

_AQE_ENABLED_CONF = "spark.sql.adaptive.enabled"
_PROGRESS_FOLDER = "progress"


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager:
    """Keep state off-heap in RocksDB for queries started in this context. Existing session settings take precedence."""
    return configured(
        spark,
        {
            key: spark.conf.get(key, value)
            for key, value in ROCKSDB_STATE_SETTINGS.items()
        },
    )


def _run_streams(
    writers: Mapping[str, DataStreamWriter], output: OutputStore, interval: str | None
) -> None:
    """Run the streaming queries in `writers`, which is keyed by checkpoint name.

    Without an `interval`, they process the available data sequentially.
    With one, they run concurrently until any of them terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with ExitStack() as stack:
        queries = []
        for checkpoint_name, writer in writers.items():
            queries.append(
                writer.option("checkpointLocation", output.path(checkpoint_name))
                .trigger(**trigger)
                .start()
            )
            stack.callback(queries[-1].stop)
            if not interval:
                queries[-1].awaitTermination()
        while not any(query.awaitTermination(1) for query in queries):
            continue


class StreamRelay:
    """Stage a source stream's transformed micro-batches in the directory `name` and read them back as `stream`.

    This lets a step that needs per-batch planning run upstream of stateful operators,
    which `foreachBatch` alone cannot do because it is a sink.
    """

    def __init__(
        self,
        source_df: DataFrame,
        transform: Callable,
        schema: StructType,
        output: OutputStore,
        name: str,
    ):
        def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not output.has(batch_dir := f"{name}/batch-{batch_id}"):
                output.write(batch_dir, transform(batch_df))

        self.writers = {
            f"{name}_{_PROGRESS_FOLDER}": source_df.writeStream.foreachBatch(
                _with_adaptive_execution(stage_batch, output)
            )
        }
        self.stream = output.spark.readStream.schema(schema).parquet(
            output.path(f"{name}/batch-*")
        )


def append_stream(
    stream_df: DataFrame,
    output: OutputStore,
    name: str,
    interval: str | None = None,
    relay: StreamRelay | None = None,
) -> DataFrame:
    """Append each row exactly once to the table `name` and return the table. Also run the upstream `relay`, if any."""
    writer = stream_df.writeStream.format("parquet").option("path", output.path(name))
    _run_streams(
        {**(relay.writers if relay else {}), _PROGRESS_FOLDER: writer}, output, interval
    )
    return output.spark.read.schema(stream_df.schema).parquet(output.path(name))


def _with_adaptive_execution(
    process_batch: Callable[[DataFrame, int], object], output: OutputStore
) -> Callable[[DataFrame, int], None]:
    """Wrap `process_batch` to run with the output session's adaptive query execution (AQE) setting.

    A stateful query disables AQE for its own plan, but processing its micro-batches still needs it.
    """

    def wrapper(batch_df: DataFrame, batch_id: int) -> None:
        conf = batch_df.sparkSession.conf
        original_aqe_setting = conf.get(_AQE_ENABLED_CONF)
        conf.set(_AQE_ENABLED_CONF, output.spark.conf.get(_AQE_ENABLED_CONF))
        try:
            process_batch(batch_df, batch_id)
        finally:
            conf.set(_AQE_ENABLED_CONF, original_aqe_setting)

    return wrapper


def run_foreach_batch(
    stream_df: DataFrame,
    output: OutputStore,
    process_batch: Callable[[DataFrame, int], object],
    interval: str | None = None,
) -> None:
    """Call `process_batch` with each micro-batch's new or updated rows and its increasing batch ID.

    The last batch may be replayed after a restart. If no batch has ever been committed, `process_batch`
    receives an empty batch with ID -1 so that its tables are still created.
    """
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        _with_adaptive_execution(process_batch, output)
    )
    _run_streams({_PROGRESS_FOLDER: writer}, output, interval)
    if not output.files.names(output.path(f"{_PROGRESS_FOLDER}/commits")):
        process_batch(output.spark.createDataFrame([], stream_df.schema), -1)


def write_stream_to_table(
    stream_df: DataFrame,
    output: OutputStore,
    table: VersionedTable,
    interval: str | None = None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Transform each micro-batch, append the result to `table` exactly once, and return the table's rows."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.mark is None or batch_id > table.mark:
            table.append(transform(batch_df), batch_id)
        else:
            # A replayed batch must still be evaluated so that Spark commits its state.
            batch_df.write.format("noop").mode("append").save()

    run_foreach_batch(stream_df, output, write_batch, interval)
    return table.read()
