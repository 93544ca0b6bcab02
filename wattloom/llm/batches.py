"""Run vectorized kernels over text inside Spark tasks, in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from wattloom.llm.arrays import is_run_start, lengths_to_offsets

CHUNK_BYTES = 2 * 2**20

Kernel = Callable[[pa.Array], pa.Array]


def slices(values: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Split the rows into consecutive slices of roughly `chunk_bytes` each.

    A row's size is its byte length for text or its element count for lists. Structs are sized by their first field.
    """
    payload = values.field(0) if pa.types.is_struct(values.type) else values
    sizes = (
        pc.list_value_length(payload)
        if pa.types.is_list(payload.type)
        else pc.binary_length(payload)
    )
    chunk_ids = lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // chunk_bytes
    return (
        slice(*bounds)
        for bounds in pairwise([*np.flatnonzero(is_run_start(chunk_ids)), len(values)])
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that the `text` column of each holds roughly `chunk_bytes`."""
    for batch in batches:
        for row_slice in slices(batch["text"], chunk_bytes):
            yield batch[row_slice]


def _make_chunked_udf(
    loader: Callable[[], Kernel], result_type: str, chunk_bytes: int
) -> Callable[[Column], Column]:
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = loader()
        for values in batches:
            for row_slice in slices(values, chunk_bytes):
                yield kernel(values[row_slice])

    # Kernels are deterministic, but this flag stops Spark from re-evaluating the UDF for a filter on its result.
    return arrow_udf(apply_in_chunks, result_type).asNondeterministic()


def make_kernel_udf(
    kernel: Kernel, result_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[[Column], Column]:
    """Wrap a kernel in an Arrow UDF. The kernel must return one result per input value."""
    return _make_chunked_udf(lambda: kernel, result_type, chunk_bytes)


def make_broadcast_udf(
    kernel: Kernel, result_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[[Column], Column]:
    """Like `make_kernel_udf`, but broadcast the kernel so that any model it holds is sent to each executor once."""
    broadcast_kernel = SparkSession.active().sparkContext.broadcast(
        cloudpickle.dumps(kernel)
    )
    return _make_chunked_udf(
        lambda: cloudpickle.loads(broadcast_kernel.value), result_type, chunk_bytes
    )
