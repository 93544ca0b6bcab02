"""Bundle streaming rows into arrays so that the state store holds one entry per bundle instead of one per row.

This module is pickled by value and shipped with each task, so it must not import from wattloom.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BUFFERED_ROWS = 500_000
BUNDLE_ROWS = 2048


def bundle_rows(
    df: DataFrame, keys: Sequence[str], size: int = BUNDLE_ROWS
) -> DataFrame:
    """Group nearby rows in each partition by `keys`, collecting every other column into an array.

    Keys must be non-null. There is no shuffle, and a key may span multiple bundles of at most `size` rows.
    """
    schema = ", ".join(
        f"{name} {dtype if name in keys else f'array<{dtype}>'}"
        for name, dtype in df.dtypes
    )
    return df.mapInArrow(partial(_bundle_batches, keys=keys, size=size), schema)


def explode_matching_pairs(
    joined_df: DataFrame, keys: Sequence[str], left: Sequence[str], right: Sequence[str]
) -> DataFrame:
    """Explode joined bundles into one row per matching pair of elements from the `left` and `right` arrays.

    The first array column on each side is the equi-join key and must not contain nulls.
    """
    template_df = joined_df.selectExpr(
        *keys, *(f"{name}[0] AS {name}" for name in (*left, *right))
    )
    pair_fn = partial(_pair_batches, keys=keys, left=left, right=right)
    return joined_df.select(template_df.columns).mapInArrow(pair_fn, template_df.schema)


def _bundle_batches(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], size: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered_rows += batch.num_rows
        if n_buffered_rows >= MAX_BUFFERED_ROWS:
            yield _build_bundles(pa.concat_batches(buffer), keys, size)
            buffer, n_buffered_rows = [], 0
    if n_buffered_rows:
        yield _build_bundles(pa.concat_batches(buffer), keys, size)


def _build_bundles(
    batch: pa.RecordBatch, keys: Sequence[str], size: int
) -> pa.RecordBatch:
    key_codes = np.stack(
        [batch[key].dictionary_encode().indices.to_numpy() for key in keys]
    )
    order = np.lexsort(key_codes)
    is_bundle_start = np.diff(key_codes[:, order], prepend=-1).any(axis=0)
    is_bundle_start[::size] = True
    starts = np.flatnonzero(is_bundle_start)
    offsets = pa.array(np.r_[starts, len(order)], pa.int32())
    columns = [
        (
            batch[name].take(order[starts])
            if name in keys
            else pa.ListArray.from_arrays(offsets, batch[name].take(order))
        )
        for name in batch.column_names
    ]
    return pa.record_batch(columns, batch.column_names)


def _pair_batches(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    left: Sequence[str],
    right: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        join_arrays = batch[left[0]], batch[right[0]]
        encoded = pa.concat_arrays(
            [array.flatten() for array in join_arrays]
        ).dictionary_encode()
        parent_indices = [
            array.value_parent_indices().to_numpy().astype(np.int64)
            for array in join_arrays
        ]
        key_codes = (
            np.concatenate(parent_indices) * len(encoded.dictionary)
            + encoded.indices.to_numpy()
        )
        for left_idx, right_idx in _matches(
            *np.split(key_codes, [len(parent_indices[0])])
        ):
            columns = [batch[name].take(parent_indices[0][left_idx]) for name in keys]
            columns += [batch[name].flatten().take(left_idx) for name in left]
            columns += [batch[name].flatten().take(right_idx) for name in right]
            yield pa.record_batch(columns, [*keys, *left, *right])


def _matches(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the left and right indices of all pairs of equal key codes, in chunks of at most `MAX_BUFFERED_ROWS`."""
    order = np.argsort(right)
    starts, ends = (
        np.searchsorted(right[order], left, side) for side in ("left", "right")
    )
    offsets = np.r_[0, np.cumsum(ends - starts)]
    for chunk_start in range(0, offsets[-1], MAX_BUFFERED_ROWS):
        pair_idx = np.arange(
            chunk_start, min(chunk_start + MAX_BUFFERED_ROWS, offsets[-1])
        )
        left_idx = np.searchsorted(offsets, pair_idx, "right") - 1
        yield left_idx, order[starts[left_idx] + pair_idx - offsets[left_idx]]
