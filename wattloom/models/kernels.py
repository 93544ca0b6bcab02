"""NumPy kernels that run inside Spark tasks.

This module is pickled by value and shipped with each task, so the library need not be installed on the
executors. It must therefore not import anything else from the library.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PRODUCTS_SCHEMA = "segment int, i int, j int, total double"
HOME_LOADS_SCHEMA = pa.schema(
    {
        "homeid": pa.int64(),
        "location": pa.string(),
        "n_hours": pa.int64(),
        "n_months": pa.int32(),
    }
    | {"n_meters": pa.int64(), "mean": pa.float64(), "peaks": pa.list_(pa.float64())}
)
CHUNK_CELLS = 2_000_000
MAX_HELD_ENTRIES = 2_000_000


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Coalesce Arrow batches into chunks large enough for efficient matrix multiplication."""
    buffer, n_cells = [], 0
    for batch in batches:
        buffer.append(batch)
        n_cells += batch.num_rows * batch.num_columns
        if n_cells >= CHUNK_CELLS:
            yield pa.Table.from_batches(buffer)
            buffer, n_cells = [], 0
    if n_cells:
        yield pa.Table.from_batches(buffer)


def _stack_with_intercept(
    columns: Sequence[pa.ChunkedArray], n_rows: int
) -> np.ndarray:
    """Stack the columns as matrix rows, preceded by a row of ones for the intercept."""
    return np.stack([np.ones(n_rows), *(column.to_numpy() for column in columns)])


def _to_padded_matrix(list_column: pa.ChunkedArray) -> np.ndarray:
    """Convert a list column to a matrix with one row per slot (list position), padding shorter lists with -1."""
    list_array = list_column.combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    slots = np.full((len(lengths), lengths.max()), -1)
    slots[np.arange(slots.shape[1]) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return np.ascontiguousarray(slots.T)


def _factorize_codes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an array of values and each code's index into it, avoiding a sort when the codes span a small range."""
    low, high = codes.min(), codes.max()
    if high - low <= len(codes):
        return np.arange(low, high + 1), codes - low
    return np.unique(codes, return_inverse=True)


def _to_entries_batch(segment: int, triplets: Iterable[tuple]) -> pa.RecordBatch:
    i, j, total = (np.concatenate(arrays) for arrays in zip(*triplets))
    mask = (total != 0) & (i >= 0) & (j >= 0)
    indices = (np.full(mask.sum(), segment), i[mask], j[mask])
    columns = [*(index.astype(np.int32) for index in indices), total[mask]]
    return pa.record_batch(columns, ["segment", "i", "j", "total"])


def _upper_triangle(matrix: np.ndarray) -> tuple:
    i, j = np.triu_indices(len(matrix))
    return i, j, matrix[i, j]


def _find_shared_prefix(slots: np.ndarray) -> tuple[int, np.ndarray]:
    """Return the length of the longest low-cardinality prefix of slots, and each row's group id for that prefix."""
    group_ids = np.zeros(slots.shape[1], dtype=int)
    for length, slot in enumerate(slots):
        refined_ids, combinations = pd.factorize(
            group_ids * (slot.max() + 2) + slot + 1, size_hint=1024
        )
        if 4 * len(combinations) > len(group_ids):
            return length, group_ids
        group_ids = refined_ids
    return len(slots), group_ids


def _weighted_product_sums(
    dense: np.ndarray, slots: np.ndarray, weights: np.ndarray
) -> Iterator[tuple]:
    """Yield weighted sums of products of all variables, without expanding the indicators into one-hot columns.

    Rows from the same meter share most indicators, so those are counted once per group of rows.
    """
    weighted = dense * weights
    yield _upper_triangle(weighted @ dense.T)
    nonzero_vars = np.flatnonzero(weighted.any(axis=1))
    by_row = [
        _factorize_codes(np.where(slot < 0, -1, slot + len(dense))) for slot in slots
    ], [weighted[idx] for idx in nonzero_vars]

    n_shared, group_ids = _find_shared_prefix(slots)
    representative_rows = np.empty(group_ids.max() + 1, dtype=int)
    representative_rows[group_ids] = np.arange(len(group_ids))
    by_group = [(values, index[representative_rows]) for values, index in by_row[0]], [
        np.bincount(group_ids, w) for w in by_row[1]
    ]

    for idx in range(len(slots)):
        factorized, bin_weights = by_group if idx < n_shared else by_row
        right, index = factorized[idx]
        sums = [np.bincount(index, w, len(right)) for w in bin_weights]
        yield np.repeat(nonzero_vars, len(right)), np.tile(
            right, len(nonzero_vars)
        ), np.concatenate(sums)
        for left, left_index in factorized[: idx + 1]:
            pairs, pair_index = _factorize_codes(left_index * len(right) + index)
            yield left[pairs // len(right)], right[pairs % len(right)], np.bincount(
                pair_index, bin_weights[0], len(pairs)
            )


def _with_partial_aggregation(
    kernel: Callable[..., Iterator[pa.RecordBatch]],
) -> Callable[..., Iterator[pa.RecordBatch]]:
    """Buffer and pre-aggregate a kernel's output, flushing at the end of input or above `MAX_HELD_ENTRIES` entries.

    This reduces the output size and avoids writing to the JVM while input is pending, when a single lost packet
    could block both sides.
    """

    @wraps(kernel)
    def wrapper(
        batches: Iterable[pa.RecordBatch], **kwargs
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for entries in kernel(batches, **kwargs):
            buffer.append(entries)
            if sum(batch.num_rows for batch in buffer) > 2 * MAX_HELD_ENTRIES:
                keys = entries.schema.names[:-1]
                sums = (
                    pa.Table.from_batches(buffer)
                    .group_by(keys, use_threads=False)
                    .aggregate([("total", "sum")])
                )
                buffer = (
                    sums.select([*keys, "total_sum"])
                    .rename_columns(entries.schema.names)
                    .to_batches()
                )
                if sums.num_rows > MAX_HELD_ENTRIES:
                    yield from buffer
                    buffer = []
        yield from buffer

    return wrapper


@_with_partial_aggregation
def sum_products(
    batches: Iterable[pa.RecordBatch],
    n_dense: int,
    extra_pairs: Sequence[tuple[int, int]] = (),
) -> Iterator[pa.RecordBatch]:
    """Compute partial sums of pairwise products per segment, as upper-triangle entries.

    Input columns are segment, weight, indicators, `n_dense` numeric values, and for each of `extra_pairs` a
    value to add to that entry. Variable 0 is the constant 1, followed by the numeric values, then the indicators.
    """
    extra_i, extra_j = np.array(extra_pairs, dtype=int).reshape(-1, 2).T
    for chunk in _coalesce_batches(batches):
        segments = chunk[0].to_numpy()
        weights = chunk[1].to_numpy()
        slots = _to_padded_matrix(chunk[2])
        numeric = _stack_with_intercept(chunk.columns[3:], chunk.num_rows)
        unique_segments = np.unique(segments)
        for segment in unique_segments:
            rows = (
                np.flatnonzero(segments == segment)
                if len(unique_segments) > 1
                else slice(None)
            )
            dense, extra = np.split(numeric[:, rows], [1 + n_dense])
            triplets = _weighted_product_sums(
                np.ascontiguousarray(dense), slots[:, rows], weights[rows]
            )
            yield _to_entries_batch(
                segment, [*triplets, (extra_i, extra_j, extra.sum(axis=1))]
            )


def sum_outer_products(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Compute partial sums of v·vᵀ per segment. Input columns: segment, list of indices below `width`, list of values."""
    chunk_size = max(CHUNK_CELLS // width, 1)
    totals = {}
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            segments, indices, values = batch.slice(start, chunk_size).columns
            vectors = np.zeros((len(indices), width))
            segments = segments.to_numpy()
            row_indices = np.repeat(
                np.arange(len(indices)), indices.value_lengths().to_numpy()
            )
            vectors[row_indices, indices.flatten().to_numpy()] = (
                values.flatten().to_numpy()
            )
            for segment in np.unique(segments):
                segment_vectors = vectors[segments == segment]
                totals[segment] = (
                    totals.get(segment, 0.0) + segment_vectors.T @ segment_vectors
                )
    for segment, total in totals.items():
        yield _to_entries_batch(segment, [_upper_triangle(total)])


def huber_sums(
    batches: Iterable[pa.RecordBatch], weights: np.ndarray, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Compute partial sums for one Huber iteration, as `position` and `total`. Input columns: label, then features.

    The output holds, in order: the loss, half its negative gradient, half its Hessian (from inliers, the rows within
    the threshold), and half the Hessian of the tightest quadratic upper bound on the outliers' loss.
    """
    totals = np.zeros(1 + len(weights) + 2 * len(weights) ** 2)
    for chunk in _coalesce_batches(batches):
        design = _stack_with_intercept(chunk.columns[1:], chunk.num_rows)
        residual = chunk[0].to_numpy() - weights @ design
        clipped = np.clip(residual, -threshold, threshold)
        is_inlier = clipped == residual
        outlier_weights = (
            ~is_inlier * threshold / np.maximum(np.abs(residual), threshold)
        )
        hessians = (
            ((design * row_weights) @ design.T).ravel()
            for row_weights in (is_inlier, outlier_weights)
        )
        totals += np.concatenate(
            [[clipped @ (2 * residual - clipped)], design @ clipped, *hessians]
        )
    yield pa.record_batch(
        [np.arange(len(totals), dtype=np.int32), totals], ["position", "total"]
    )


def day_effects_of_location(
    cells: pa.Table, penalty: float, tolerance: float = 1e-10
) -> pa.Table:
    """Fit one location's day effects by preconditioned conjugate gradient, reporting the iteration count in `steps`.

    `cells` has the columns `location`, `homeid`, `day`, `n` and the summed `excess`.
    """
    n = cells["n"].to_numpy().astype(float)
    excess = cells["excess"].to_numpy()
    _, home_idx = np.unique(cells["homeid"].to_numpy(), return_inverse=True)
    _, first_rows, day_idx = np.unique(
        cells["day"].to_numpy(), return_index=True, return_inverse=True
    )
    home_weight = np.bincount(home_idx, n) + penalty

    def partial_out_home_effects(sums: np.ndarray) -> np.ndarray:
        return np.bincount(
            day_idx, sums - n * (np.bincount(home_idx, sums) / home_weight)[home_idx]
        )

    diagonal = np.bincount(day_idx, n - n * n / home_weight[home_idx]) + penalty
    effects = np.zeros(len(first_rows))
    residual = partial_out_home_effects(excess)
    steps = 0
    direction = residual / diagonal
    initial_norm_sq = norm_sq = residual @ direction
    while norm_sq > tolerance**2 * initial_norm_sq:
        matvec = partial_out_home_effects(n * direction[day_idx]) + penalty * direction
        step_size = norm_sq / (direction @ matvec)
        prev_norm_sq = norm_sq
        effects = effects + step_size * direction
        residual = residual - step_size * matvec
        norm_sq = residual @ (residual / diagonal)
        direction = residual / diagonal + norm_sq / prev_norm_sq * direction
        steps = steps + 1
    days = cells.select(["location", "day"]).take(first_rows)
    return days.append_column("effect", pa.array(effects)).append_column(
        "steps", pa.array([steps] * len(first_rows))
    )


def home_loads(meters: pa.Table, hours: pa.Table) -> pa.Table:
    """Compute the `mean` and `peaks` of each home's hourly load: the sum of its meters' estimates, each floored at 0.

    An estimate is the dot product of a meter's `line` and an hour's `signals`. `peaks` holds only the maximum load,
    unless the home `is_split` across groups; then any hour could be the peak, so all hourly loads are returned in order.
    """
    meters = meters.sort_by("homeid")
    hours = hours.sort_by("weather_hour")
    if not (meters.num_rows and hours.num_rows):
        return HOME_LOADS_SCHEMA.empty_table()
    coefs = np.stack(meters["line"].to_numpy())
    signals = np.stack(hours["signals"].to_numpy()).T
    common_fields = (
        meters["location"][0].as_py(),
        hours.num_rows,
        len(hours["month"].unique()),
    )
    records = []
    home_ids, offsets = np.unique(meters["homeid"].to_numpy(), return_index=True)
    chunk_size = CHUNK_CELLS // hours.num_rows + 1
    for home_id, home_coefs, is_split in zip(
        home_ids,
        np.split(coefs, offsets[1:]),
        meters["is_split"].take(offsets).to_pylist(),
    ):
        loads = sum(
            np.maximum(home_coefs[i : i + chunk_size] @ signals, 0).sum(axis=0)
            for i in range(0, len(home_coefs), chunk_size)
        )
        records.append(
            (
                home_id,
                *common_fields,
                len(home_coefs),
                loads.mean(),
                loads if is_split else loads.max(keepdims=True),
            )
        )
    return pa.table(list(map(list, zip(*records))), schema=HOME_LOADS_SCHEMA)
