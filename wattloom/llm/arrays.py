"""NumPy helpers for ragged arrays, stored as a flat array of values plus the start offset of each segment."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_id_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first value of each run of equal values."""
    mask = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def distinct_pairs(
    segments: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each owner's distinct values, sorted. Both are non-negative 32-bit integers."""
    packed = np.sort(segments.astype(np.int64) << 32 | values)
    packed = packed[is_run_start(packed)]
    return packed >> 32, packed & 0xFFFFFFFF


def is_third_or_later_occurrence(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that have already occurred at least twice."""
    mask = pd.Series(values).duplicated().to_numpy(copy=True)
    mask[mask] = pd.Series(values[mask]).duplicated().to_numpy()
    return mask


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit hash with full avalanche."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def group_by_segment(
    segments: np.ndarray, n_segments: int, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Group values into one list per segment. The values must already be sorted by segment id."""
    return to_list_array(
        lengths_to_offsets(np.bincount(segments, minlength=n_segments)), values
    )


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Return the offsets and flattened values of a list array. Null lists are treated as empty."""
    return (
        lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        lists.flatten(),
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
