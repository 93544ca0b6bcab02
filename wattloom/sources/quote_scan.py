"""Executor-side CSV helpers that track quote state before record boundaries are known, then reassemble records.

Each line's state *transition* is encoded in two bits: whether it ends inside quotes when it starts outside them (bit 0)
and when it starts inside them (bit 1). This module is pickled by value and shipped with each task, so it must not
import from wattloom.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FLIPS, KEEPS = 1, 2
SCAN_SCHEMA = "before int, after int, n_if_outside long, n_if_within long"


def scan_splits(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Given each line's split ID, transition and blank flag, yield the split's cumulative transition `before` and
    `after` the line, and the running count of records started for both possible initial states of the split.
    """
    current_split = None
    for batch in batches:
        split_ids, transitions, is_blank = (
            column.to_numpy(zero_copy_only=False) for column in batch
        )
        chunks = []
        for low, high in pairwise(
            [0, *np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1, len(split_ids)]
        ):
            if split_ids[low] != current_split:
                current_split, after, counts = (
                    split_ids[low],
                    np.array([[0], [1]]),
                    np.array([[0], [0]]),
                )
            initial_states, after = after[:, -1:], _compute_quote_states(
                transitions[low:high], after[:, -1:]
            )
            before = np.hstack([initial_states, after[:, :-1]])
            counts = counts[:, -1:] + np.cumsum(
                (before == 0) & ~is_blank[low:high], axis=1
            )
            chunks.append(
                [
                    *(
                        (states[0] + 2 * states[1]).astype(np.int32)
                        for states in (before, after)
                    ),
                    *counts,
                ]
            )
        columns = list(map(np.concatenate, zip(*chunks)))
        yield pa.StructArray.from_arrays(
            columns, ["before", "after", "n_if_outside", "n_if_within"]
        )


def join_neighbours(
    batches: Iterator[pa.RecordBatch], line_end: str
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive lines of a record into one row, taking `opens` from the first and `closes` from the last.

    No state is kept between batches and no row order is assumed, so a record may be emitted as several fragments.
    """
    for batch in filter(len, batches):
        opens, line_no = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("opens", "line_no")
        )
        split_start, record_no = (
            batch[name].to_numpy() for name in ("start", "record_no")
        )
        is_continuation = (
            ~opens[1:]
            & (np.diff(line_no) == 1)
            & (np.diff(split_start) == 0)
            & (np.diff(record_no) == 0)
        )
        offsets, lines = (
            np.flatnonzero(np.r_[True, ~is_continuation, True]).astype(np.int32),
            batch["value"],
        )
        fragments = pc.binary_join(
            pa.ListArray.from_arrays(offsets, lines), pa.scalar(line_end, lines.type)
        )
        merged = {"value": fragments, "closes": batch["closes"].take(offsets[1:] - 1)}
        columns = [
            merged[name] if name in merged else batch[name].take(offsets[:-1])
            for name in batch.schema.names
        ]
        yield pa.record_batch(columns, schema=batch.schema)


def _compute_quote_states(
    transitions: np.ndarray, initial_states: np.ndarray
) -> np.ndarray:
    """Compute the quote state after each line from the parity of flips since the start or the last reset.

    A reset is a line that ends in the same state regardless of the state it starts in.
    """
    n_flips = np.cumsum(transitions == FLIPS)
    last_reset = np.maximum.accumulate(
        np.where(
            (transitions == FLIPS) | (transitions == KEEPS),
            -1,
            np.arange(len(transitions)),
        )
    )
    return (
        np.where(last_reset < 0, initial_states, (transitions + n_flips)[last_reset])
        + n_flips
    ) % 2
