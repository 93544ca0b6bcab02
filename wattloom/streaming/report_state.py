"""Stateful deduplication of meter reports on executors.

This module is pickled by value and shipped with each task, so it must not import from wattloom.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState

cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATE_SCHEMA = "reports binary"
PARTS_SCHEMA = "homeid bigint, roomid bigint, type string, second bigint, n_readings bigint, total_wh double"
# Keep bundles small because Spark passes thousands of them to the state update function at once.
REPORTS_PER_BUNDLE = 32

_REPORTS_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(("homeid", "second", "roomid", "row_id"), pa.int64())
    | {"type": pa.string(), "wh": pa.float64()}
)


def _serialize_reports(reports: dict[str, np.ndarray]) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, _REPORTS_ARROW_SCHEMA, options=options) as writer:
        writer.write(pa.table(reports, schema=_REPORTS_ARROW_SCHEMA))
    return sink.getvalue().to_pybytes()


def _find_group_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each group in rows sorted by `keys`."""
    is_group_start = np.ones(len(keys[0]), dtype=bool)
    is_group_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_group_start)


def _concat_reports(chunks: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    return {
        name: np.concatenate([chunk[name] for chunk in chunks])
        for name in _REPORTS_ARROW_SCHEMA.names
    }


def _find_latest_and_first_indices(
    rows: dict[str, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each report's highest `row_id` and first occurrence, ordered by home and time."""
    # Rank circuits by their lowest row_id so that summation order is independent of bundle order.
    min_row_ids = np.full(rows["type"].max() + 1, rows["row_id"].max())
    np.minimum.at(min_row_ids, rows["type"], rows["row_id"])
    dedup_keys = [
        min_row_ids.argsort().argsort()[rows["type"]],
        rows["roomid"],
        rows["second"],
        rows["homeid"],
    ]
    order = np.lexsort([rows["row_id"], *dedup_keys])
    starts = _find_group_starts(*(column[order] for column in dedup_keys))
    return order[np.r_[starts[1:], len(order)] - 1], np.minimum.reduceat(order, starts)


def _encode_circuits(types: np.ndarray, circuit_codes: dict[str, int]) -> np.ndarray:
    """Dictionary-encode circuit types using `circuit_codes`, adding unseen types to it in place."""
    encoded = pa.array(types, pa.string()).dictionary_encode()
    codes = [
        circuit_codes.setdefault(circuit, len(circuit_codes))
        for circuit in encoded.dictionary.to_pylist()
    ]
    return np.array(codes, dtype=np.int32)[encoded.indices.to_numpy()]


def collect_incoming_reports(
    frames: Iterable[pd.DataFrame], circuit_codes: dict[str, int]
) -> dict[str, np.ndarray]:
    """Flatten bundles into reports with encoded circuit types, deduplicating whenever the buffer has doubled."""
    chunks, n_distinct = [], 0
    for pdf in frames:
        if sum(len(chunk["wh"]) for chunk in chunks) > 2 * n_distinct:
            rows = _concat_reports(chunks)
            latest_idx, _ = _find_latest_and_first_indices(rows)
            chunks, n_distinct = [{name: rows[name][latest_idx] for name in rows}], len(
                latest_idx
            )
        chunk = {
            name: np.concatenate(pdf[name].to_numpy())
            for name in _REPORTS_ARROW_SCHEMA.names
            if name != "type"
        }
        chunk["type"] = np.repeat(
            _encode_circuits(pdf["type"].to_numpy(), circuit_codes),
            list(map(len, pdf["wh"])),
        )
        chunks.append(chunk)
    return _concat_reports(chunks)


def load_parts(
    key: tuple, frames: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update state from report bundles, retaining each report's highest `row_id` and originally counted `wh`.

    New reports are emitted as partial aggregates per home and hour. Corrections are emitted with `n_readings`
    set to 0 and `total_wh` set to the delta from the originally counted value.
    """
    state_table = (
        pa.ipc.open_stream(state.get[0]).read_all()
        if state.exists
        else _REPORTS_ARROW_SCHEMA.empty_table()
    )
    stored = {
        name: state_table[name].to_numpy() for name in _REPORTS_ARROW_SCHEMA.names
    }
    circuit_codes = {}
    rows = _concat_reports(
        [
            stored | {"type": _encode_circuits(stored["type"], circuit_codes)},
            collect_incoming_reports(frames, circuit_codes),
        ]
    )
    latest_idx, first_idx = _find_latest_and_first_indices(rows)
    rows["type"] = np.array(list(circuit_codes), dtype=object)[rows["type"]]
    is_new = first_idx >= state_table.num_rows
    baseline_idx = np.where(is_new, latest_idx, first_idx)
    state.update(
        (
            _serialize_reports(
                {
                    name: rows[name][baseline_idx if name == "wh" else latest_idx]
                    for name in rows
                }
            ),
        )
    )

    new_idx = latest_idx[is_new]
    is_corrected = latest_idx != baseline_idx
    hour_starts = _find_group_starts(
        rows["homeid"][new_idx], rows["second"][new_idx] // 3600
    )
    wh_deltas = (rows["wh"][latest_idx] - rows["wh"][baseline_idx])[is_corrected]
    output_idx = np.r_[new_idx[hour_starts], latest_idx[is_corrected]]
    partial_aggs = {
        name: rows[name][output_idx] for name in ("homeid", "roomid", "type", "second")
    }
    partial_aggs["n_readings"] = np.r_[
        np.diff(hour_starts, append=len(new_idx)), np.zeros(len(wh_deltas), dtype=int)
    ]
    partial_aggs["total_wh"] = np.r_[
        np.add.reduceat(rows["wh"][new_idx], hour_starts), wh_deltas
    ]
    yield pd.DataFrame(partial_aggs)
