"""Merge episodes on executors. This module is pickled by value with each task, so it must not import from wattloom."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EPISODE_DTYPE = np.dtype(
    [
        ("homeid", "<i8"),
        ("episode_start", "<i8"),
        ("episode_end", "<i8"),
        ("n_readings", "<i8"),
        ("peak_wh", "<f8"),
    ]
)


def _merge_intervals(intervals: np.ndarray, gap: int) -> np.ndarray:
    """Merge each home's intervals that overlap or are at most `gap` seconds apart."""
    intervals = intervals[np.lexsort((intervals["episode_start"], intervals["homeid"]))]
    home_ids = intervals["homeid"]
    max_ends = pd.Series(intervals["episode_end"]).groupby(home_ids).cummax().to_numpy()
    starts = np.flatnonzero(
        np.r_[
            True,
            (home_ids[1:] != home_ids[:-1])
            | (intervals["episode_start"][1:] - max_ends[:-1] > gap),
        ]
    )
    episodes = intervals[starts]
    for name, ufunc in (
        ("episode_end", np.maximum),
        ("n_readings", np.add),
        ("peak_wh", np.maximum),
    ):
        episodes[name] = ufunc.reduceat(intervals[name], starts)
    return episodes


def _to_episode_array(pdf: pd.DataFrame) -> np.ndarray:
    return np.asarray(pdf.to_records(index=False), _EPISODE_DTYPE)


def unite_batches(frames: Iterable[pd.DataFrame], gap: int) -> Iterator[pd.DataFrame]:
    return (
        pd.DataFrame(_merge_intervals(_to_episode_array(pdf), gap))
        for pdf in frames
        if len(pdf)
    )


def make_state_updater(gap: int) -> Callable[..., Iterator[pd.DataFrame]]:
    """Return the per-home state update function. State holds the home's episodes, at most one per `gap` seconds."""

    def update_state(
        key: tuple, frames: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        current = previous = np.frombuffer(
            state.get[0] if state.exists else b"", _EPISODE_DTYPE
        )
        for pdf in frames:
            current = _merge_intervals(
                np.concatenate([current, _to_episode_array(pdf)]), gap
            )
        state.update((current.tobytes(),))
        tombstones = previous[
            ~np.isin(previous["episode_start"], current["episode_start"])
        ]
        tombstones["n_readings"] = 0
        yield pd.DataFrame(
            np.concatenate([current[~np.isin(current, previous)], tombstones])
        )

    return update_state
