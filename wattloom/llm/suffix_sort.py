"""Per-bucket suffix processing: multikey quicksort, longest common prefix (LCP) arrays and duplicate detection."""

from __future__ import annotations

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from wattloom.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges


def padded_rows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Return a matrix with one row per string, truncated or zero-padded to `width` bytes."""
    rows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts]
    rows *= np.tri(width + 1, width, -1, np.uint8)[np.minimum(lengths, width)]
    return rows


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows lexicographically, using Bentley-Sedgewick three-way radix quicksort.

    Each partition is split around a pivot in one column, and only rows equal to the pivot advance to the next column.
    All partitions are processed together, which turns the recursion into a vectorized loop.
    """
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([len(keys)])
    depths = np.array([0])
    while (unsorted := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        partition_ids = segment_ids(lengths_to_offsets(sizes))
        rows = order[concat_ranges(starts, sizes)]
        values = keys[rows, depths[partition_ids]]
        pivots = keys[order[starts + rng.integers(sizes)], depths][partition_ids]
        partitions = []
        for mask, depth in (
            (values < pivots, depths),
            (values == pivots, depths + 1),
            (values > pivots, depths),
        ):
            size = np.bincount(partition_ids[mask], minlength=len(starts))
            order[concat_ranges(starts, size)] = rows[mask]
            partitions.append((starts, size, depth))
            starts = starts + size
        starts, sizes, depths = map(np.concatenate, zip(*partitions))
    return order


def sort_strings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each string's rank and the LCP array (prefix length shared with the previous rank), with a trailing 0."""
    rows = padded_rows(data, starts, lengths, 8 * (lengths.max() // 8 + 1))
    # Pack eight bytes per sort key. The length is the last key, to distinguish real zero bytes from padding.
    order = multikey_quicksort(
        np.column_stack([rows.view(">u8"), lengths.astype(np.uint64)])
    )
    rows, lengths = rows[order], lengths[order]
    mismatches = rows[1:] != rows[:-1]
    mismatches[:, -1] = True
    lcp = np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    return ranks, np.concatenate([[0], lcp, [0]])


def find_anchored_repeats(
    offsets: np.ndarray, data: np.ndarray, anchor_offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find excerpts that share a substring of `length` bytes with another excerpt, at the same offset from the anchor.

    Each excerpt is `anchor_offsets` bytes of left context followed by a suffix. Two substrings are equal if both the
    suffixes and the reversed left contexts match over their extent. In sorted order, the matches in either direction
    form a contiguous run. Returns the matching excerpts' indices, and the start and end of the duplicated range
    within each.
    """
    anchors = offsets[:-1] + anchor_offsets
    ranks, lcp = sort_strings(data, anchors, offsets[1:] - anchors)
    min_left = length - np.maximum(lcp[ranks], lcp[ranks + 1])
    candidates = np.flatnonzero(min_left <= anchor_offsets)
    if not len(candidates):
        return candidates, candidates, candidates
    ranks = ranks[candidates]
    min_left = min_left[candidates]
    anchor_offsets = anchor_offsets[candidates]
    reverse_ranks, reverse_lcp = sort_strings(
        data[::-1], len(data) - anchors[candidates], anchor_offsets
    )
    max_left = np.maximum(reverse_lcp[reverse_ranks], reverse_lcp[reverse_ranks + 1])

    # After dropping non-candidates, the LCP of two adjacent suffixes is the minimum of the LCP values between them.
    candidate_ranks = np.sort(ranks)
    lcp = np.minimum.reduceat(lcp, np.append(0, candidate_ranks + 1))[:-1]
    ranks = np.searchsorted(candidate_ranks, ranks)

    min_distance = np.full(len(candidates), length)
    max_distance = np.full(len(candidates), -1)
    for distance in range(min_left.min(), max_left.max() + 1):
        active = np.flatnonzero((min_left <= distance) & (distance <= max_left))
        run_ids = np.cumsum(lcp < length - distance)[ranks[active]]
        reverse_run_ids = np.cumsum(reverse_lcp < distance)[reverse_ranks[active]]
        duplicates = active[
            pd.Index(run_ids << 32 | reverse_run_ids).duplicated(keep=False)
        ]
        min_distance[duplicates], max_distance[duplicates] = (
            np.minimum(min_distance[duplicates], distance),
            distance,
        )
    has_match = max_distance >= 0
    return (
        candidates[has_match],
        (anchor_offsets - max_distance)[has_match],
        (anchor_offsets - min_distance + length)[has_match],
    )
