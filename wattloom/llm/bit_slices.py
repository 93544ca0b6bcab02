"""Bit-sliced index arithmetic (Rinfret, O'Neil and O'Neil, 2001) that runs locally within a task.

A bitmap has one bit per row, packed into 64-bit words along the last axis. A column of non-negative integers is stored
as a list of bitmaps (*slices*), least significant bit first, so each machine operation processes 64 rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np

BITS_PER_WORD = 64


def pack_bitmap(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words, zero-padding the final word."""
    padding = [(0, 0)] * (bits.ndim - 1) + [(0, -bits.shape[-1] % BITS_PER_WORD)]
    return np.ascontiguousarray(
        np.packbits(np.pad(bits, padding), axis=-1, bitorder="little")
    ).view("<u8")


def to_bit_slices(values: np.ndarray) -> np.ndarray:
    """Encode values as bit slices: one per bit of the largest value, and at least one."""
    n_slices = max(int(values.max(initial=0)).bit_length(), 1)
    return np.stack(
        [
            pack_bitmap((values >> bit_pos & 1).astype(bool))
            for bit_pos in range(n_slices)
        ]
    )


def add_bitmaps(terms: Iterable[tuple[int, np.ndarray]]) -> list[np.ndarray]:
    """Sum `bitmap * 2**bit_pos` over one or more `(bit_pos, bitmap)` terms and return the result as bit slices.

    Uses carry-save addition: a full adder reduces three bitmaps at the same bit position to a sum and a carry. Each
    term therefore costs five operations on average, regardless of the bit width of the sum.
    """
    pending = defaultdict(list)

    def accumulate(bit_pos: int, bitmap: np.ndarray) -> None:
        while len(pending[bit_pos]) == 2:
            left, right = pending[bit_pos]
            carry = left ^ right
            pending[bit_pos] = [carry ^ bitmap]
            carry &= bitmap
            carry |= left & right
            bit_pos, bitmap = bit_pos + 1, carry
        pending[bit_pos].append(bitmap)

    for bit_pos, bitmap in terms:
        accumulate(bit_pos, bitmap)
    slices, zero = [], np.zeros_like(bitmap)
    while len(slices) <= max(pending):
        accumulate(len(slices), zero)
        slices.append(pending[len(slices)][0])
    return slices


def top_k_rows(
    slices: Sequence[np.ndarray], eligible: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the top `k` eligible rows for each sum along the first axis, padded with -1.

    Scans from the most significant slice down, tracking the rows confirmed to be in the top `k` and those still tied
    at the cutoff. Rows still tied after the last slice have equal values, so ties are broken by lowest row index.
    """
    selected, tied = np.zeros_like(eligible), eligible
    for bitmap in reversed(slices):
        greater = tied & bitmap
        within_k = np.bitwise_count(selected | greater).sum(axis=1, keepdims=True) <= k
        selected = np.where(within_k, selected | greater, selected)
        tied = np.where(within_k, tied ^ greater, greater)
    positions = _first_set_bits(np.hstack([selected, tied]), k)
    return np.where(positions < 0, -1, positions % (BITS_PER_WORD * eligible.shape[1]))


def _first_set_bits(bitmaps: np.ndarray, count: int) -> np.ndarray:
    positions = np.empty((len(bitmaps), count), np.int64)
    bitmap_idx = np.arange(len(bitmaps))
    for i in range(count):
        word_idx = (bitmaps != 0).argmax(axis=1)
        word = bitmaps[bitmap_idx, word_idx]
        positions[:, i] = np.where(
            word != 0,
            BITS_PER_WORD * word_idx + np.bitwise_count(~word & (word - 1)),
            -1,
        )
        bitmaps[bitmap_idx, word_idx] = word & (word - 1)
    return positions


def gather_values(slices: Sequence[np.ndarray], rows: np.ndarray) -> np.ndarray:
    """Decode the values at the given `rows` of each sum, modulo 2**64."""
    word_idx = rows // BITS_PER_WORD
    bit_offsets = (rows % BITS_PER_WORD).astype(np.uint64)
    bits = (
        np.take_along_axis(bitmap, word_idx, axis=1) >> bit_offsets & 1
        for bitmap in slices[:64]
    )
    return sum(bit << bit_pos for bit_pos, bit in enumerate(bits)).view(np.int64)
