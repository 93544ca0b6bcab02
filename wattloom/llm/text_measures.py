"""Compute text statistics in a single pass of a table-driven finite-state transducer over UTF-8 bytes.

A transition table gives the next state and an output table gives the events emitted for each state and byte. Events
are counted per text, and the words they delimit are inserted into a hash table to get an exact distinct count.
"""

from __future__ import annotations

from enum import IntFlag
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8

from wattloom.llm.arrays import (
    to_struct_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    splitmix64,
)
from wattloom.llm.batches import make_kernel_udf
from wattloom.llm.words import FIRST_BASE, is_continuation_byte, to_utf8_buffers

SYMBOLS = "#$%&*|"
MEASURES = ("n_words", "n_distinct_words", "n_code_points", "n_capitals", "n_symbols")

_BETWEEN_WORDS, _IN_WORD = 0, 1
# Sentinel byte that never occurs in valid UTF-8. It is appended to each text to reset the transducer's state.
_TEXT_END = 0xFF
_CHUNK_BYTES = 2**18
_LANE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


class Event(IntFlag):
    WORD_START = 1
    WORD_END = 2
    CAPITAL = 4
    SYMBOL = 8
    SAME_CODE_POINT = 16


def build_transducer_tables(symbols: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the transition table, indexed by byte only, and the event table, indexed by state and byte."""
    if not symbols.isascii():
        raise ValueError("only ASCII characters can be counted as symbols")
    byte = np.arange(256)
    is_separator = np.isin(byte, [*b" \t\n\v\f\r", _TEXT_END])
    events = np.zeros((2, 256), np.uint8)
    for states, is_emitted, event in (
        (_BETWEEN_WORDS, ~is_separator, Event.WORD_START),
        (_IN_WORD, is_separator, Event.WORD_END),
        (..., (ord("A") <= byte) & (byte <= ord("Z")), Event.CAPITAL),
        (..., np.isin(byte, list(symbols.encode())), Event.SYMBOL),
        (..., is_continuation_byte(byte), Event.SAME_CODE_POINT),
    ):
        events[states, is_emitted] |= event.value
    return np.where(is_separator, _BETWEEN_WORDS, _IN_WORD).astype(np.uint16), events


def measures(text: Column, symbols: str = SYMBOLS) -> Column:
    """Return a struct of the `MEASURES` for each text, without truncation. All are 0 for a null or empty text.

    Words are split on ASCII whitespace and compared without normalisation. Capitals are A to Z. Invalid UTF-8
    sequences count as U+FFFD.
    """
    schema = ", ".join(f"{name} long" for name in MEASURES)
    measure_udf = make_kernel_udf(
        partial(_measure_texts, *build_transducer_tables(symbols)), schema, _CHUNK_BYTES
    )
    return measure_udf(make_valid_utf8(text))


def _measure_texts(
    next_state: np.ndarray, emitted: np.ndarray, texts: pa.Array
) -> pa.StructArray:
    """Compute the measures for a batch. The state depends only on the previous byte, so lookups are vectorised."""
    offsets, data = to_utf8_buffers(texts)
    stream = np.insert(data, offsets[1:], _TEXT_END)
    stream_offsets = offsets + np.arange(len(offsets))
    events = emitted.take(np.roll(next_state.take(stream), 1) << 8 | stream)

    def find_positions(event: Event) -> np.ndarray:
        return np.flatnonzero((events & event.value).astype(bool))

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, stream_offsets))

    starts = find_positions(Event.WORD_START)
    ends = find_positions(Event.WORD_END)
    n_words = count_per_text(starts)
    is_stored = WordHashTable(
        stream, starts, ends, segment_ids(lengths_to_offsets(n_words))
    ).insert_all()
    return to_struct_array(
        n_words=n_words,
        n_distinct_words=count_per_text(starts[is_stored]),
        n_code_points=np.diff(offsets)
        - count_per_text(find_positions(Event.SAME_CODE_POINT)),
        n_capitals=count_per_text(find_positions(Event.CAPITAL)),
        n_symbols=count_per_text(find_positions(Event.SYMBOL)),
    )


class WordHashTable:
    """An open-addressing hash table of word spans. Keys are compared by their bytes, so hash collisions are safe.

    Bytes are read eight at a time, as 64-bit *lanes*.
    """

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, texts: np.ndarray
    ):
        self.n_lanes = (ends - starts + 7) >> 3
        self.first_lanes = lengths_to_offsets(self.n_lanes)[:-1]
        self.text_and_length = texts << 32 | ends - starts
        self.skipped = 8 * concat_ranges(np.zeros_like(starts), self.n_lanes)
        lane_starts = np.repeat(starts, self.n_lanes) + self.skipped
        windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)
        self.lanes = (
            windows[lane_starts]
            & _LANE_MASKS[np.minimum(np.repeat(ends, self.n_lanes) - lane_starts, 8)]
        )

    def hashes(self) -> np.ndarray:
        lane_hashes = splitmix64(self.lanes + self.skipped.view(np.uint64) * FIRST_BASE)
        return (
            np.add.reduceat(lane_hashes, self.first_lanes)
            + self.text_and_length.view(np.uint64)
        ) * FIRST_BASE

    def insert_all(self) -> np.ndarray:
        """Insert all spans and return a mask of those stored: exactly one per distinct word in each text.

        Collisions are resolved by linear probing, vectorised across all spans.
        """
        n_spans = len(self.n_lanes)
        n_bits = (2 * n_spans).bit_length() + 1
        table = np.full(2**n_bits, -1, np.int32)
        is_stored = np.zeros(n_spans, bool)
        spans = np.arange(n_spans)
        slots = (self.hashes() >> 64 - n_bits).view(np.int64)
        while len(spans):
            is_free = table[slots] < 0
            table[slots[is_free]] = spans[is_free]
            stored_spans = table[slots].astype(np.int64)
            is_stored[stored_spans] = True
            is_collision = ~self._same(spans, stored_spans)
            spans = spans[is_collision]
            slots = (slots[is_collision] + 1) % len(table)
        return is_stored

    def _same(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        first_lanes = self.first_lanes[left], self.first_lanes[right]
        is_equal = self.text_and_length[left] == self.text_and_length[right]
        is_equal &= self.lanes[first_lanes[0]] == self.lanes[first_lanes[1]]
        multi_lane = np.flatnonzero(
            is_equal & (left != right) & (self.n_lanes[left] > 1)
        )
        n_remaining = self.n_lanes[left[multi_lane]] - 1
        left_tail, right_tail = (
            self.lanes[concat_ranges(first[multi_lane] + 1, n_remaining)]
            for first in first_lanes
        )
        is_equal[np.repeat(multi_lane, n_remaining)[left_tail != right_tail]] = False
        return is_equal
