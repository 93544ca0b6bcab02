"""Utilities for grouping text spans by document, merging them and removing them from the text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, struct

from wattloom.llm.arrays import (
    to_struct_array,
    flatten_lists,
    group_by_segment,
    lengths_to_offsets,
    segment_id_at,
    segment_ids,
)
from wattloom.llm.words import Words, from_utf8_buffers

SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class Spans:
    """Half-open intervals over the words or bytes of a batch of texts. `offsets` holds the text boundaries."""

    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def merged(cls, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Spans:
        """Merge overlapping and adjacent intervals within each text."""
        order = np.argsort(starts, kind="stable")
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        is_start = np.ones(len(starts), dtype=bool)
        is_start[1:] = (starts[1:] > max_ends[:-1]) | (
            np.diff(segment_id_at(offsets, starts)) > 0
        )
        return cls(offsets, starts[is_start], max_ends[np.roll(is_start, -1)])

    @classmethod
    def from_lists(cls, offsets: np.ndarray, interval_lists: pa.ListArray) -> Spans:
        """Build merged spans from one list of intervals per text, each relative to the start of its text."""
        list_offsets, intervals = flatten_lists(interval_lists)
        base_offsets = offsets[segment_ids(list_offsets)]
        return cls.merged(
            offsets,
            *(
                base_offsets + intervals.field(name).to_numpy()
                for name in ("start", "end")
            ),
        )

    def located(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each interval's document index, and its start and end relative to that document."""
        doc_indices = segment_id_at(self.offsets, self.starts)
        return doc_indices, *(
            (bound - self.offsets[doc_indices]).astype(np.int32)
            for bound in (self.starts, self.ends)
        )

    def to_lists(self) -> pa.ListArray:
        doc_indices, start, end = self.located()
        return group_by_segment(
            doc_indices, len(self.offsets) - 1, to_struct_array(start=start, end=end)
        )

    def covered(self) -> np.ndarray:
        """Return the total length of each text's intervals."""
        return np.diff(
            lengths_to_offsets(self.ends - self.starts)[
                np.searchsorted(self.starts, self.offsets)
            ]
        )

    def cut_from(self, data: np.ndarray) -> pa.Array:
        """Return each text's bytes with the intervals removed."""
        bounds = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel(), [len(data)]]
        )
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        return from_utf8_buffers(
            self.offsets - lengths_to_offsets(self.covered()), data[keep_mask]
        ).cast(pa.binary())


def as_text(text_bytes: pa.Array, original_texts: pa.Array) -> pa.Array:
    """Reinterpret bytes as strings, preserving the nulls in `original_texts`."""
    return pc.if_else(original_texts.is_valid(), text_bytes.view(pa.string()), None)


def remove_word_spans(texts: pa.Array, words: Words, spans: Spans) -> pa.Array:
    """Remove word spans from the texts, preserving the separators around each span."""
    byte_spans = Spans(
        words.text_offsets, words.starts[spans.starts], words.ends[spans.ends - 1]
    )
    return as_text(byte_spans.cut_from(words.data), texts)


def compact_intervals(intervals: DataFrame, min_length: int) -> DataFrame:
    """Compact rows of `key`, `start` and `end` to one per `min_length`-wide bin of a text, preserving coverage.

    Intervals at least `min_length` long always overlap if they start in the same bin, so a min/max aggregate suffices.
    """
    bins = intervals.groupBy("key", expr(f"start DIV {min_length}").alias("cell"))
    return bins.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "cell"
    )


def join_spans(
    docs: DataFrame, join_key: Column, intervals: DataFrame, output_col: str
) -> DataFrame:
    """Add each document's compacted intervals as the array column `output_col`, or null if it has none."""
    spans_by_key = intervals.groupBy("key").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    # Force a sort-merge join: the arrays are much larger in memory than on disk, so broadcasting is unsafe.
    spans_df = spans_by_key.select(struct("key", "spans").alias(output_col)).hint(
        "merge"
    )
    return docs.join(spans_df, join_key == col(output_col)["key"], "left").withColumn(
        output_col, col(output_col)["spans"]
    )
