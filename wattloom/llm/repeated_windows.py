"""Passage deduplication by counting the Rabin-Karp hashes of sliding word windows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrays_zip, coalesce, col, count, inline, struct

from wattloom.llm.arrays import (
    to_list_array,
    to_struct_array,
    is_run_start,
    is_third_or_later_occurrence,
    splitmix64,
)
from wattloom.llm.batches import make_kernel_udf, split_text_batches
from wattloom.llm.scratch import ScratchDir
from wattloom.llm.spans import (
    SPANS_TYPE,
    Spans,
    join_spans,
    compact_intervals,
    remove_word_spans,
)
from wattloom.llm.tables import (
    select_keyed_texts,
    row_key,
    get_shuffle_partitions,
    as_text_column,
    unique_column_name,
    with_struct_fields,
)
from wattloom.llm.words import NON_SPACE, SECOND_BASE, Words, window_hashes

_BLOCK_SCHEMA = (
    "bucket int, hash array<long>, key array<long>, start array<int>, end array<int>"
)
_RESULT_SCHEMA = f"n_words long, n_removed long, spans {SPANS_TYPE}, kept_text string"
_CHUNK_BYTES = 4 * 2**20


def remove_repeated_windows(
    docs: DataFrame,
    width: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    n_passes: int = 2,
) -> DataFrame:
    """Remove every window of `width` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed, so no
    tie-breaking is needed and duplicate rows all lose their words. Adds `n_words`, `n_removed`, `spans` (maximal
    removed word ranges, zero-based and end-exclusive) and `kept_text`. Texts with fewer than `width` words, including
    null and empty ones, are unchanged; long texts are not truncated.

    Windows match if two independent hashes match: one selects the shuffle partition, and the other is 64 bits wide.
    The false positive probability per window is therefore the number of windows in a partition divided by 2**64.
    Windows are counted in `n_passes` equally sized passes, each with its own scan, so only one pass has shuffle
    files on disk at a time.
    """
    if width < 1:
        raise ValueError("a window needs at least one word")
    join_key = row_key(docs, id_col, text_col)
    spans_col = unique_column_name(docs, "intervals")
    pass_results = (
        _find_repeated_windows(
            select_keyed_texts(docs, join_key, text_col), width, pass_index, n_passes
        )
        for pass_index in range(n_passes)
    )
    intervals = ScratchDir(docs.sparkSession).store_all(
        compact_intervals(windows, width) for windows in pass_results
    )
    result = make_kernel_udf(_remove_word_spans, _RESULT_SCHEMA)(
        struct(as_text_column(text_col), spans_col)
    )
    return with_struct_fields(
        join_spans(docs, join_key, intervals, spans_col), result
    ).drop(spans_col)


def _find_repeated_windows(
    texts: DataFrame, width: int, share: int, n_shares: int
) -> DataFrame:
    """Find one pass's duplicate windows, shuffling them as arrays (a third of the size of rows) before counting."""
    n_buckets = get_shuffle_partitions(texts.sparkSession)
    hash_batches = partial(
        _hash_windows, width=width, n_buckets=n_buckets, share=share, n_shares=n_shares
    )
    blocks = texts.mapInArrow(hash_batches, _BLOCK_SCHEMA)
    windows = blocks.repartitionById(n_buckets, col("bucket"))
    windows = windows.select(
        "bucket", inline(arrays_zip("hash", "key", "start", "end"))
    )
    window_counts = windows.withColumn(
        "n_places", count("*").over(Window.partitionBy("hash", "bucket"))
    )
    duplicates = window_counts.where("n_places > 1 OR end IS NOT NULL")
    return duplicates.select(
        "key", "start", coalesce("end", col("start") + width).alias("end")
    )


def _hash_windows(
    batches: Iterable[pa.RecordBatch],
    width: int,
    n_buckets: int,
    share: int = 0,
    n_shares: int = 1,
) -> Iterator[pa.RecordBatch]:
    """Hash the windows for pass `share`, emitting at most two per batch and hash for counting to limit skew.

    Further occurrences are known duplicates. They are merged into intervals with a non-null `end` and spread
    across the buckets.
    """
    for chunk in split_text_batches(batches, _CHUNK_BYTES):
        keys = chunk["key"].to_numpy()
        words = Words.of(chunk["text"], NON_SPACE)
        starts = words.windows(width)
        hashes = window_hashes(words.hashes, starts, width)
        in_pass = (hashes >> 32) % n_shares == share
        starts, hashes = starts[in_pass], hashes[in_pass]
        is_known_duplicate = is_third_or_later_occurrence(hashes)

        doc_indices, start, end = Spans.merged(
            words.offsets,
            starts[is_known_duplicate],
            starts[is_known_duplicate] + width,
        ).located()
        interval_hashes = splitmix64(
            splitmix64(keys[doc_indices]) + start.astype(np.uint64)
        )
        yield _pack_blocks(
            interval_hashes % n_buckets, interval_hashes, keys[doc_indices], start, end
        )

        starts = starts[~is_known_duplicate]
        doc_indices = words.owner[starts]
        partition_hashes = window_hashes(words.hashes, starts, width, SECOND_BASE) >> 32
        yield _pack_blocks(
            partition_hashes % n_buckets,
            hashes[~is_known_duplicate],
            keys[doc_indices],
            (starts - words.offsets[doc_indices]).astype(np.int32),
        )


def _pack_blocks(
    buckets: np.ndarray,
    hashes: np.ndarray,
    keys: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray | None = None,
) -> pa.RecordBatch:
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    bucket_starts = np.flatnonzero(is_run_start(buckets[order]))
    offsets = np.append(bucket_starts, len(order))
    columns = [
        to_list_array(offsets, values[order])
        for values in (hashes.view(np.int64), keys, starts)
    ]
    columns.append(
        to_list_array(0 * offsets, starts[:0])
        if ends is None
        else to_list_array(offsets, ends[order])
    )
    names = ["bucket", "hash", "key", "start", "end"]
    return pa.record_batch(
        [buckets[order[bucket_starts]].astype(np.int32), *columns], names
    )


def _remove_word_spans(rows: pa.StructArray) -> pa.StructArray:
    texts, intervals = rows.flatten()
    words = Words.of(texts, NON_SPACE)
    spans = Spans.from_lists(words.offsets, intervals)
    cleaned_texts = remove_word_spans(texts, words, spans)
    return to_struct_array(
        n_words=words.counts,
        n_removed=spans.covered(),
        spans=spans.to_lists(),
        kept_text=cleaned_texts,
    )
