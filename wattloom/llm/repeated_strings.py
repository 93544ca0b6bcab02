"""Exact substring deduplication using a distributed sparse suffix array.

Sorting every suffix would shuffle each byte hundreds of times. Instead, each substring of the minimum length gets
an *anchor* (a minimizer): a position that depends only on its bytes, so equal substrings have equal anchors.
Adjacent substrings usually share an anchor. Only anchored suffixes are sorted, each within an *excerpt* containing
all substrings anchored there. No duplicates are missed, and every match is an exact byte comparison.

1. Sample the suffixes to choose splitters, which range-partition all suffixes by prefix.
2. Send a suffix that shares a prefix with a splitter to both sides of that boundary, as its match may be on either.
3. Sort each bucket with multikey quicksort and find duplicates from the common prefixes of adjacent suffixes.

Three measures limit bucket skew. Anchors avoid frequent passages where possible. Substrings entirely within such a
passage produce identical excerpts, of which only two per batch are shuffled and only two per bucket are retained.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    log2,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from wattloom.llm.arrays import (
    to_struct_array,
    is_run_start,
    is_third_or_later_occurrence,
    distinct_pairs,
    lengths_to_offsets,
    segment_id_at,
    splitmix64,
)
from wattloom.llm.batches import make_kernel_udf, split_text_batches
from wattloom.llm.scratch import materialize_result
from wattloom.llm.spans import SPANS_TYPE, Spans, as_text, join_spans, compact_intervals
from wattloom.llm.suffix_sort import padded_rows, find_anchored_repeats
from wattloom.llm.tables import (
    select_keyed_texts,
    row_key,
    get_shuffle_partitions,
    as_text_column,
    unique_column_name,
    with_struct_fields,
)
from wattloom.llm.words import (
    FIRST_BASE,
    from_utf8_buffers,
    is_continuation_byte,
    to_utf8_buffers,
)

# Limits on the data sampled, collected and sent to tasks. They affect partitioning only, never the result.
MAX_RANGES = 4096
SAMPLE_PER_RANGE = 64
MAX_FREQUENCY_BITS = 24

_SPLITTER_BYTES = 48
_GRAM_BYTES = 24
_PROBE_STRIDE = 512
_TILE_BYTES = 2**16
_ROWS_PER_BATCH = 2**15

# A null excerpt marks an interval that is already known to be a duplicate.
_EXCERPT_SCHEMA = (
    "bucket int, key long, start int, end int, n_before int, excerpt binary"
)
_INTERVAL_COLUMNS = ["key", "start", "end"]
_RESULT_SCHEMA = f"n_bytes long, n_removed long, spans {SPANS_TYPE}, kept_bytes binary, kept_text string"


def remove_repeated_strings(
    docs: DataFrame,
    min_bytes: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
    passes: int = 2,
    bucket_suffixes: int = 25_000,
) -> DataFrame:
    """Remove every substring of `min_bytes` UTF-8 bytes that occurs more than once in the corpus.

    Occurrences may be in any document and may overlap. All of them are removed, so no tie-breaking is needed and
    duplicate rows are all emptied. Adds `n_bytes`, `n_removed`, `spans` (maximal removed byte ranges, zero-based and
    end-exclusive), `kept_bytes`, and `kept_text`, which also drops partially removed characters. Texts shorter than
    `min_bytes`, including null and empty ones, are unchanged; long texts are not truncated.

    The excerpts are about three times the size of the input. They are sorted in `passes` sequential passes to reduce
    peak disk usage, in buckets of about `bucket_suffixes` suffixes. Neither setting affects the result.
    """
    if min(min_bytes, passes, bucket_suffixes) < 1:
        raise ValueError("min_bytes, passes and bucket_suffixes must be positive")
    join_key = row_key(docs, id_col, text_col)
    spans_col = unique_column_name(docs, "intervals")
    texts = select_keyed_texts(docs, join_key, text_col)
    layout = _plan_layout(texts, min_bytes, passes, bucket_suffixes)
    pass_results = []
    for pass_index in range(passes):
        suffixes = texts.mapInArrow(
            partial(layout.route, share=pass_index, n_shares=passes), _EXCERPT_SCHEMA
        )
        buckets = suffixes.repartitionById(
            get_shuffle_partitions(docs.sparkSession), col("bucket")
        ).groupBy("bucket")
        duplicates = buckets.applyInArrow(
            _make_bucket_sorter(min_bytes), "key long, start int, end int"
        )
        pass_results.append(
            materialize_result(compact_intervals(duplicates, min_bytes))
        )
    result = make_kernel_udf(_remove_byte_spans, _RESULT_SCHEMA)(
        struct(as_text_column(text_col), spans_col)
    )
    return with_struct_fields(
        join_spans(docs, join_key, reduce(DataFrame.union, pass_results), spans_col),
        result,
    ).drop(spans_col)


def _gram_hashes(data: np.ndarray, gram_size: int) -> np.ndarray:
    """Return a 32-bit hash of the n-gram of `gram_size` bytes at each position."""
    step = 8 if gram_size % 8 == 0 else 1
    units = np.ndarray(
        len(data) - step + 1, f"<u{step}", np.ascontiguousarray(data), strides=(1,)
    ).astype(np.uint64)
    hashes = np.zeros(len(data) - gram_size + 1, np.uint64)
    for offset in range(0, gram_size, step):
        hashes += units[offset : offset + len(hashes)]
        hashes *= FIRST_BASE
    return (hashes >> 32).view(np.int64)


def _hash_to_slots(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    return hashes >> (33 - n_slots.bit_length())


@dataclass(frozen=True)
class _BucketLayout:
    """Selects anchors for substrings of `length` bytes and assigns their suffixes to buckets.

    The anchor is the start of the substring's rarest n-gram of `gram` bytes according to `frequency`, a table
    indexed by hash. Ties are broken by lowest hash, then leftmost position. Each range between `splitters` is
    divided into `n_shards` buckets.
    """

    length: int
    gram: int
    frequency: np.ndarray
    splitters: np.ndarray
    n_shards: int

    def anchored(self, offsets: np.ndarray, data: np.ndarray) -> Iterator[np.ndarray]:
        """Yield matrices with one column per excerpt: its start, anchor and end in `data`, and the anchor's hash."""
        n_candidates, buffered = self.length - self.gram + 1, []
        for tile_start in range(0, len(data) - self.length + 1, _TILE_BYTES):
            hashes = _gram_hashes(
                data[tile_start : tile_start + _TILE_BYTES + self.length - 1], self.gram
            )
            minimizers = (
                self.frequency[_hash_to_slots(hashes, len(self.frequency))].astype(
                    np.int64
                )
                << 56
            )
            minimizers |= hashes << 24 | np.arange(len(hashes))
            window_size = 1
            while step := min(window_size, n_candidates - window_size):
                minimizers = np.minimum(minimizers[:-step], minimizers[step:])
                window_size = window_size + step
            is_start = is_run_start(minimizers)
            is_start[
                offsets[
                    (tile_start <= offsets) & (offsets < tile_start + len(minimizers))
                ]
                - tile_start
            ] = True
            run_starts = np.flatnonzero(is_start)
            tile_anchors = minimizers[run_starts] & 0xFFFFFF
            starts = tile_start + run_starts
            ends = np.append(starts[1:], tile_start + len(minimizers)) + self.length - 1
            ends = np.minimum(ends, offsets[segment_id_at(offsets, starts) + 1])
            buffered.append(
                np.stack(
                    [starts, tile_start + tile_anchors, ends, hashes[tile_anchors]]
                )[:, ends - starts >= self.length]
            )
            if sum(tile.shape[1] for tile in buffered) >= _ROWS_PER_BATCH:
                yield np.hstack(buffered)
                buffered = []
        if buffered:
            yield np.hstack(buffered)

    def leads(
        self, batches: Iterable[pa.RecordBatch], one_in: int
    ) -> Iterator[pa.RecordBatch]:
        """Sample one in `one_in` suffixes and yield their prefixes, each with a hash used to cap the sample size."""
        for chunk in split_text_batches(batches):
            keys, (offsets, data) = chunk["key"].to_numpy(), to_utf8_buffers(
                chunk["text"]
            )
            for _, anchors, ends, _ in self.anchored(offsets, data):
                sample_hashes = splitmix64(
                    splitmix64(keys[segment_id_at(offsets, anchors)]).view(np.int64)
                    + anchors
                ).view(np.int64)
                is_sampled = sample_hashes % one_in == 0
                prefixes = _extract_substrings(
                    data,
                    anchors[is_sampled],
                    np.minimum(ends - anchors, _SPLITTER_BYTES)[is_sampled],
                )
                yield pa.record_batch(
                    {"lot": sample_hashes[is_sampled], "lead": prefixes}
                )

    def _range_of(self, prefixes: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        truncated = prefixes * (np.arange(_SPLITTER_BYTES) < n_bytes[:, None])
        return np.searchsorted(
            self.splitters, truncated.view(self.splitters.dtype).ravel(), "right"
        )

    def _ranges(
        self, prefixes: np.ndarray, min_lengths: np.ndarray, max_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (suffix index, range id) pairs for every range in which a suffix must be compared.

        A suffix's substrings extend between `min_lengths` and `max_lengths` bytes past the anchor, and each belongs
        to the range of exactly those bytes. This is a single range unless the suffix shares a prefix with a splitter.
        """
        primary_ranges = self._range_of(prefixes, max_lengths)
        near_boundary = np.flatnonzero(
            self._range_of(prefixes, min_lengths) != primary_ranges
        )
        suffix_indices = [np.arange(len(primary_ranges))]
        range_ids = [primary_ranges]
        for n_bytes in range(
            min_lengths[near_boundary].min(initial=_SPLITTER_BYTES), _SPLITTER_BYTES
        ):
            suffix_indices.append(near_boundary)
            range_ids.append(
                self._range_of(
                    prefixes[near_boundary],
                    np.clip(
                        n_bytes, min_lengths[near_boundary], max_lengths[near_boundary]
                    ),
                )
            )
        return distinct_pairs(np.concatenate(suffix_indices), np.concatenate(range_ids))

    def route(
        self, batches: Iterable[pa.RecordBatch], share: int, n_shares: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the excerpts for pass `share` of `n_shares`, with one row per destination bucket."""
        n_buckets = (len(self.splitters) + 1) * self.n_shards
        for chunk in split_text_batches(batches):
            keys, (offsets, data) = chunk["key"].to_numpy(), to_utf8_buffers(
                chunk["text"]
            )
            for anchor_matrix in self.anchored(offsets, data):
                starts, anchors, ends, hashes = anchor_matrix[
                    :, anchor_matrix[3] % n_shares == share
                ]
                excerpts = _extract_substrings(data, starts, ends - starts)
                is_known_duplicate = _find_redundant_excerpts(excerpts)

                doc_indices, start, end = Spans.merged(
                    offsets, starts[is_known_duplicate], ends[is_known_duplicate]
                ).located()
                hash_buckets = splitmix64(keys[doc_indices] + start) % n_buckets
                yield _rows(
                    hash_buckets,
                    keys[doc_indices],
                    start,
                    end,
                    0 * start,
                    pa.nulls(len(doc_indices), pa.binary()),
                )

                candidates = np.flatnonzero(~is_known_duplicate)
                min_lengths = (starts + self.length - anchors)[candidates]
                max_lengths = (ends - anchors)[candidates]
                suffix_indices, range_ids = self._ranges(
                    padded_rows(
                        data, anchors[candidates], max_lengths, _SPLITTER_BYTES
                    ),
                    min_lengths,
                    max_lengths,
                )
                candidates = candidates[suffix_indices]
                buckets = range_ids * self.n_shards + (
                    splitmix64(hashes[candidates]) % self.n_shards
                ).view(np.int64)
                doc_indices, start, end = Spans(
                    offsets, starts[candidates], ends[candidates]
                ).located()
                yield _rows(
                    buckets,
                    keys[doc_indices],
                    start,
                    end,
                    (anchors - starts)[candidates],
                    excerpts.take(candidates),
                )


def _plan_layout(
    texts: DataFrame, length: int, passes: int, bucket_suffixes: int
) -> _BucketLayout:
    gram_size = min(_GRAM_BYTES, math.ceil(length / 2))
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_suffixes = 2 * n_bytes // (length - gram_size + 2) + 1
    # Use several buckets per task to balance the load, unless that would make the buckets too small.
    min_buckets = min(
        4 * get_shuffle_partitions(texts.sparkSession),
        16 * n_suffixes // (passes * bucket_suffixes),
    )
    n_buckets = max(math.ceil(n_suffixes / (passes * bucket_suffixes)), min_buckets)
    n_ranges = min(n_buckets, MAX_RANGES)
    empty_splitters = np.array([], f"S{_SPLITTER_BYTES}")
    layout = _BucketLayout(
        length,
        gram_size,
        _estimate_gram_frequency(texts, gram_size, n_bytes),
        empty_splitters,
        math.ceil(n_buckets / n_ranges),
    )
    if n_ranges == 1:
        return layout

    sample_size = SAMPLE_PER_RANGE * n_ranges
    doc_sample_interval = max(n_suffixes // (16 * sample_size), 1)
    sample_prefixes = partial(
        layout.leads, one_in=math.ceil(n_suffixes / (doc_sample_interval * sample_size))
    )
    sample_df = texts.where(
        pmod(xxhash64("key"), lit(doc_sample_interval)) == 0
    ).mapInArrow(sample_prefixes, "lot long, lead binary")
    sample = np.sort(
        np.array(
            [bytes(prefix) for _, prefix in sample_df.orderBy("lot").take(sample_size)],
            empty_splitters.dtype,
        )
    )
    step = max(len(sample) // n_ranges, 1)
    return replace(layout, splitters=np.unique(sample[step::step]))


def _estimate_gram_frequency(
    texts: DataFrame, gram_size: int, n_bytes: int
) -> np.ndarray:
    """Sample n-grams from all texts and return, per hash slot, the log2 count of its most frequent n-gram.

    Hash collisions can only overestimate a frequency, so they never hide a frequent n-gram.
    """
    n_slots = 2 ** min(max(n_bytes.bit_length() - 10, 16), MAX_FREQUENCY_BITS)

    def compute_slots(grams: pa.Array) -> pa.Array:
        return pa.array(
            _hash_to_slots(
                _gram_hashes(to_utf8_buffers(grams)[1], gram_size)[::gram_size], n_slots
            ).astype(np.int32)
        )

    bytes_df = texts.select(
        col("text").cast("binary").alias("data"),
        pmod(F.hash("key"), _PROBE_STRIDE).alias("first"),
    )
    last_start = F.length("data") - gram_size
    positions = explode(
        when(
            col("first") <= last_start,
            sequence("first", last_start, lit(_PROBE_STRIDE)),
        )
    )
    sampled_grams = bytes_df.select("data", positions.alias("at")).select(
        substring("data", col("at") + 1, gram_size).alias("gram")
    )
    frequent_grams = sampled_grams.groupBy("gram").count().where("count >= 3")
    slot_counts = frequent_grams.select(
        make_kernel_udf(compute_slots, "int")("gram").alias("slot"), "count"
    )
    log_counts = (
        slot_counts.groupBy("slot").agg(log2(F.max("count")).cast("tinyint")).toArrow()
    )
    frequency = np.zeros(n_slots, np.uint8)
    frequency[log_counts[0].to_numpy()] = log_counts[1].to_numpy()
    return frequency


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    width = lengths.max(initial=1)
    mask = np.tri(width + 1, width, -1, bool)[lengths]
    return from_utf8_buffers(
        lengths_to_offsets(lengths), padded_rows(data, starts, lengths, width)[mask]
    ).cast(pa.binary())


def _find_redundant_excerpts(excerpts: pa.Array) -> np.ndarray:
    """Flag excerpts already seen twice. They are complete duplicates and cannot reveal any further match."""
    return is_third_or_later_occurrence(
        excerpts.dictionary_encode(null_encoding="encode").indices.to_numpy()
    )


def _rows(
    buckets, keys, starts, ends, anchor_offsets, excerpts: pa.Array
) -> pa.RecordBatch:
    columns = [
        buckets.astype(np.int32),
        keys,
        starts,
        ends,
        anchor_offsets.astype(np.int32),
        excerpts,
    ]
    return pa.record_batch(
        columns, ["bucket", *_INTERVAL_COLUMNS, "n_before", "excerpt"]
    )


def _make_bucket_sorter(length: int):
    def sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            rows = pa.concat_batches([*buffered, batch])
            is_known_duplicate = _find_redundant_excerpts(rows["excerpt"]) | rows[
                "excerpt"
            ].is_null().to_numpy(zero_copy_only=False)
            yield rows.select(_INTERVAL_COLUMNS).filter(is_known_duplicate)
            buffered = [rows.filter(~is_known_duplicate)]
        for rows in filter(len, buffered):
            match_indices, *bounds = find_anchored_repeats(
                *to_utf8_buffers(rows["excerpt"]), rows["n_before"].to_numpy(), length
            )
            bounds = (
                (rows["start"].to_numpy()[match_indices] + bound).astype(np.int32)
                for bound in bounds
            )
            yield pa.record_batch(
                [rows["key"].take(match_indices), *bounds], _INTERVAL_COLUMNS
            )

    return sort_bucket


def _remove_byte_spans(rows: pa.StructArray) -> pa.StructArray:
    texts, intervals = rows.flatten()
    offsets, data = to_utf8_buffers(texts)
    spans = Spans.from_lists(offsets, intervals)
    is_mid_char = np.append(is_continuation_byte(data), False)
    is_mid_char[offsets] = False
    starts, ends = spans.starts, spans.ends
    while is_mid_char[starts].any() or is_mid_char[ends].any():
        starts = starts - is_mid_char[starts]
        ends = ends + is_mid_char[ends]
    return to_struct_array(
        n_bytes=np.diff(offsets),
        n_removed=spans.covered(),
        spans=spans.to_lists(),
        kept_bytes=spans.cut_from(data),
        kept_text=as_text(Spans.merged(offsets, starts, ends).cut_from(data), texts),
    )
