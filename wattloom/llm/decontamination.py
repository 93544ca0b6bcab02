"""Detect and remove benchmark contamination in training documents using n-gram overlap."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    struct,
    xxhash64,
)

from wattloom.llm.arrays import (
    to_struct_array,
    distinct_pairs,
    group_by_segment,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)
from wattloom.llm.batches import make_broadcast_udf, make_kernel_udf
from wattloom.llm.scratch import ScratchDir
from wattloom.llm.spans import SPANS_TYPE, Spans, remove_word_spans
from wattloom.llm.tables import as_text_column, unique_column_name, with_struct_fields
from wattloom.llm.words import ALPHANUMERIC, Words, window_hashes
from wattloom.operators.lookup import Lookup, row_hash_sql

MAX_BROADCAST_BYTES = 16 * 2**20
_ITEM_OVERHEAD_BYTES = 16
_HITS_SCHEMA = f"spans {SPANS_TYPE}, item_ids array<string>"
_SPAN_REMOVAL_SCHEMA = f"n_words long, n_hit long, spans {SPANS_TYPE}, kept_text string"


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 13,
    text_col: str = "text",
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Flag and remove the words in each document that belong to a `width`-word n-gram from a benchmark item.

    `benchmark` must have `item_id` and `text` columns. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. An item shorter than `width` is treated as a single n-gram, an item with no words
    matches nothing, and duplicate items count once.

    Adds `n_words`, `n_hit`, `spans` (maximal, zero-based word offsets, end exclusive), `kept_text`, `item_ids` (sorted
    strings, excluding nulls) and `contaminated`. Rows are processed independently and without truncation. Null or
    empty text has no words and is left unchanged.

    Roughly `broadcast_bytes` of benchmark text is broadcast at a time. A larger benchmark is sharded and requires one
    scan of the documents per shard, with identical results. In that case, only the digests and hits of matching texts
    are materialized, then joined back in one additional scan.
    """
    docs, hits_col = _with_hits(docs, benchmark, width, text_col, broadcast_bytes)
    hits = col(hits_col)
    cleaned = make_kernel_udf(_remove_contaminated_spans, _SPAN_REMOVAL_SCHEMA)(
        struct(as_text_column(text_col), hits["spans"])
    )
    summary = struct(
        array_sort(hits["item_ids"]).alias("item_ids"),
        _has_hits(hits).alias("contaminated"),
    )
    return with_struct_fields(with_struct_fields(docs, cleaned), summary).drop(hits_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 13,
    text_col: str = "text",
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop the rows that `mark_contamination` would flag and return the rest unchanged."""
    docs, hits_col = _with_hits(docs, benchmark, width, text_col, broadcast_bytes)
    return docs.where(~_has_hits(col(hits_col))).drop(hits_col)


def _has_hits(hits: Column) -> Column:
    return size(hits["spans"]) > 0


def _with_hits(
    docs: DataFrame, benchmark: DataFrame, width: int, text_col: str, max_bytes: int
) -> tuple[DataFrame, str]:
    """Add a struct of `spans` and `item_ids` matched across all shards. Return the DataFrame and the column name."""
    if width < 1:
        raise ValueError("a window needs at least one word")
    hits_col = unique_column_name(docs, "hits")
    text = as_text_column(text_col)
    shards = _shard_benchmark(benchmark, max_bytes)
    hit_exprs = (
        make_broadcast_udf(_BenchmarkIndex(shard.toArrow(), width).scan, _HITS_SCHEMA)(
            text
        )
        for shard in shards
    )
    if len(shards) == 1:
        return docs.withColumn(hits_col, next(hit_exprs)), hits_col

    matched_dfs = (
        docs.select(text.alias("text"), expr.alias("hits")).where(
            _has_hits(col("hits"))
        )
        for expr in hit_exprs
    )
    with ScratchDir(docs.sparkSession) as scratch:
        hits_df = scratch.store_all(
            df.selectExpr("sha2(text, 256) AS digest", "hits.*").distinct()
            for df in matched_dfs
        )
        agg_exprs = (
            array_distinct(flatten(collect_list(field))).alias(field)
            for field in hits_df.columns[1:]
        )
        hits_lookup = Lookup.of(
            hits_df.groupBy("digest").agg(struct(*agg_exprs).alias("hits")), "digest"
        )
    # Salt with a row hash: the other columns distinguish duplicate texts, so the join can spread them across partitions.
    salt = F.expr(row_hash_sql(docs, ids=())).alias("lot")
    keyed_df = docs.select(
        struct("*").alias("row"), sha2(text, 256).alias("digest"), salt
    )
    empty_hits = struct(array(), array()).cast(
        hits_lookup.table.schema["hits"].dataType.simpleString()
    )
    return (
        hits_lookup.attach(keyed_df, ids=["lot"]).select(
            "row.*", coalesce("hits", empty_hits).alias(hits_col)
        ),
        hits_col,
    )


def _shard_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    items = benchmark.select(
        as_text_column("item_id").alias("item_id"), as_text_column("text").alias("text")
    ).distinct()
    item_bytes = octet_length(concat_ws("", "item_id", "text")) + _ITEM_OVERHEAD_BYTES
    n_shards = math.ceil((items.agg(F.sum(item_bytes)).first()[0] or 1) / max_bytes)
    return [
        items.where(pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard)
        for shard in range(n_shards)
    ]


class _BenchmarkIndex:
    """N-gram index for a benchmark shard. Each n-gram is a slice of the dictionary-encoded words in `codes`."""

    def __init__(self, items: pa.Table, width: int):
        words = Words.of(pc.ascii_lower(items["text"].combine_chunks()), ALPHANUMERIC)
        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        self.vocabulary = words.vocabulary
        self.codes = words.codes
        self.item_ids = encoded_ids.dictionary
        starts, lengths = words.shingles(width)
        item_codes = encoded_ids.indices.fill_null(-1).to_numpy()[words.owner[starts]]
        self.tables = [
            _NgramHashTable(
                self.codes, starts[lengths == n], n, item_codes[lengths == n]
            )
            for n in np.unique(lengths)
        ]

    def scan(self, texts: pa.Array) -> pa.StructArray:
        words = Words.of(pc.ascii_lower(texts), ALPHANUMERIC)
        codes = (
            pc.index_in(words.vocabulary, self.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        oov_cumsum = lengths_to_offsets(codes < 0)
        matches = [np.empty((4, 0), np.int64)]
        for table in self.tables:
            starts = words.windows(table.length)
            starts, ngram_ids = table.find(
                codes, starts[oov_cumsum[starts + table.length] == oov_cumsum[starts]]
            )
            doc_indices, ngram_ids = distinct_pairs(words.owner[starts], ngram_ids)
            n_items = table.item_offsets[ngram_ids + 1] - table.item_offsets[ngram_ids]
            item_codes = table.items[
                concat_ranges(table.item_offsets[ngram_ids], n_items)
            ]
            matches.append(
                (
                    starts,
                    starts + table.length,
                    np.repeat(doc_indices, n_items),
                    item_codes,
                )
            )
        starts, ends, doc_indices, item_codes = map(np.concatenate, zip(*matches))
        doc_indices, item_codes = distinct_pairs(doc_indices, item_codes)
        item_ids = group_by_segment(
            doc_indices, len(texts), self.item_ids.take(item_codes)
        )
        return to_struct_array(
            spans=Spans.merged(words.offsets, starts, ends).to_lists(),
            item_ids=item_ids,
        )


class _NgramHashTable:
    """Hash table mapping each distinct n-gram of a fixed length to the benchmark items that contain it."""

    def __init__(
        self, codes: np.ndarray, starts: np.ndarray, length: int, item_codes: np.ndarray
    ):
        self.codes = codes
        self.length = length
        self.seed = 0
        is_collision_free = False
        while not is_collision_free:
            # Retry with a new seed in the rare case of a hash collision between distinct n-grams.
            self.seed += 2**32
            hashes, first_indices, ngram_ids = np.unique(
                self._hashes(codes, starts), return_index=True, return_inverse=True
            )
            self.hashes = pd.Index(hashes)
            self.starts = starts[first_indices].astype(np.int32)
            is_collision_free = self._same_words(codes, starts, ngram_ids).all()
        ngram_ids, items = distinct_pairs(
            ngram_ids[item_codes >= 0], item_codes[item_codes >= 0]
        )
        self.items = items.astype(np.int32)
        self.item_offsets = lengths_to_offsets(
            np.bincount(ngram_ids, minlength=len(hashes))
        ).astype(np.int32)

    def _hashes(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return window_hashes(
            splitmix64(codes.astype(np.int64) + self.seed), starts, self.length
        )

    def _same_words(
        self, codes: np.ndarray, starts: np.ndarray, ngram_ids: np.ndarray
    ) -> np.ndarray:
        ngram_starts = self.starts[ngram_ids]
        return np.all(
            [
                codes[starts + i] == self.codes[ngram_starts + i]
                for i in range(self.length)
            ],
            axis=0,
        )

    def find(
        self, codes: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and n-gram IDs of matching windows, verifying each hash match word by word."""
        ngram_ids = self.hashes.get_indexer(self._hashes(codes, starts))
        starts = starts[ngram_ids >= 0]
        ngram_ids = ngram_ids[ngram_ids >= 0]
        verified = self._same_words(codes, starts, ngram_ids)
        return starts[verified], ngram_ids[verified]


def _remove_contaminated_spans(rows: pa.StructArray) -> pa.StructArray:
    texts, intervals = rows.flatten()
    words = Words.of(texts, ALPHANUMERIC)
    spans = Spans.from_lists(words.offsets, intervals)
    cleaned_texts = remove_word_spans(texts, words, spans)
    return to_struct_array(
        n_words=words.counts,
        n_hit=spans.covered(),
        spans=spans.to_lists(),
        kept_text=cleaned_texts,
    )
