"""Document fingerprinting with closed syncmers (Edgar, 2021), using only built-in Spark SQL functions.

A k-mer is a sequence of `k` consecutive tokens. It is an *anchor* if its s-mer (`s` consecutive tokens) with the
minimum hash is the first or the last one. Selection depends only on the k-mer itself, so a passage has the same
anchors wherever it appears. Any `k - s` consecutive k-mers include an anchor, so the anchors cover the whole text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_repeat,
    array_union,
    base64,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    lpad,
    regexp_extract_all,
    replace,
    sequence,
    shiftleft,
    size,
    struct,
    transform,
    try_divide,
    unhex,
    when,
)

from wattloom.llm.tables import bind_once, as_text_column, with_struct_fields

# Matches words. Chinese, Japanese and Thai are written without spaces, so each character in those ranges is a token.
WORD_TOKEN_PATTERN = r"[^\s\x{0E00}-\x{0E7F}\x{3000}-\x{9FFF}]+|\S"
CHAR_TOKEN_PATTERN = r"(?s)."


@dataclass(frozen=True)
class Syncmers:
    """Syncmer parameters: the k-mer length, the s-mer length and the token regex."""

    k: int = 8
    s: int = 2
    token: str = WORD_TOKEN_PATTERN

    def __post_init__(self):
        if not 0 < self.s < self.k:
            raise ValueError("s must lie between 0 and k")

    def anchors(self, text: Column) -> Column:
        """Return the `position` (zero-based token offset) and 32-bit `hash` of each anchor, in order.

        The text is padded with empty tokens so that even a single token produces anchors. Anchors that start in the
        leading padding have negative positions.
        """
        padding = array_repeat(_hash_token(lit("")), self.k - 1)
        token_hashes = transform(
            regexp_extract_all(coalesce(text, lit("")), lit(self.token), 0), _hash_token
        )
        return bind_once(concat(padding, token_hashes, padding), self._chosen)

    def _chosen(self, tokens: Column) -> Column:
        def hash_window(start: Column, length: int) -> Column:
            return F.hash(
                *(_element_at_offset(tokens, start, offset) for offset in range(length))
            )

        def make_anchor(start: Column) -> Column:
            return struct(
                (start - (self.k - 1)).alias("position"),
                hash_window(start, self.k).alias("hash"),
            )

        def select_anchors(smer_hashes: Column) -> Column:
            has_tokens = size(tokens) > 2 * (self.k - 1)
            starts = when(
                has_tokens, sequence(lit(0), size(tokens) - self.k)
            ).otherwise(array())
            return transform(
                F.filter(starts, lambda start: self._is_closed(smer_hashes, start)),
                make_anchor,
            )

        return bind_once(
            transform(
                sequence(lit(0), size(tokens) - self.s),
                lambda i: hash_window(i, self.s),
            ),
            select_anchors,
        )

    def _is_closed(self, smer_hashes: Column, start: Column) -> Column:
        """Check whether the k-mer at `start` is a closed syncmer.

        Most k-mers short-circuit after one or two comparisons, so this is cheaper than computing the minimum.
        """
        first, *middle, last = (
            _element_at_offset(smer_hashes, start, offset)
            for offset in range(self.k - self.s + 1)
        )
        return reduce(
            and_, ((first <= other) | (last <= other) for other in middle), lit(True)
        )


def fingerprint_documents(
    docs: DataFrame, syncmers: Syncmers = Syncmers(), text_col: str = "text"
) -> DataFrame:
    """Add `anchors` and `fingerprint` columns.

    The fingerprint is the Base64 encoding of the distinct anchor hashes, in order, at four bytes each. Rows are
    processed independently and without truncation, so identical texts produce identical results. If several s-mers tie
    for the minimum hash, the k-mer is an anchor as long as one of them is first or last. Text with no tokens,
    including null, has no anchors and an empty fingerprint.
    """
    docs = with_struct_fields(
        docs, struct(syncmers.anchors(as_text_column(text_col)).alias("anchors"))
    )
    return with_struct_fields(
        docs, struct(fingerprint(col("anchors")).alias("fingerprint"))
    )


def fingerprint(anchors: Column) -> Column:
    hashes = array_distinct(anchors["hash"])
    hex_hashes = transform(
        hashes, lambda value: lpad(F.hex(value.cast("long") + 2**31), 8, "0")
    )
    return replace(base64(unhex(array_join(hex_hashes, ""))), lit("\r\n"))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of the hashes in two anchor arrays, or 1 if both are empty."""
    n_intersection, n_union = (
        size(set_op(left["hash"], right["hash"]))
        for set_op in (array_intersect, array_union)
    )
    return coalesce(try_divide(n_intersection, n_union), lit(1.0))


def count_aligned_anchors(left: Column, right: Column) -> Column:
    """Count the anchors that have the same position and hash in both arrays."""

    def pack_anchor(anchor: Column) -> Column:
        return shiftleft(anchor["position"].cast("long"), 32) + anchor["hash"]

    return size(
        array_intersect(transform(left, pack_anchor), transform(right, pack_anchor))
    )


def find_matching_passages(
    pairs: DataFrame, syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Find the passages shared by each document pair, given `pair_id` and the `left` and `right` anchor arrays.

    Anchors that occur exactly once in each document are joined on hash and grouped by position offset. Each group
    produces one row with `pair_id`, `left_start`, `right_start`, `n_tokens` (from the start of the first anchor to the
    end of the last, which may include padding) and `n_anchors`.
    """

    def get_unique_anchors(side: str) -> DataFrame:
        positions = pairs.select("pair_id", inline(side)).groupBy("pair_id", "hash")
        positions = positions.agg(
            F.min("position").alias(side), F.max("position").alias("last")
        )
        return positions.where(col(side) == col("last")).drop("last")

    left, right = col("left"), col("right")
    matched_df = get_unique_anchors("left").join(
        get_unique_anchors("right"), ["pair_id", "hash"]
    )
    passages_df = matched_df.groupBy("pair_id", (right - left).alias("shift")).agg(
        F.min(left).alias("left_start"),
        F.min(right).alias("right_start"),
        (F.max(left) - F.min(left) + syncmers.k).alias("n_tokens"),
        count("*").alias("n_anchors"),
    )
    return passages_df.drop("shift")


def _hash_token(token: Column) -> Column:
    return F.hash(token)


def _element_at_offset(values: Column, start: Column, offset: int) -> Column:
    return values[start + offset] if offset else values[start]
