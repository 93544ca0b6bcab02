"""Shingling, min-max hash signatures (Ji et al., 2013), and exact Jaccard comparison within a tile of shingle sets."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wattloom.llm.arrays import (
    to_list_array,
    to_struct_array,
    is_run_start,
    flatten_lists,
    lengths_to_offsets,
    segment_ids,
    splitmix64,
)
from wattloom.llm.components import local_connected_components
from wattloom.llm.words import NON_SPACE, Words, window_hashes

_MAX_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and locality-sensitive hashing (LSH) settings for near-duplicate detection.

    Two texts are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least
    `threshold`. Signatures have enough bands of `band_rows` values to keep the false negative rate at or below
    `miss_rate` for a pair exactly at the threshold. The rate drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self):
        if min(self.shingle_words, self.band_rows) < 1 or not (
            0 < self.threshold <= 1 and 0 < self.miss_rate < 1
        ):
            raise ValueError(f"settings out of range: {self}")

    @property
    def least(self) -> Fraction:
        """The threshold as a fraction, for exact integer comparisons."""
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def n_permutations(self) -> int:
        """The number of hash permutations, which is half the signature length."""
        band_miss_prob = max(1 - self.threshold**self.band_rows, self.miss_rate)
        return self.band_rows * math.ceil(math.log(self.miss_rate, band_miss_prob) / 2)

    def shingles(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words = Words.of(pc.ascii_lower(texts), NON_SPACE)
        starts, lengths = words.shingles(self.shingle_words)
        hashes = splitmix64(window_hashes(words.hashes, starts, lengths)).view(np.int64)
        offsets = np.searchsorted(starts, words.offsets)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first_occurrence = is_run_start(hashes) | is_run_start(segment_ids(offsets))
        return to_list_array(
            lengths_to_offsets(is_first_occurrence)[offsets],
            hashes[is_first_occurrence],
        )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's `n_shingles`, shingle set `digest` and LSH `buckets` (empty if it has no words)."""
        offsets, shingles = flatten_lists(self.shingles(texts))
        shingles, sizes = shingles.to_numpy(), np.diff(offsets)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        signatures = compute_signatures(
            shingles, offsets[:-1][sizes > 0], self.n_permutations
        )
        n_bands = signatures.shape[1] // self.band_rows
        buckets = splitmix64(np.arange(1, n_bands + 1))
        for row in range(self.band_rows):
            buckets = splitmix64(buckets + signatures[:, row :: self.band_rows])
        buckets = to_list_array(
            lengths_to_offsets(n_bands * (sizes > 0)), buckets.ravel().view(np.int64)
        )
        return to_struct_array(
            n_shingles=sizes, digest=pa.array(digests, pa.binary()), buckets=buckets
        )

    def link(self, tile: pa.Table) -> pa.Table:
        """Compare a tile's `shingles` pairwise and map each non-root `label` to the lowest label in its component."""
        offsets, shingles = flatten_lists(tile["shingles"].combine_chunks())
        sizes = np.diff(offsets)
        overlaps = _pairwise_intersection_sizes(offsets, shingles.to_numpy())
        is_similar = self.least.denominator * overlaps >= self.least.numerator * (
            sizes[:, None] + sizes - overlaps
        )
        labels, label_codes = np.unique(tile["label"].to_numpy(), return_inverse=True)
        roots = labels[
            local_connected_components(
                len(labels),
                *(
                    label_codes[indices]
                    for indices in np.nonzero(np.triu(is_similar, 1))
                ),
            )
        ]
        return pa.table(
            {"node": labels[roots != labels], "root": roots[roots != labels]}
        )


def compute_signatures(
    shingles: np.ndarray, starts: np.ndarray, n_permutations: int
) -> np.ndarray:
    """Return a signature per non-empty set: its minimum under each permutation, followed by its maximum under each.

    Two sets match at any signature position with probability equal to their Jaccard similarity. A band contains only
    minima or only maxima, so its values are independent.
    """
    values = shingles.astype(np.uint32)
    multipliers, increments = (
        splitmix64(np.arange(1, 2 * n_permutations + 1))
        .astype(np.uint32)
        .reshape(2, -1)
    )
    extrema = np.empty((2, n_permutations, len(starts)), np.uint32)
    for i in range(n_permutations):
        permuted = values * (multipliers[i] | 1)
        permuted += increments[i]
        extrema[:, i] = np.minimum.reduceat(permuted, starts), np.maximum.reduceat(
            permuted, starts
        )
    return extrema.reshape(2 * n_permutations, len(starts)).T


def _pairwise_intersection_sizes(
    offsets: np.ndarray, shingles: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair of different sets by multiplying the incidence matrix by its transpose."""
    n_sets = len(offsets) - 1
    codes = pd.factorize(shingles)[0]
    is_shared = np.bincount(codes) > 1
    rows = segment_ids(offsets)[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    overlaps = np.zeros((n_sets, n_sets), np.int64)
    n_columns = is_shared.sum()
    chunk_size = _MAX_MATRIX_CELLS // n_sets
    for start in range(0, n_columns, chunk_size):
        in_chunk = (start <= columns) & (columns < start + chunk_size)
        incidence = np.zeros((n_sets, min(chunk_size, n_columns - start)), np.float32)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
