"""Batched subword lattices, with a forward Viterbi pass and backward A* search for the N-best paths."""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wattloom.llm.arrays import (
    to_list_array,
    is_run_start,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from wattloom.llm.pieces import PieceVocabulary
from wattloom.llm.words import from_utf8_buffers, is_continuation_byte, to_utf8_buffers

# Word separator. This byte never occurs in valid UTF-8, so no piece can span it.
_WORD_END = 0xFF


class WordLattice(NamedTuple):
    """A word's first and last node, and a function returning (start, piece, slack) for a node's incoming edges."""

    first: int
    last: int
    edges_into: Callable[[int], Iterable[tuple[int, int, float]]]


class Lattice:
    """Segmentation lattice with a node at each byte boundary of a word and an edge for each matching piece.

    `forward` holds the best path score from the word's first node to each node. An edge's `slack` is the score lost by
    reaching its end node through that edge, so the best incoming edge has zero slack. When the input is a slice of a
    longer word, `initial_scores` provides the forward scores of its leading nodes.
    """

    def __init__(
        self,
        vocabulary: PieceVocabulary,
        words: pa.Array,
        initial_scores: Sequence[float] = (),
    ):
        offsets, data = to_utf8_buffers(words)
        data = np.insert(data, offsets[1:], _WORD_END)
        offsets = offsets + np.arange(len(offsets))
        self.firsts = offsets[:-1]
        self.lasts = offsets[1:] - 1
        starts, ends, pieces = _iter_edges(vocabulary, data, self.lasts)
        scores = vocabulary.scores[pieces]

        self.forward = np.full(len(data), -np.inf)
        self.forward[self.firsts] = 0
        self.forward[: len(initial_scores)] = initial_scores
        depths = np.arange(len(data)) - self.firsts[segment_ids(offsets)]
        depths = depths.astype(np.min_scalar_type(depths.max(initial=0)))[ends]
        by_depth = np.argsort(depths, kind="stable")[
            np.count_nonzero(ends < len(initial_scores)) :
        ]
        for low, high in pairwise(
            [*np.flatnonzero(is_run_start(depths[by_depth])), len(by_depth)]
        ):
            edges = by_depth[low:high]
            np.maximum.at(
                self.forward, ends[edges], self.forward[starts[edges]] + scores[edges]
            )
        slack = self.forward[ends] - (self.forward[starts] + scores)

        by_end = np.argsort(ends, kind="stable")
        self.starts, self.ends, self.pieces, self.slack = (
            values[by_end] for values in (starts, ends, pieces, slack)
        )
        self.incoming = lengths_to_offsets(np.bincount(ends, minlength=len(data)))

    def best_paths(self) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return each word's best segmentation, its score and its margin over the second-best path.

        Ties are broken in favour of the longer last piece.
        """
        best_edge = np.zeros(len(self.forward), np.int64)
        tight_edges = np.flatnonzero(self.slack == 0)
        np.maximum.at(best_edge, self.ends[tight_edges], tight_edges)
        min_alt_slack = np.full(len(self.forward), np.inf)
        is_alt_edge = best_edge[self.ends] != np.arange(len(self.ends))
        np.minimum.at(min_alt_slack, self.ends[is_alt_edge], self.slack[is_alt_edge])

        on_path = np.zeros(len(self.forward), bool)
        nodes = self.lasts
        first_nodes = self.firsts
        while len(nodes):
            on_path[nodes] = True
            nodes = self.starts[best_edge[nodes]]
            nodes, first_nodes = (
                nodes[nodes > first_nodes],
                first_nodes[nodes > first_nodes],
            )
        offsets = np.append(0, np.cumsum(on_path)[self.lasts])
        margins = np.minimum.reduceat(min_alt_slack[on_path], offsets[:-1])
        return (
            to_list_array(offsets, self.pieces[best_edge[on_path]]),
            self.forward[self.lasts],
            margins,
        )

    def word(self, index: int) -> WordLattice:
        return WordLattice(
            int(self.firsts[index]), int(self.lasts[index]), self.edges_into
        )

    def edges_into(self, node: int) -> Iterable[tuple[int, int, float]]:
        edges = slice(*self.incoming[node : node + 2].tolist())
        return zip(
            *(
                values[edges].tolist()
                for values in (self.starts, self.pieces, self.slack)
            )
        )


def build_sliced_word_lattice(
    vocabulary: PieceVocabulary, text: bytes, slice_bytes: int
) -> tuple[WordLattice, float]:
    """Return the lattice and best score of an arbitrarily long word, holding one slice's edges in memory at a time.

    Slices overlap by the maximum piece length and carry over the forward scores in the overlap, so the scores match
    those of an unsliced lattice. Forward scores are retained, while edges are rebuilt on demand during the search.
    """
    data = np.frombuffer(text, np.uint8)
    forward = np.zeros(len(text) + 1)

    def find_char_start(position: int) -> int:
        while position > 0 and is_continuation_byte(data[position]):
            position -= 1
        return max(position, 0)

    boundaries = sorted(
        {*map(find_char_start, range(0, len(data), slice_bytes)), len(data)}
    )

    @lru_cache(maxsize=1)
    def build_slice(index: int, last_scored_index: int) -> tuple[int, Lattice]:
        offset = find_char_start(boundaries[index - 1] - vocabulary.longest_piece)
        chunk = data[offset : boundaries[index]]
        return offset, Lattice(
            vocabulary,
            from_utf8_buffers(np.array([0, len(chunk)]), chunk),
            forward[offset : boundaries[last_scored_index] + 1],
        )

    def edges_into(node: int) -> Iterable[tuple[int, int, float]]:
        index = bisect_left(boundaries, node)
        offset, lattice = build_slice(index, index)
        return (
            (offset + start, piece, slack)
            for start, piece, slack in lattice.edges_into(node - offset)
        )

    for index in range(1, len(boundaries)):
        offset, lattice = build_slice(index, index - 1)
        forward[offset : boundaries[index] + 1] = lattice.forward
    return WordLattice(0, len(data), edges_into), float(forward[-1])


def n_best_paths(
    words: Sequence[WordLattice], n_best: int
) -> list[tuple[float, list[list[int]]]]:
    """Return the N-best paths through a word sequence, best first, as (loss relative to the best, pieces per word).

    A hypothesis is a partial path from some node to the end. Its priority is its score plus that node's forward score,
    which is exactly the score of its best completion. Expressed as a loss, this is the sum of its slacks. Because the
    heuristic is exact, no expansion is wasted, and LIFO tie-breaking stops ties from widening the search. For the same
    reason, the queue can safely be pruned to the top `n_best` hypotheses.
    """
    tiebreaker, paths = count(0, -1), []
    heap = (
        [(0.0, next(tiebreaker), len(words) - 1, words[-1].last, None)] if words else []
    )
    while heap and len(paths) < n_best:
        loss, _, word_index, node, tail = heapq.heappop(heap)
        if node == words[word_index].first and word_index == 0:
            pieces = [[] for _ in words]
            while tail:
                word_index, piece, tail = tail
                pieces[word_index].append(piece)
            paths.append((loss, pieces))
            continue
        if node == words[word_index].first:
            word_index, node = word_index - 1, words[word_index - 1].last
        for start, piece, slack in words[word_index].edges_into(node):
            heapq.heappush(
                heap,
                (
                    loss + slack,
                    next(tiebreaker),
                    word_index,
                    start,
                    (word_index, piece, tail),
                ),
            )
        if len(heap) > 64 * n_best:
            heap = heapq.nsmallest(n_best, heap)
    return paths


def _iter_edges(
    vocabulary: PieceVocabulary, data: np.ndarray, word_ends: np.ndarray
) -> Iterator[np.ndarray]:
    """Return the start, end and piece ID arrays of all edges, traversing the trie from every character at once."""
    char_starts = np.flatnonzero(~is_continuation_byte(data)).astype(np.int32)
    # Byte width of each character, stored at its first byte and zeroed once a single-character piece matches it.
    oov_widths = np.zeros(len(data), np.int32)
    oov_widths[char_starts] = np.diff(char_starts, append=len(data))
    oov_widths[word_ends] = 0

    edges = []
    starts = char_starts
    states = np.zeros(len(char_starts), np.int64)
    length = 0
    while len(starts):
        states = vocabulary.step(states, data[starts + length])
        length = length + 1
        starts = starts[states > 0]
        states = states[states > 0]
        pieces = vocabulary.piece_at[states]
        positions = starts[pieces >= 0]
        edges.append((positions, positions + length, pieces[pieces >= 0]))
        oov_widths[positions[oov_widths[positions] == length]] = 0

    positions = np.flatnonzero(oov_widths)
    if vocabulary.byte_ids is None:
        fallback_edges = (
            positions,
            positions + oov_widths[positions],
            np.full(len(positions), vocabulary.unknown_id),
        )
    else:
        positions = concat_ranges(positions, oov_widths[positions])
        fallback_edges = positions, positions + 1, vocabulary.byte_ids[data[positions]]
    return (
        np.concatenate(values, dtype=np.int32) for values in zip(fallback_edges, *edges)
    )
