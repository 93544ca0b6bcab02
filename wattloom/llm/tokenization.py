"""Encode documents as their N-best SentencePiece segmentations, and decode piece ids back to text."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    make_valid_utf8,
    reverse,
    size,
    struct,
    transform,
)

from wattloom.llm.arrays import to_list_array, to_struct_array, flatten_lists
from wattloom.llm.batches import make_broadcast_udf, slices
from wattloom.llm.lattice import (
    Lattice,
    WordLattice,
    n_best_paths,
    build_sliced_word_lattice,
)
from wattloom.llm.pieces import PieceVocabulary
from wattloom.llm.tables import as_text_column, with_struct_fields
from wattloom.llm.words import Words, to_utf8_buffers

_EDIT_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "piece_ids": pa.list_(pa.int32())}
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)
_ENCODED_SCHEMA = (
    "piece_ids array<int>, n_pieces long, score double, round_trip boolean, "
    "alternatives array<struct<score: double, edits: array<struct<start: int, end: int, piece_ids: array<int>>>>>"
)
_CHUNK_BYTES = 3 * 2**20
_LATTICE_BYTES = 2**18
_SLICE_BYTES = 2**15


def encode_pieces(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    n_best: int = 4,
    text_col: str = "text",
) -> DataFrame:
    """Add up to `n_best` of the most likely segmentations of each text, without truncation.

    The best segmentation is `piece_ids`, with `n_pieces`, its log-probability `score`, and `round_trip`: whether it
    decodes to the input text. The others differ in only a few words, so `alternatives` stores each, best first, as a
    score and the `edits` that replace ranges of `piece_ids`; use `all_segmentations` to expand them. Ties are broken
    deterministically, and identical texts get identical results. Null and empty texts encode to no pieces.

    The search is exact for texts of any length, even when overlapping pieces leave no split point, as in a long run
    of one letter.
    """
    if n_best < 1:
        raise ValueError("n_best must be positive")
    encode_udf = make_broadcast_udf(
        partial(_encode, vocabulary, n_best), _ENCODED_SCHEMA, _CHUNK_BYTES
    )
    return with_struct_fields(
        docs, encode_udf(make_valid_utf8(as_text_column(text_col)))
    )


def decode_pieces(
    rows: DataFrame, vocabulary: PieceVocabulary, ids_col: str = "piece_ids"
) -> DataFrame:
    """Add `decoded_text`, which is null if the id list is null. Invalid UTF-8 sequences become U+FFFD."""
    decoded = make_broadcast_udf(vocabulary.decode, "binary")(
        col(ids_col).cast("array<long>")
    )
    return with_struct_fields(
        rows, struct(make_valid_utf8(decoded.cast("string")).alias("decoded_text"))
    )


def all_segmentations() -> Column:
    """Expand the output of `encode_pieces` into an array of each segmentation's `score` and full `piece_ids`."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        return concat(
            F.slice(ids, 1, edit["start"]),
            edit["piece_ids"],
            F.slice(ids, edit["end"] + 1, size(ids)),
        )

    def expand_alternative(alternative: Column) -> Column:
        ids = aggregate(reverse(alternative["edits"]), col("piece_ids"), apply_edit)
        return struct(alternative["score"].alias("score"), ids.alias("piece_ids"))

    return concat(
        array(struct("score", "piece_ids")),
        transform("alternatives", expand_alternative),
    )


def _pretokenize(vocabulary: PieceVocabulary, texts: pa.Array) -> Words:
    """Split texts at boundaries no piece can span. Every path visits these, so identical words can share a lattice."""
    offsets, data = to_utf8_buffers(vocabulary.normalised(texts))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joinable[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Words(offsets, data, boundaries, np.ones(len(boundaries) - 1, bool))


def _viterbi(
    vocabulary: PieceVocabulary, words: pa.Array
) -> tuple[pa.ListArray, np.ndarray, np.ndarray, dict[int, WordLattice]]:
    """Run `Lattice.best_paths` on words of any length while keeping the lattice size bounded.

    Also returns the lattices of the long words that had to be sliced, keyed by word index.
    """
    is_long = pc.binary_length(words).to_numpy() > _SLICE_BYTES
    short_words = words.filter(pa.array(~is_long))
    long_lattices = {}
    chunks = [short_words[rows] for rows in slices(short_words, _LATTICE_BYTES)] or [
        short_words
    ]
    results = [Lattice(vocabulary, chunk).best_paths() for chunk in chunks]
    for index in np.flatnonzero(is_long).tolist():
        long_lattices[index], score = build_sliced_word_lattice(
            vocabulary, words[index].as_py(), _SLICE_BYTES
        )
        (_, pieces), (loss, _), *_ = *n_best_paths([long_lattices[index]], 2), (
            np.inf,
            None,
        )
        results.append((pa.array(pieces, results[0][0].type), [score], [loss]))
    (paths, scores, losses), order = zip(*results), np.argsort(
        np.argsort(is_long, kind="stable"), kind="stable"
    )
    return (
        pa.concat_arrays(paths).take(order),
        np.concatenate(scores)[order],
        np.concatenate(losses)[order],
        long_lattices,
    )


def _encode(
    vocabulary: PieceVocabulary, n_best: int, texts: pa.Array
) -> pa.StructArray:
    words = _pretokenize(vocabulary, texts)
    (best_paths, word_scores, losses, long_lattices), codes = (
        _viterbi(vocabulary, words.vocabulary),
        words.codes,
    )
    word_offsets, ids = flatten_lists(best_paths.take(codes))
    piece_offsets, ids = word_offsets[words.offsets], ids.to_numpy()
    piece_ids = to_list_array(piece_offsets, ids)
    scores = np.bincount(words.owner, word_scores[codes], len(texts)).astype(float)

    # Search only the n_best - 1 words whose second-best segmentation loses the least score: a path that changes any
    # other word cannot beat changing just one of these.
    bounds = pairwise(words.offsets.tolist())
    candidates = [
        low + np.sort(np.argsort(losses[codes[low:high]], kind="stable")[: n_best - 1])
        for low, high in bounds
    ]
    short_codes = np.setdiff1d(codes[np.concatenate(candidates)], list(long_lattices))
    lattice = Lattice(vocabulary, words.vocabulary.take(short_codes))
    word_lattices = long_lattices | {
        code: lattice.word(i) for i, code in enumerate(short_codes.tolist())
    }

    def iter_alternatives(
        score: float, piece_offset: int, positions: np.ndarray
    ) -> Iterator[tuple]:
        best_pieces = [
            ids[word_offsets[i] : word_offsets[i + 1]].tolist()
            for i in positions.tolist()
        ]
        starts = (word_offsets[positions] - piece_offset).tolist()
        for loss, pieces in n_best_paths(
            [word_lattices[code] for code in codes[positions].tolist()], n_best
        )[1:]:
            changes = zip(starts, best_pieces, pieces)
            yield score - loss, [
                (start, start + len(old), new)
                for start, old, new in changes
                if old != new
            ]

    return to_struct_array(
        piece_ids=piece_ids,
        n_pieces=np.diff(piece_offsets),
        score=scores,
        round_trip=pc.equal(
            vocabulary.decode(piece_ids), texts.fill_null("").cast(pa.binary())
        ),
        alternatives=pa.array(
            [
                list(alts)
                for alts in map(iter_alternatives, scores, piece_offsets, candidates)
            ],
            _ALTERNATIVES_TYPE,
        ),
    )
