"""An array-backed SentencePiece vocabulary, with decoding of token ids to text."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from wattloom.llm.arrays import flatten_lists
from wattloom.llm.words import from_utf8_buffers, is_continuation_byte, to_utf8_buffers

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_UNKNOWN_SURFACE = " ⁇ "
_UNKNOWN_PENALTY = 10.0
# Every SentencePiece normalisation rule changes this text: it covers spacing, case, a ligature and a full-width letter.
_NORMALISER_PROBE = " a  B\tﬁＡ\n "


@dataclass(frozen=True)
class PieceVocabulary:
    """The bytes and log-probability of each token id, plus a byte-level trie of the pieces.

    `moves` holds the trie transitions, encoded as `256 * state + byte`; transition `n` leads to state `n + 1`.
    `joinable` marks the byte pairs that can be adjacent within a piece or a character. `byte_ids` holds the
    byte-fallback token ids, if the model has them.
    """

    surfaces: pa.Array
    scores: np.ndarray
    moves: np.ndarray
    piece_at: np.ndarray
    joinable: np.ndarray
    byte_ids: np.ndarray | None
    unknown_id: int
    prefix: str
    normaliser: bytes | None

    @classmethod
    def load(cls, path: str | None = None) -> PieceVocabulary:
        """Load a local model file, defaulting to `DEFAULT_MODEL` in the TOKENIZER_DIR directory.

        Unigram scores are log-probabilities. BPE scores are only ranks, so probabilities are estimated by Zipf's law.
        """
        if not (path or os.environ.get("TOKENIZER_DIR")):
            raise FileNotFoundError(
                f"name a model file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_MODEL}"
            )
        model = SentencePieceProcessor(
            model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        ids = range(model.get_piece_size())
        normal_ids = [
            i
            for i in ids
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        ]
        normal_ids = [i for i in normal_ids if not model.is_unused(i)]
        surfaces = [_surface_bytes(model, i) for i in ids]
        scores = np.array([model.get_score(i) for i in ids])
        if (scores == scores.round()).all():
            ranks = 1 + np.argsort(np.argsort(-scores[normal_ids], kind="stable"))
            scores[normal_ids] = -np.log(ranks * (1 / ranks).sum())

        # An out-of-vocabulary character scores the same whether it is encoded as the unknown id or as fallback bytes.
        scores[model.unk_id()] = scores[normal_ids].min() - _UNKNOWN_PENALTY
        byte_ids = np.array(
            sorted(filter(model.is_byte, ids), key=surfaces.__getitem__), np.int32
        )
        scores[byte_ids] = np.where(
            is_continuation_byte(np.arange(len(byte_ids))), 0, scores[model.unk_id()]
        )

        transitions, terminal_states = {}, []
        joinable = np.tile(is_continuation_byte(np.arange(256)), (256, 1))
        for i in normal_ids:
            state = 0
            for byte in surfaces[i]:
                state = transitions.setdefault(256 * state + byte, len(transitions) + 1)
            terminal_states.append(state)
            joinable[list(surfaces[i][:-1]), list(surfaces[i][1:])] = True
        piece_id_by_state = np.full(len(transitions) + 1, -1, np.int32)
        piece_id_by_state[terminal_states] = normal_ids

        prefix = " " * model.normalize("a").startswith(_SPACE_MARK)
        is_identity_normaliser = model.normalize(_NORMALISER_PROBE) == (
            prefix + _NORMALISER_PROBE
        ).replace(" ", _SPACE_MARK)
        return cls(
            pa.array(surfaces, pa.large_binary()),
            scores,
            np.array(list(transitions)),
            piece_id_by_state,
            joinable.ravel(),
            byte_ids if len(byte_ids) else None,
            model.unk_id(),
            prefix,
            None if is_identity_normaliser else model.serialized_model_proto(),
        )

    @cached_property
    def longest_piece(self) -> int:
        """The length of the longest piece, in bytes."""
        return pc.max(pc.binary_length(self.surfaces)).as_py()

    @cached_property
    def _move_index(self) -> pd.Index:
        return pd.Index(self.moves)

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.normaliser)

    def step(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Advance each trie state by one byte, returning 0 where there is no transition."""
        return self._move_index.get_indexer(256 * states + next_bytes) + 1

    def normalised(self, texts: pa.Array) -> pa.Array:
        """Normalise texts as the model does, but leave spaces unescaped so that literal space markers are not lost."""
        texts = texts.fill_null("")
        if self.normaliser is not None:
            return pa.array(
                [
                    self._model.normalize(text).replace(_SPACE_MARK, " ")
                    for text in texts.to_pylist()
                ]
            )
        return pc.if_else(
            pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, self.prefix)
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes. Control ids produce no output, and out-of-range ids decode as unknown."""
        list_offsets, ids = flatten_lists(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        offsets, data = to_utf8_buffers(
            self.surfaces.take(
                np.where((0 <= ids) & (ids < len(self.scores)), ids, self.unknown_id)
            )
        )
        texts = from_utf8_buffers(offsets[list_offsets], data)
        unprefixed = pc.binary_replace_slice(texts, 0, len(self.prefix), "")
        texts = pc.if_else(pc.starts_with(texts, self.prefix), unprefixed, texts)
        return pc.if_else(id_lists.is_valid(), texts, None).cast(pa.binary())


def _surface_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes([int(piece.strip("<>"), 16)])
    if model.is_control(piece_id):
        return b""
    return (
        _UNKNOWN_SURFACE
        if model.is_unknown(piece_id)
        else piece.replace(_SPACE_MARK, " ")
    ).encode()
