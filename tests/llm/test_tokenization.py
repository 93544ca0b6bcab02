"""Test n-best segmentation against exhaustive enumeration and SentencePiece, and check lossless round trips."""

from __future__ import annotations

import heapq
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from wattloom.llm import tokenization
from wattloom.llm.pieces import DEFAULT_MODEL, PieceVocabulary
from wattloom.llm.tokenization import all_segmentations, decode_pieces, encode_pieces
from wattloom.sources.staging import create_df_from_rows

EDGE_CASE_TEXTS = [
    "  two  spaces\n\ttab ",
    "a literal ▁ mark",
    "<s> <unk> <0x41>",
    "ﬁ 𓀀 é\u0301 \U0010ffff",
]
EDGE_CASE_TEXTS += [" " * 3000, "a" * 200_000 + " b " + "—" * 50_000]
# Appending this protobuf field to a model file sets the model type to unigram, keeping the same pieces and scores.
UNIGRAM_MODEL_OVERRIDE = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def vocabulary() -> PieceVocabulary:
    return PieceVocabulary.load()


def collect_segmentations(spark, vocabulary, texts, n_best):
    encoded_df = encode_pieces(
        documents(spark, list(enumerate(texts)), 1), vocabulary, n_best
    )
    return dict(encoded_df.select("text", all_segmentations()).collect())


def test_n_best_matches_exhaustive_enumeration(spark, vocabulary, model_file):
    model = SentencePieceProcessor(model_file=str(model_file))

    def enumerate_segmentations(text: str) -> list[tuple[int, ...]]:
        prefixes = (
            (end, model.piece_to_id(text[:end])) for end in range(1, len(text) + 1)
        )
        return (
            [
                (piece_id, *rest)
                for end, piece_id in prefixes
                if piece_id != model.unk_id()
                for rest in enumerate_segmentations(text[end:])
            ]
            if text
            else [()]
        )

    texts = ["a", "7", "tokens", "to be, or", "ha ha ha", "a  b"]
    for text, segmentations in collect_segmentations(
        spark, vocabulary, texts, 12
    ).items():
        scores = {
            ids: vocabulary.scores[list(ids)].sum()
            for ids in enumerate_segmentations(model.normalize(text))
        }
        assert [seg.score for seg in segmentations] == pytest.approx(
            sorted(scores.values(), reverse=True)[:12]
        )
        assert [seg.score for seg in segmentations] == pytest.approx(
            [scores[tuple(seg.piece_ids)] for seg in segmentations]
        )
        assert len({tuple(seg.piece_ids) for seg in segmentations}) == len(
            segmentations
        )


def test_scores_match_sentencepiece_unigram_n_best(spark, model_file):
    model = SentencePieceProcessor(
        model_proto=model_file.read_bytes() + UNIGRAM_MODEL_OVERRIDE
    )
    vocabulary = PieceVocabulary.load(str(model_file))
    vocabulary.scores[:] = [model.get_score(piece_id) for piece_id in range(len(model))]
    texts = [
        "The quick brown fox jumps over the lazy dog.",
        "Unbelievable segmentations",
    ]
    for text, segmentations in collect_segmentations(
        spark, vocabulary, texts, 8
    ).items():
        expected = [
            vocabulary.scores[ids].sum() for ids in model.nbest_encode_as_ids(text, 8)
        ]
        assert [seg.score for seg in segmentations] == expected


def test_every_segmentation_decodes_to_original_text(spark, vocabulary, model_file):
    rows = [*enumerate([*EDGE_CASE_TEXTS, random_text(1, 500)]), *edge_case_rows()]
    encoded_df = encode_pieces(
        with_clashing_columns(documents(spark, rows)), vocabulary, n_best=3
    )
    decoded_rows = (
        decode_pieces(encoded_df, vocabulary)
        .withColumn("all", all_segmentations())
        .collect()
    )
    model = SentencePieceProcessor(model_file=str(model_file))
    assert len(decoded_rows) == len(rows)
    for row in decoded_rows:
        assert (
            row.round_trip
            and row.decoded_text == (row.text or "")
            and row.key == "mine"
        )
        assert row.n_pieces == len(row.piece_ids) and bool(row.alternatives) == bool(
            row.text
        )
        assert [model.decode(seg.piece_ids) or "" for seg in row.all] == [
            row.text or ""
        ] * len(row.all)
        assert (np.diff([seg.score for seg in row.all]) <= 0).all()


def test_n_best_for_very_long_word_matches_reference_viterbi(
    spark, vocabulary, model_file
):
    model = SentencePieceProcessor(model_file=str(model_file))
    text = "information" * 18_200 + "ally"
    piece_scores = {
        model.id_to_piece(piece_id): float(score)
        for piece_id, score in enumerate(vocabulary.scores)
    }
    word, best_scores = model.normalize(text), [[0.0]]
    for end in range(1, len(word) + 1):
        edges = (
            (best_scores[start], piece_scores.get(word[start:end]))
            for start in range(max(end - 16, 0), end)
        )
        best_scores.append(
            heapq.nlargest(
                4,
                [
                    prefix_score + score
                    for prefix_scores, score in edges
                    if score
                    for prefix_score in prefix_scores
                ],
            )
        )
    segmentations = collect_segmentations(spark, vocabulary, [text], 4)[text]
    assert [seg.score for seg in segmentations] == pytest.approx(
        best_scores[-1], abs=1e-4
    )
    assert [
        vocabulary.scores[seg.piece_ids].sum() for seg in segmentations
    ] == pytest.approx(best_scores[-1], abs=1e-4)
    assert len({tuple(seg.piece_ids) for seg in segmentations}) == 4


@pytest.mark.parametrize("slice_bytes", [1, 7, 100])
def test_results_are_independent_of_slice_size(vocabulary, monkeypatch, slice_bytes):
    texts = pa.array(
        [
            "—" * 150,
            "a" * 333 + " b",
            random_text(1, 60).replace(" ", ""),
            "𓀀𓀀",
            "информация" * 20,
            "",
        ]
    )
    expected = tokenization._encode(vocabulary, 5, texts)
    monkeypatch.setattr(tokenization, "_SLICE_BYTES", slice_bytes)
    assert tokenization._encode(vocabulary, 5, texts).tolist() == expected.tolist()


def test_missing_tokenizer_dir_raises_helpful_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(FileNotFoundError, match="set TOKENIZER_DIR"):
        PieceVocabulary.load()


def test_results_are_independent_of_other_rows_in_batch(spark, vocabulary):
    single_row_result = collect_segmentations(spark, vocabulary, ["ha ha ha ha"], 4)
    assert (
        single_row_result.items()
        <= collect_segmentations(
            spark, vocabulary, [random_text(1, 99), "ha ha ha ha", "ah ha"], 4
        ).items()
    )
    assert (
        collect_segmentations(spark, vocabulary, ["ha ha ha ha"], 1)["ha ha ha ha"]
        == single_row_result["ha ha ha ha"][:1]
    )


def test_decodes_null_special_and_invalid_ids(spark, vocabulary):
    id_lists = [None, [], [1, 2], [0], [10**6, None, -4], [3 + 0xC3]]
    decoded_df = decode_pieces(
        create_df_from_rows(
            spark, [(ids,) for ids in id_lists], "piece_ids array<int>"
        ),
        vocabulary,
    )
    assert [row.decoded_text for row in decoded_df.collect()] == [
        None,
        "",
        "",
        "⁇ ",
        "⁇  ⁇  ⁇ ",
        "�",
    ]


def test_encodes_empty_input_and_null_text(spark, vocabulary):
    assert encode_pieces(documents(spark, []), vocabulary).collect() == []
    (row,) = encode_pieces(documents(spark, [(1, None)]), vocabulary).collect()
    assert (row.piece_ids, row.score, row.alternatives) == ([], 0, [])
