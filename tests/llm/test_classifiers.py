"""Test the toxicity and quality classifiers. The insults and corrupted texts are synthetic test data."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    SYLLABLES,
    row_multiset,
    documents,
    apply_random_edits,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from wattloom.llm.abuse_terms import (
    SECOND_PERSON_CUES,
    NEGATION_CUES,
    REPORTED_SPEECH_CUES,
    ContextConfig,
)
from wattloom.llm.arrays import splitmix64
from wattloom.llm.lexicon import NO_MATCH, Lexicon, max_edit_distance
from wattloom.llm.quality import fit_hinge, fit_quality, log_count_ratios
from wattloom.llm.toxicity import PRIOR_WEIGHTS, SEED_TERMS, ToxicityModel, fit_toxicity
from wattloom.llm.training import bounded_sample, labelled_texts
from wattloom.llm.words import FIRST_BASE
from wattloom.sources.staging import create_df_from_rows

EDGE_CASE_LABELS = [(None, 1), (900, 0), (901, None), (903, 1), (903, 0), (12345, 1)]


def make_labels_df(spark, rows, label_col):
    return with_clashing_columns(
        create_df_from_rows(spark, rows, f"doc_id long, {label_col} int")
    )


def distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab", min_size=1, max_size=11), max_size=6),
    st.lists(st.text("abc", max_size=12), max_size=20),
)
def test_lexicon_matches_nearest_term_by_edit_distance(terms, words):
    lexicon = Lexicon(terms)
    for word in [
        *words,
        *(term[1:] + "c" for term in terms),
        *(term[:2] + term[3:] for term in terms),
    ]:
        candidates = [
            (edits, i)
            for i, term in enumerate(terms)
            if (edits := distance(word, term)) <= max_edit_distance(term)
        ]
        assert lexicon.match(word) == (
            min(candidates)[::-1] if candidates else NO_MATCH
        )


def test_lexicon_matches_stems_and_excludes_exceptions():
    lexicon = Lexicon(["grob*", "loser"], exceptions=["closer", "grobi"])
    words = ["grobian", "grob", "grabian", "grobi", "looser", "closer"]
    assert [lexicon.match(word) for word in words] == [
        (0, 0),
        NO_MATCH,
        NO_MATCH,
        NO_MATCH,
        (1, 1),
        NO_MATCH,
    ]


def test_flags_misspelled_abuse_but_not_quotations(spark):
    abusive = [
        "You IDIOT.",
        "what a 1d10t",
        "you are so pathetik",
        "stuuupid—and worthles",
        "idi​ot$$$",
    ]
    harmless = [
        "A fine day.",
        'The word "idiot" is Greek.',
        "She said “what a moron” and left.",
        "Call 11107.",
        "",
    ]
    scored_df = ToxicityModel().score(
        documents(spark, list(enumerate(abusive + harmless)), 1)
    )
    assert {row.text for row in scored_df.where("score >= 0.3").collect()} == set(
        abusive
    )
    assert scored_df.where("doc_id = 3").first().terms == ["stupid", "worthless"]


@pytest.mark.parametrize(
    "is_fitted", [False, True], ids=["without labels", "with labels"]
)
def test_classifies_abusive_and_harmless_english(spark, data_root, is_fitted):
    abusive = [
        "You are not smart, idiot.",
        "I never liked you; what a moron.",
        "She said hello. Pathetic!",
        "Such losers",
        "shut up, b*tch",
        "you stuped basterd",
        "That was stupid",
        "what a stupid ideot",
    ]
    harmless = [
        "Tell me where you live.",
        "The whole day.",
        "You are getting closer.",
        "Your banker lost a batch of idioms.",
        "You look apathetic on the lower pitch.",
        "You are not an idiot.",
        "He was called a loser at school.",
        "Your screws are looser than ever.",
        "Whose chore is it? A lover of wordless songs.",
        f'The review ran: "{"and so on " * 30}a worthless, stupid book{" and so on" * 30}".',
    ]
    training_dfs = (
        spark.read.parquet(str(data_root / "sf0.1" / f"{name}.parquet"))
        for name in ("documents", "labels")
    )
    model = fit_toxicity(*training_dfs) if is_fitted else ToxicityModel()
    scored_df = model.score(documents(spark, list(enumerate(abusive + harmless)), 1))
    assert {row.text for row in scored_df.where("score >= 0.3").collect()} == set(
        abusive
    )


def reference_toxicity(text: str, context: ContextConfig) -> float:
    """Compute the expected score, assuming the only fuzzy matches are `idiott` (a phonetic match) and `idiom` (not one)."""
    tokens = [(match[0], match.start()) for match in re.finditer('[a-z]+|"', text)]
    quote_positions = [pos for pos, (word, _) in enumerate(tokens) if word == '"']
    features = np.zeros(4)

    def cue_proximity(
        pos: int, cues: list[str], delimiters: str, offsets: range
    ) -> float:
        cue_positions = [
            cue_pos
            for cue_pos, (word, _) in enumerate(tokens)
            if word in cues and cue_pos - pos in set(offsets) - {0}
        ]
        text_between = {
            cue_pos: text[slice(*sorted((tokens[pos][1], tokens[cue_pos][1])))]
            for cue_pos in cue_positions
        }
        distances = (
            abs(cue_pos - pos)
            for cue_pos in cue_positions
            if not set(text_between[cue_pos]) & set(delimiters)
        )
        return max(
            (1 - (distance - 1) / (2 * context.window) for distance in distances),
            default=0,
        )

    surrounding = range(-context.window, context.window + 1)
    preceding = range(-context.window, 0)
    for pos, (word, _) in enumerate(tokens):
        strong_matches = ["idiot", "idiott", "moron"]
        if word in strong_matches or (
            word == "idiom" and cue_proximity(pos, strong_matches, ".!\n", surrounding)
        ):
            quote_spans = zip(quote_positions[::2], quote_positions[1::2])
            is_quoted = any(
                start < pos < end <= start + 1 + context.longest_quotation
                for start, end in quote_spans
            )
            discounts = cue_proximity(
                pos, REPORTED_SPEECH_CUES, ".!\n,", surrounding
            ), cue_proximity(pos, NEGATION_CUES, ".!\n,", preceding)
            weight = 1 - max(is_quoted, *discounts)
            is_exact_match = word in SEED_TERMS
            second_person_score = cue_proximity(
                pos, SECOND_PERSON_CUES, ".!\n", surrounding
            )
            features += [
                weight * is_exact_match,
                weight * (not is_exact_match),
                weight * second_person_score,
                1 - weight,
            ]
    return 1 / (
        1
        + math.exp(
            -PRIOR_WEIGHTS[0]
            - np.log1p([*features, 0, len(tokens) / 100]) @ PRIOR_WEIGHTS[1:]
        )
    )


@pytest.mark.parametrize(
    "context", [ContextConfig(), ContextConfig(window=2, longest_quotation=3)]
)
def test_context_scores_match_reference(spark, context):
    rng = random.Random(0)
    vocabulary = [
        *'idiot idiott idiom moron you not said " . , !'.split(),
        "\n",
        *["la"] * 6,
    ]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(25))) for _ in range(400)]
    scored_rows = (
        ToxicityModel(context=context)
        .score(documents(spark, list(enumerate(texts))))
        .collect()
    )
    assert [row.score for row in scored_rows] == pytest.approx(
        [reference_toxicity(row.text, context) for row in scored_rows]
    )


def test_learns_very_long_terms(spark):
    term = "x" + "ab" * 100
    rows = [
        (doc_id, f"{random_text(doc_id, 9)} {term if doc_id % 2 else term[:150]}")
        for doc_id in range(40)
    ]
    labels = make_labels_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(40)], "toxic"
    )
    assert term in fit_toxicity(documents(spark, rows), labels).terms


def test_learns_terms_in_unknown_language(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(400):
        insults = [
            f"grob{rng.choice(SYLLABLES)}{rng.choice(SYLLABLES)}"
            for _ in range(3 * (doc_id % 7 == 0))
        ]
        rows.append(
            (
                doc_id,
                " ".join([random_text(doc_id, 40), *insults, random_text(-doc_id, 20)]),
            )
        )
    # The harmless words in these near-duplicates occur only in toxic documents.
    rows += [(7 * i, apply_random_edits(rows[7][1], i, 1)) for i in range(100, 120)]
    labels = make_labels_df(
        spark,
        [(doc_id, int(doc_id % 7 == 0)) for doc_id, _ in rows if doc_id % 4]
        + EDGE_CASE_LABELS,
        "toxic",
    )
    docs = with_clashing_columns(documents(spark, rows + edge_case_rows()))
    model = fit_toxicity(docs, labels)
    assert "grob*" in model.terms and len(model.terms) <= len(SEED_TERMS) + 2
    filtered_df = model.drop_toxic(docs)
    assert filtered_df.columns == docs.columns
    expected = Counter((doc_id, "mine") for doc_id, _ in rows if doc_id % 7)
    assert (
        row_multiset(filtered_df.where("doc_id BETWEEN 0 AND 899"), "doc_id", "score")
        == expected
    )
    scores = [row.score for row in model.score(docs).collect()]
    assert len(scores) == docs.count() and all(0 <= score <= 1 for score in scores)


def test_quality_model_generalizes_to_held_out_documents(spark):
    def corrupt_text(text: str, variant: int) -> str:
        words = text.split()
        return [
            " | ".join(words),
            "!! ".join(words).upper(),
            " ".join(np.repeat(words[:6], 9)),
        ][variant]

    rows = [
        (
            i,
            (
                random_text(i, 10 + i % 90)
                if i % 5
                else corrupt_text(random_text(i, 50), i % 3)
            ),
        )
        for i in range(300)
    ]
    labels = make_labels_df(
        spark, [(i, int(i % 5 > 0)) for i in range(200)] + EDGE_CASE_LABELS, "quality"
    )
    docs = with_clashing_columns(documents(spark, rows + edge_case_rows()))
    scored_rows = fit_quality(docs, labels, max_fit_rows=120).score(docs).collect()
    assert len(scored_rows) == docs.count() and all(
        0 <= row.score <= 1 and row.key == "mine" for row in scored_rows
    )
    held_out = [row for row in scored_rows if row.doc_id in range(200, 300)]
    assert [row.score >= 0.3 for row in held_out] == [
        row.doc_id % 5 > 0 for row in held_out
    ]
    assert (
        len({row.score for row in scored_rows if not row.text})
        == len({r.score for r in scored_rows if r.doc_id == 905})
        == 1
    )


def reference_ngram_hashes(text: str, bits: int) -> set[int]:
    def classify_byte(byte: int) -> int:
        char_classes = rb"[a-z\x80-\xFF]", rb"[A-Z]", rb"[0-9]", rb"[.,;:]"
        return sum(
            class_id
            for class_id, pattern in enumerate(char_classes, 1)
            if re.match(pattern, bytes([byte]))
        )

    tokens = re.findall(
        rb"[0-9A-Za-z\x80-\xFF]+|[^0-9A-Za-z\x80-\xFF\s]+", text.encode()
    )
    shapes = [
        1
        + (token != prev)
        + 2 * classify_byte(token[0])
        + 16 * classify_byte(token[-1])
        for prev, token in pairwise([b"", *tokens])
    ]
    hash_sequences = (
        list(map(xxhash.xxh3_64_intdigest, tokens)),
        splitmix64(np.array(shapes)).tolist(),
    )
    ngram_specs = zip(hash_sequences, [(1, 2), (1, 2, 4)])
    ngrams = [
        hashes[end - n : end]
        for hashes, lengths in ngram_specs
        for n in lengths
        for end in range(n, len(hashes) + 1)
    ]
    return {
        sum(value * FIRST_BASE**i for i, value in enumerate(ngram)) % 2**64 >> 64 - bits
        for ngram in ngrams
    }


def test_ngram_ratios_and_quality_scores_match_reference(spark):
    texts = [
        (
            random_text(i, 12)
            if i % 3
            else f"{random_text(i, 4).upper()} | buy buy 4you!! ."
        )
        for i in range(60)
    ] + ["", "x"]
    docs = documents(spark, list(enumerate(texts)))
    labels = [(i, int(i % 3 > 0)) for i in range(45)]
    model = fit_quality(docs, make_labels_df(spark, labels, "quality"), bits=12)
    counts = np.zeros((2**12, 2))
    for doc_id, label in labels:
        counts[list(reference_ngram_hashes(texts[doc_id], 12)), label] += 1
    assert model.ratios == pytest.approx(log_count_ratios(counts))
    for row in model.score(docs).collect():
        feature_ids = list(reference_ngram_hashes(row.text, 12))
        margin = model.bias + model.weights[feature_ids] @ model.ratios[feature_ids] / (
            np.linalg.norm(model.ratios[feature_ids]) or 1
        )
        assert row.score == pytest.approx(
            1 / (1 + math.exp(-np.dot(model.calibration, [1, margin]))), abs=1e-5
        )


def test_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(80, 2))
    labels = (points @ [2, -1] + rng.normal(size=80) > 0.5).astype(int)
    weights, bias = fit_hinge(
        [(np.arange(2), point) for point in points], labels, 2, cost=0.5
    )

    def compute_losses(candidates: np.ndarray) -> np.ndarray:
        margins = (2 * labels - 1) * (candidates[:, :2] @ points.T + candidates[:, 2:])
        return (candidates**2).sum(axis=1) / 2 + 0.5 * np.maximum(1 - margins, 0).sum(
            axis=1
        )

    grid = np.stack(np.meshgrid(*[np.linspace(-2.5, 2.5, 51)] * 3), axis=-1).reshape(
        -1, 3
    )
    assert (
        compute_losses(np.array([[*weights, bias]]))[0]
        <= 1.01 * compute_losses(grid).min()
    )


def test_log_count_ratios_use_relative_frequencies():
    good, unseen, bad = log_count_ratios(np.array([[1.0, 90], [0, 0], [9, 10]]))
    assert good > unseen == 0 > bad


def test_models_handle_empty_labels_and_documents(spark):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(1, "you idiot")])
    toxicity_model = fit_toxicity(empty_df, make_labels_df(spark, [], "toxic"))
    quality_model = fit_quality(empty_df, make_labels_df(spark, [], "quality"))
    assert (
        toxicity_model.score(empty_df).collect()
        == quality_model.score(empty_df).collect()
        == []
    )
    assert (
        toxicity_model.score(single_doc_df).first().score
        > 0.5
        == quality_model.score(single_doc_df).first().score
    )


def test_labelled_texts_deduplicates_with_majority_label(spark):
    docs = documents(
        spark,
        [
            (1, "a"),
            (2, "a"),
            (3, "a"),
            (4, "b"),
            (5, "b"),
            (6, None),
            (7, "c"),
            (None, "d"),
        ],
    )
    labels = make_labels_df(
        spark,
        [(1, 1), (2, 1), (3, 0), (4, 1), (5, 0), (6, 0), (7, None), (None, 1)],
        "toxic",
    )
    assert sorted(
        map(tuple, labelled_texts(docs, labels, "toxic", "doc_id", "text").collect())
    ) == [("", 0), ("a", 1)]


def test_bounded_sample_respects_row_and_size_limits(spark):
    docs = documents(
        spark, [(i, f"{i % 50:010}") for i in range(200)] + [(0, "x" * 500)]
    )
    assert [
        bounded_sample(docs, *limits).count()
        for limits in ((7, 1000), (99, 125), (99, 1000))
    ] == [7, 12, 50]
