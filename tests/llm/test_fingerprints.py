"""Test closed syncmers against their definition, and fingerprint similarity on edited texts."""

from __future__ import annotations

from base64 import b64decode
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tests.llm.corpus import (
    row_multiset,
    documents,
    apply_random_edits,
    edge_case_rows,
    get_executed_plan,
    random_text,
    with_clashing_columns,
)
from wattloom.llm.fingerprints import (
    CHAR_TOKEN_PATTERN,
    Syncmers,
    fingerprint_documents,
    jaccard_similarity,
    find_matching_passages,
)
from wattloom.llm.versions import compare_revisions, with_next_document
from wattloom.sources.staging import create_df_from_rows

TEXT = random_text(1, 400).replace("漢", "han")


def make_anchor_pairs_df(spark, pairs):
    pairs_df = create_df_from_rows(
        spark,
        [(pair_id, *pair) for pair_id, pair in enumerate(pairs)],
        "pair_id int, left string, right string",
    )
    return pairs_df.withColumns(
        {side: Syncmers().anchors(col(side)) for side in ("left", "right")}
    )


@pytest.mark.parametrize(
    "syncmers, text, tokens",
    [
        (Syncmers(), TEXT, TEXT.split()),
        (Syncmers(3, 2), "ha\nha 漢字 ha", ["ha", "ha", "漢", "字", "ha"]),
        (
            Syncmers(9, 3, CHAR_TOKEN_PATTERN),
            TEXT[:200] + "\n😀" * 9,
            list(TEXT[:200] + "\n😀" * 9),
        ),
    ],
)
def test_anchors_match_closed_syncmer_definition(spark, syncmers, text, tokens):
    k, s = syncmers.k, syncmers.s
    tokens = [""] * (k - 1) + tokens + [""] * (k - 1)

    def hash_ngrams(length: int) -> list[int]:
        ngrams_df = create_df_from_rows(
            spark,
            [(tokens[i:][:length],) for i in range(len(tokens) - length + 1)],
            "r array<string>",
        )
        return [
            row[0]
            for row in ngrams_df.select(
                F.hash(*(F.hash(ngrams_df.r[i]) for i in range(length)))
            ).collect()
        ]

    kmers = np.lib.stride_tricks.sliding_window_view(hash_ngrams(s), k - s + 1)
    syncmer_positions = [
        pos
        for pos, smer_hashes in enumerate(kmers)
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1])
    ]
    *_, anchors, fingerprint = fingerprint_documents(
        documents(spark, [(1, text)]), syncmers
    ).first()
    decoded_hashes = np.frombuffer(b64decode(fingerprint, validate=True), ">u4")
    assert decoded_hashes.tolist() == list(
        dict.fromkeys(anchor.hash + 2**31 for anchor in anchors)
    )
    assert [tuple(anchor) for anchor in anchors] == [
        (pos - k + 1, h)
        for pos, h in enumerate(hash_ngrams(k))
        if pos in syncmer_positions
    ]
    assert np.diff(syncmer_positions).max() <= k - s


def test_jaccard_similarity_decreases_with_more_edits(spark):
    variants = [
        TEXT,
        apply_random_edits(TEXT, 1, 4),
        apply_random_edits(TEXT, 1, 40),
        random_text(2, 400),
        None,
    ]
    pairs_df = make_anchor_pairs_df(
        spark,
        [
            *((TEXT, variant) for variant in variants),
            ("", None),
            ("one two", "one too"),
        ],
    )
    *scores, empty_score, short_score = (
        row[0]
        for row in pairs_df.select(
            jaccard_similarity(pairs_df.left, pairs_df.right)
        ).collect()
    )
    assert (
        1 == scores[0] > scores[1] > 0.7 > scores[2] > 0.1 > scores[3] >= scores[4] == 0
    )
    assert empty_score == 1 and 0 < short_score < 1


def test_finds_moved_passage_at_new_offset(spark):
    passage = " ".join(TEXT.split()[100:200])
    (match,) = find_matching_passages(
        make_anchor_pairs_df(spark, [(TEXT, f"a b c {passage} d e"), (TEXT, "")])
    ).collect()
    assert match.pair_id == 0 and match.left_start - match.right_start == 97
    assert 100 <= match.left_start < 106 and 88 < match.n_tokens <= 100


def test_fingerprints_edge_cases_without_python_udf_or_shuffle(spark):
    result_df = fingerprint_documents(
        with_clashing_columns(
            create_df_from_rows(spark, edge_case_rows(), "doc_id long, text string")
        )
    )
    rows = result_df.collect()
    assert all(
        bool(row.fingerprint) == bool((row.text or "").strip()) and row.key == "mine"
        for row in rows
    )
    assert len({row.fingerprint for row in rows}) == len(
        {(text or "").strip() for _, text in edge_case_rows()}
    )
    assert (
        len(rows) == len(edge_case_rows())
        and "Python" not in get_executed_plan(result_df)
        and "Exchange" not in get_executed_plan(result_df)
    )
    assert fingerprint_documents(documents(spark, [])).collect() == []


# Near-duplicates, plus texts whose space count is a poor estimate of their token count.
EDITED_TEXTS = [
    *(apply_random_edits(TEXT, n, n) for n in range(30)),
    *(TEXT.replace(" ", sep) for sep in ("\n", "    ", "漢")),
]
EDITED_TEXTS += [" " * 800 + TEXT, TEXT[:500] + " " * 500]


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(7, TEXT)],
        [*enumerate(EDITED_TEXTS), (2**53 + 1, "x"), *edge_case_rows()[:-2]],
    ],
)
def test_revision_and_next_document_similarity_match_reference_jaccard(spark, rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1] or ""))
    texts = [text or "" for _, text in rows]
    revisions = [
        text[:900] + next_text[:300]
        for text, next_text in zip(texts, texts[1:] + texts)
    ]
    fingerprints_df = fingerprint_documents(
        documents(spark, list(enumerate(texts + revisions)))
    )
    fingerprints, anchors = (
        dict(fingerprints_df.select("text", name).collect())
        for name in ("fingerprint", "anchors")
    )

    def jaccard(*pair: str) -> float:
        left, right = (
            set(np.frombuffer(b64decode(fingerprints[text]), ">u4")) for text in pair
        )
        return len(left & right) / len(left | right) if left | right else 1.0

    expected = Counter()
    for (doc_id, _), text, revision, next_text in zip(
        rows, texts, revisions, texts[1:] + texts
    ):
        metrics = (
            jaccard(text, revision),
            jaccard(text, next_text),
            len(set(anchors[text]) & set(anchors[revision])),
        )
        expected[
            doc_id,
            len(text),
            sha256(revision.encode()).hexdigest(),
            fingerprints[text],
            fingerprints[revision],
            *metrics,
        ] += 1
    paired_df = with_next_document(with_clashing_columns(documents(spark, rows)))
    comparison_df = compare_revisions(paired_df, lit(900), expr("left(next_text, 300)"))
    assert row_multiset(
        comparison_df, "*"
    ) == expected and "Python" not in get_executed_plan(comparison_df)
