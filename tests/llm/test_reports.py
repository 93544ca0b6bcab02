"""Test the full-table reports on generated data against reference SQL, brute force and held-out labels."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from hashlib import sha256
from html import unescape

import duckdb
import pandas as pd
import pytest

from tests.llm.corpus import (
    row_multiset,
    find_repeated_positions,
    positions_to_intervals,
)
from tests.llm.tries import COLUMNS, build_reference_trie
from tests.support.compare import assert_tables_equal
from wattloom.catalog import load_reference_sql
from wattloom.llm import reports


def table(data_dir, name: str) -> pd.DataFrame:
    return pd.read_parquet(data_dir / f"{name}.parquet")


@pytest.mark.parametrize(
    "report",
    [
        reports.near_duplicate_components,
        reports.benchmark_overlap,
        reports.repeated_word_removal,
        reports.nearest_vectors,
        reports.filter_interactions,
    ],
)
def test_report_matches_reference_sql(spark, data_root, report):
    data_dir = data_root / "sf0.01"
    conn = duckdb.connect()
    for name in ("documents", "benchmark", "labels", "embeddings"):
        conn.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
    assert_tables_equal(
        report(spark, data_dir),
        conn.sql(load_reference_sql(report.__name__)).to_arrow_table(),
    )


def test_repeated_bytes_match_brute_force(spark, data_root):
    docs_pdf = table(data_root / "sf0.001", "documents")
    expected = Counter()
    texts = [text.encode() for text in docs_pdf["text"]]
    for doc_id, data, removed in zip(
        docs_pdf["doc_id"], texts, find_repeated_positions(texts, 200)
    ):
        kept_bytes = bytes(byte for i, byte in enumerate(data) if i not in removed)
        expected[
            doc_id,
            len(data),
            len(removed),
            len(positions_to_intervals(removed)),
            sha256(kept_bytes).hexdigest(),
        ] += 1
    assert (
        row_multiset(reports.repeated_byte_removal(spark, data_root / "sf0.001"), "*")
        == expected
    )


def test_page_texts_match_article_blocks(spark, data_root):
    pages_pdf = table(data_root / "sf0.01", "pages")
    expected = Counter()
    for page_id, url, html in pages_pdf.itertuples(index=False):
        blocks = re.split("<[^>]+>", re.search("(?s)<article>(.*)</article>", html)[1])
        text = "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )
        expected[page_id, url, text, len(text)] += 1
    assert (
        row_multiset(reports.page_texts(spark, data_root / "sf0.01"), "*") == expected
    )


def test_conversation_prefixes_match_reference_trie(spark, data_root):
    turns_by_conv = (
        table(data_root / "sf0.01", "conversations")
        .sort_values("turn")
        .groupby("conv_id")
    )
    expected = build_reference_trie(
        {
            conv_id: tuple(zip(turns["role"], turns["text"]))
            for conv_id, turns in turns_by_conv
        }
    )
    assert (
        row_multiset(
            reports.conversation_prefixes(spark, data_root / "sf0.01"), *COLUMNS
        )
        == expected
    )


def test_tokenization_round_trips_every_document(spark, data_root):
    encoded_df = reports.piece_segmentations(spark, data_root / "sf0.01")
    assert row_multiset(encoded_df, "round_trip") == {
        (True,): len(table(data_root / "sf0.01", "documents"))
    }


@pytest.mark.parametrize(
    "report, label, n_folds, fold",
    [
        (reports.toxicity_scores, "toxic", 4, 2),
        (reports.quality_scores, "quality", 5, 0),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, data_root, tmp_path, report, label, n_folds, fold
):
    data_dir = data_root / "sf0.01"
    scores = report(spark, data_dir).toArrow()
    labels_pdf = table(data_dir, "labels")
    is_held_out = labels_pdf["doc_id"].map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_folds == fold
    )
    scored_pdf = labels_pdf.merge(scores.to_pandas())
    assert (
        scored_pdf["held_out"].equals(is_held_out)
        and (scored_pdf["predicted"] == (scored_pdf["score"] >= 0.3)).all()
    )
    assert (scored_pdf["predicted"] == scored_pdf[label])[is_held_out].mean() >= 0.97

    labels_pdf.assign(
        **{label: labels_pdf[label].where(~is_held_out, 1 - labels_pdf[label])}
    ).to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    assert_tables_equal(report(spark, tmp_path), scores)
