"""Test the corpus pipeline on injected bad records, and its shared helpers. The toxic text is synthetic."""

from __future__ import annotations

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import length, lit, spark_partition_id

import corpus_pipeline
from tests.llm.corpus import (
    row_multiset,
    documents,
    apply_random_edits,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support.limits import settings
from wattloom.llm.scratch import ScratchDir
from wattloom.llm.tables import salted_join
from wattloom.sources.staging import create_df_from_rows

PASSAGE = random_text(50, 60)
QUESTION = random_text(51, 14)
CLEAN_ROWS = [(n, random_text(n, 120)) for n in range(10)]
DIRTY_ROWS = [
    (20, f"{random_text(20, 50)} you pathetic idiot {random_text(21, 50)}"),
    (21, CLEAN_ROWS[1][1]),
    (22, apply_random_edits(CLEAN_ROWS[2][1], 0, 1)),
    (23, f"{random_text(23, 90)} A{PASSAGE}B"),
    (24, f"C{PASSAGE}D {random_text(24, 90)}"),
    (25, PASSAGE),
    (26, f"{random_text(26, 90)} {QUESTION}"),
]


def write_input_folder(spark, input_dir: Path, rows) -> str:
    docs_df = documents(spark, rows).withColumns(
        {"lang": lit(None).cast("string"), "n_chars": length("text")}
    )
    with_clashing_columns(docs_df).write.parquet(str(input_dir / "documents.parquet"))
    create_df_from_rows(
        spark, [(20, 1), (0, 0)], "doc_id long, toxic int"
    ).write.parquet(str(input_dir / "labels.parquet"))
    create_df_from_rows(
        spark, [(1, QUESTION)], "item_id long, text string"
    ).write.parquet(str(input_dir / "benchmark.parquet"))
    return str(input_dir)


def test_stages_drop_expected_rows_and_are_skipped_on_rerun(
    spark, tmp_path, monkeypatch
):
    input_dir = write_input_folder(
        spark, tmp_path, CLEAN_ROWS + DIRTY_ROWS + edge_case_rows()
    )
    output_dir = tmp_path / "out"
    result_df = corpus_pipeline.run(spark, input_dir, str(output_dir))

    before_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [{20}, {21, 22}, {25}, {26}]
    ):
        after_df = spark.read.parquet(str(output_dir / name))
        assert after_df.dtypes == before_df.dtypes
        assert {
            doc_id
            for (doc_id,) in row_multiset(before_df, "doc_id")
            - row_multiset(after_df, "doc_id")
            if doc_id in range(900)
        } == dropped_ids
        before_df = after_df

    rows = result_df.collect()
    assert all(row.round_trip and row.kept_text == "mine" for row in rows)
    assert all(row.n_chars == len(row.text) for row in rows if row.text is not None)
    row_counts = Counter((row.doc_id, row.text) for row in rows)
    assert row_counts >= Counter(
        [
            *CLEAN_ROWS,
            *edge_case_rows()[:6],
            (23, f"{random_text(23, 90)} AB"),
            (24, f"CD {random_text(24, 90)}"),
        ]
    )
    assert max(row_counts.values()) == 1

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, input_dir, str(output_dir)).count() == len(rows)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_folder(spark, tmp_path, [])).collect()
        == []
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "IF(id % 2 = 0, 7, nullif(id, 1)) AS key"
    )
    lookup_df = spark.range(20_000).selectExpr("id AS key", "-id AS value")
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        joined_df = salted_join(skewed_df, lookup_df, "key", "id", "left").withColumn(
            "task", spark_partition_id()
        )
        assert max(row_multiset(joined_df, "task").values()) < 7500
        assert row_multiset(joined_df, "id", "value") == row_multiset(
            skewed_df.join(lookup_df, "key", "left"), "id", "value"
        )


def test_scratch_dir_is_cleaned_up_on_error(spark):
    with pytest.raises(ZeroDivisionError), ScratchDir(spark) as scratch:
        part_file = Path(urlparse(scratch.store(spark.range(3)).inputFiles()[0]).path)
        assert part_file.exists()
        raise ZeroDivisionError
    assert (
        not part_file.parent.parent.exists() and part_file.parent.parent.parent.exists()
    )
