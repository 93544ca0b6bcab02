"""Corpus preparation pipeline: filter toxic content, deduplicate, decontaminate and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output and the input directory, which holds the labels and
benchmark tables. All stages except the last preserve the input columns. Null and empty texts pass through every
stage and produce no tokens, long texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from wattloom.llm.decontamination import drop_contaminated
from wattloom.llm.near_duplicates import drop_near_duplicates
from wattloom.llm.pieces import PieceVocabulary
from wattloom.llm.repeated_strings import remove_repeated_strings
from wattloom.llm.scratch import materialize_result
from wattloom.llm.tables import read_table
from wattloom.llm.tokenization import encode_pieces
from wattloom.llm.toxicity import fit_toxicity
from wattloom.sources.outputs import OutputStore
from wattloom.sources.staging import ensure_parallelism

BENCHMARK_WINDOW_WORDS = 10


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data in `sf_dir`. Identical texts get the same result."""
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return model.drop_toxic(ensure_parallelism(docs, "doc_id"))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (80% five-word shingle similarity) and deduplicate identical rows."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of repeated 200-byte substrings, and drop documents left blank as a result.

    No occurrence is kept, so no tie-breaking is needed, and duplicate rows of at least that length are all dropped.
    """
    cleaned = remove_repeated_strings(
        docs.select(struct("*").alias("original"), "doc_id", "text")
    )
    is_unchanged = col("n_removed") == 0
    row = col("original").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            when(is_unchanged, col("original.n_chars")).otherwise(length("kept_text")),
        )
    return (
        cleaned.where(is_unchanged | col("kept_text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a ten-word n-gram with a benchmark item or contain a shorter item in full.

    Rows are evaluated independently, so no tie-breaking is needed and duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), BENCHMARK_WINDOW_WORDS
    )


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's best segmentations and a decode round-trip flag, overwriting columns with the same names."""
    return encode_pieces(docs, PieceVocabulary.load())


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("suffix_array_dedup", without_repeated_passages),
    ("decontamination", without_benchmark_leaks),
    ("sentencepiece", tokenized),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet.

    If `output_dir` is set, outputs are saved there by stage name and a rerun resumes after the last completed
    stage. Otherwise they are temporary and last until the application exits.
    """
    docs = read_table(spark, sf_dir, "documents")
    store = OutputStore(spark, output_dir) if output_dir else None
    for name, stage in STAGES:
        if store is None:
            docs = materialize_result(stage(spark, docs, sf_dir))
        else:
            docs = (
                store.read(name)
                if store.has(name)
                else store.write(name, stage(spark, docs, sf_dir))
            )
    return docs
