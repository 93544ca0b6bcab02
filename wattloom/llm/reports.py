"""Report jobs that each apply one operator to a full input table and return row-level results.

Tables are read from `<name>.parquet` in the input directory. For operators that rewrite text, the report contains a
digest of the output, so runs can be compared without storing a second copy of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from wattloom.llm.decontamination import mark_contamination
from wattloom.llm.filter_audit import audit_filters, evaluate_filters
from wattloom.llm.main_text import extract_main_text, fit_block_classifier
from wattloom.llm.min_max_hash import SimilarityConfig
from wattloom.llm.near_duplicates import find_near_duplicate_groups
from wattloom.llm.pieces import PieceVocabulary
from wattloom.llm.prefix_trie import PrefixTrie
from wattloom.llm.quality import fit_quality
from wattloom.llm.repeated_strings import remove_repeated_strings
from wattloom.llm.repeated_windows import remove_repeated_windows
from wattloom.llm.tables import read_table
from wattloom.llm.tokenization import encode_pieces
from wattloom.llm.toxicity import fit_toxicity
from wattloom.llm.training import in_fold
from wattloom.llm.vector_search import BitSlicedIndex
from wattloom.sources.staging import ensure_parallelism


def piece_segmentations(
    spark: SparkSession, input_dir: str, model_path: str | None = None, n_best: int = 4
) -> DataFrame:
    """Return each document's n-best SentencePiece segmentations and whether decoding round-trips its text."""
    return encode_pieces(
        _read_documents(spark, input_dir), PieceVocabulary.load(model_path), n_best
    ).drop("text")


def toxicity_scores(
    spark: SparkSession, input_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Predict the probability that each document is toxic, holding out a quarter of the labels for evaluation."""
    docs = _read_documents(spark, input_dir)
    held_out = in_fold(col("doc_id"), n_folds=4, fold=2)
    model = fit_toxicity(docs, read_table(spark, input_dir, "labels").where(~held_out))
    return model.score(docs).select(
        *_prediction_columns(held_out, threshold),
        array_join("terms", " ").alias("terms"),
    )


def quality_scores(
    spark: SparkSession, input_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Predict the probability that each document is high quality, holding out a fifth of the labels for evaluation."""
    docs = _read_documents(spark, input_dir)
    held_out = in_fold(col("doc_id"), n_folds=5, fold=0)
    model = fit_quality(docs, read_table(spark, input_dir, "labels").where(~held_out))
    return model.score(docs).select(*_prediction_columns(held_out, threshold))


def near_duplicate_components(
    spark: SparkSession, input_dir: str, shingle_words: int = 2, threshold: float = 0.8
) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the representative to keep."""
    return find_near_duplicate_groups(
        _read_documents(spark, input_dir), SimilarityConfig(shingle_words, threshold)
    )


def benchmark_overlap(
    spark: SparkSession, input_dir: str, width: int = 10
) -> DataFrame:
    """Return the number of words in each document that match benchmark items, and a digest of the matched item ids."""
    marked = mark_contamination(
        _read_documents(spark, input_dir),
        read_table(spark, input_dir, "benchmark"),
        width,
    )
    n_items = size("item_ids").cast("long")
    digest = sha2(array_join("item_ids", ","), 256)
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items.alias("n_items"),
        digest.alias("items_sha256"),
        "contaminated",
    )


def repeated_word_removal(
    spark: SparkSession, input_dir: str, width: int = 35
) -> DataFrame:
    """Return the duplicate word count per document and a digest of the remaining text, with whitespace normalized."""
    cleaned = remove_repeated_windows(_read_documents(spark, input_dir), width)
    normalized_text = trim(
        regexp_replace(
            coalesce("kept_text", lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def repeated_byte_removal(
    spark: SparkSession, input_dir: str, min_bytes: int = 200
) -> DataFrame:
    """Return the number of duplicate bytes and spans removed per document, and a digest of the remaining bytes."""
    cleaned = remove_repeated_strings(_read_documents(spark, input_dir), min_bytes)
    n_spans = size("spans").cast("long")
    digest = sha2("kept_bytes", 256)
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = ensure_parallelism(
        read_table(spark, input_dir, "pages").select("page_id", "url", "html"),
        "page_id",
    )
    extracted = extract_main_text(pages, fit_block_classifier(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def nearest_vectors(
    spark: SparkSession,
    input_dir: str,
    k: int = 5,
    query_every: int = 50,
    scale: float = 256,
) -> DataFrame:
    """Find the top `k` neighbors by integer inner product for each vector whose id is divisible by `query_every`."""
    vectors = read_table(spark, input_dir, "embeddings").select("vec_id", "embedding")
    index = BitSlicedIndex.build(ensure_parallelism(vectors, "vec_id"), scale)
    return index.search(
        vectors.where(col("vec_id") % query_every == 0), k
    ).withColumnRenamed("id", "vec_id")


def conversation_prefixes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each distinct conversation prefix, its count, and the words saved by prefix sharing in its subtree."""
    return PrefixTrie.of(
        read_table(spark, input_dir, "conversations")
    ).with_end_digests()


def filter_interactions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report, per source, what five common document filters remove at each step of all 120 orderings."""
    docs = ensure_parallelism(
        read_table(spark, input_dir, "documents").select("doc_id", "text", "source"),
        "doc_id",
    )
    return audit_filters(evaluate_filters(docs), read_table(spark, input_dir, "labels"))


def _read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, input_dir, "documents").select("doc_id", "text"), "doc_id"
    )


def _prediction_columns(held_out: Column, threshold: float) -> list[Column | str]:
    return [
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    ]
