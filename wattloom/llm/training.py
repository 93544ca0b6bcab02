"""Training utilities shared by the classifiers: label resolution, bounded sampling and logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length, xxhash64

from wattloom.llm.tables import as_text_column
from wattloom.operators.lookup import Lookup


def in_fold(ids: Column, n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id as a string, modulo `n_folds`, equals `fold`. Null ids are in no fold."""
    return coalesce(
        crc32(ids.cast("string").cast("binary")) % n_folds == fold, lit(False)
    )


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, id_col: str, text_col: str
) -> DataFrame:
    """Return each labelled `text` with a `label` of 0 or 1, deduplicated so that copies carry no extra weight.

    Null ids and labels are dropped, and null text is treated as empty. Conflicting labels are resolved by majority
    vote, and texts with a tied vote are dropped.
    """
    votes = labels.select(
        col(id_col).alias("id"), (2 * col(label_col).cast("int") - 1).alias("vote")
    ).dropna()
    votes = Lookup.of(votes.groupBy("id").agg(F.sum("vote").alias("vote")), "id")
    texts = docs.select(
        col(id_col).alias("id"),
        coalesce(as_text_column(text_col), lit("")).alias("text"),
    )
    vote_totals = (
        votes.attach(texts, "inner", ids=())
        .groupBy("text")
        .agg(F.sum("vote").alias("vote"))
    )
    return vote_totals.where("vote != 0").selectExpr("text", "int(vote > 0) AS label")


def bounded_sample(df: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Sample one row per distinct `text`, taking the lowest hashes first, up to `max_rows` and `max_bytes`.

    Texts larger than a quarter of `max_bytes` are skipped so that no single text dominates the sample.
    """
    hash_range = 2**64 * max_rows // max(2 * df.count(), 2 * max_rows)
    bottom_k = []
    df = df.where(octet_length("text") <= max_bytes // 4)
    hashes = df.select(
        xxhash64("text").alias("lot"), octet_length("text").alias("n_bytes")
    )
    # Pre-filter by hash so that only a small multiple of max_rows is sorted, regardless of the number of tasks.
    # Retry with a wider hash range if duplicates leave too few rows.
    while len(bottom_k) < max_rows and hash_range < 2**64:
        hash_range = min(8 * hash_range, 2**64)
        bottom_k = (
            hashes.where(col("lot") <= hash_range - 2**63 - 1)
            .distinct()
            .orderBy("lot")
            .take(max_rows)
        )
    hashes, sizes = np.array(bottom_k, np.int64).reshape(-1, 2).T
    sampled = hashes[np.cumsum(sizes) <= max_bytes]
    return df.where(
        xxhash64("text") <= int(sampled[-1]) if len(sampled) else lit(False)
    ).dropDuplicates(["text"])


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, strength: float = 1.0
) -> np.ndarray:
    """Fit a logistic regression by damped Newton steps and return the intercept followed by the weights.

    L2 regularisation keeps the coefficients near `prior` where the data is uninformative.
    """
    design, prior = np.column_stack([np.ones(len(labels)), features]), np.asarray(
        prior, float
    )

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (np.logaddexp(0, logits) - labels * logits).sum() + strength / 2 * (
            (weights - prior) ** 2
        ).sum()

    weights = prior
    while True:
        probs = sigmoid(design @ weights)
        hessian = (design.T * probs * (1 - probs)) @ design + strength * np.eye(
            len(prior)
        )
        step = np.linalg.solve(
            hessian, design.T @ (probs - labels) + strength * (weights - prior)
        )
        while np.abs(step).max() > 1e-6 and loss(weights - step) >= loss(weights):
            step /= 2
        if not np.abs(step).max() > 1e-6:
            return weights
        weights = weights - step
