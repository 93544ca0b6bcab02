"""A text quality classifier: a support vector machine on naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented by binary hashed n-gram features. Features are scaled by their log-count ratio between high-
and low-quality texts, the vector is L2-normalized, and a linear model is fitted with hinge loss.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, xxhash64

from wattloom.llm.arrays import (
    is_run_start,
    distinct_pairs,
    flatten_lists,
    group_by_segment,
    splitmix64,
)
from wattloom.llm.batches import make_broadcast_udf, make_kernel_udf, split_text_batches
from wattloom.llm.scratch import ScratchDir
from wattloom.llm.tables import as_text_column, with_struct_fields
from wattloom.llm.training import bounded_sample, fit_logistic, labelled_texts, sigmoid
from wattloom.llm.words import Words, build_byte_class_table, window_hashes

TOKEN_ORDERS = (1, 2)
SHAPE_ORDERS = (1, 2, 4)

_TOKEN_BYTE_CLASSES = build_byte_class_table(
    rb"[0-9A-Za-z\x80-\xFF]", rb"[^\x20\x09-\x0D]"
)
_SHAPE_BYTE_CLASSES = np.frombuffer(
    build_byte_class_table(rb"[a-z\x80-\xFF]", rb"[A-Z]", rb"[0-9]", rb"[.,;:]"),
    np.uint8,
)
# Without calibration labels, margins of -1 and +1 map to probabilities of about 5% and 95%.
_PRIOR_CALIBRATION = (0.0, 3.0)
_CALIBRATION_FOLDS = 4
_TOLERANCE = 0.05


def ngram_features(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature index) pairs for hashed n-grams of tokens and token shapes.

    Tokens are words and runs of punctuation. A shape encodes the character classes of a token's first and last
    characters and whether it repeats the previous token, so patterns of low-quality text generalize to unseen words.
    """
    words = Words.of(texts, _TOKEN_BYTE_CLASSES)
    differs_from_previous = is_run_start(words.codes) | is_run_start(words.owner)
    shapes = splitmix64(
        1
        + differs_from_previous
        + 2 * _SHAPE_BYTE_CLASSES[words.data[words.starts]]
        + 16 * _SHAPE_BYTE_CLASSES[words.data[words.ends - 1]]
    )
    feature_pairs = []
    for values, orders in ((words.hashes, TOKEN_ORDERS), (shapes, SHAPE_ORDERS)):
        for order in orders:
            starts = words.windows(order)
            hashes = window_hashes(values, starts, order) if order > 1 else values
            feature_pairs.append(
                (words.owner[starts], (hashes >> (64 - bits)).view(np.int64))
            )
    return distinct_pairs(*map(np.concatenate, zip(*feature_pairs)))


@dataclass(frozen=True)
class QualityModel:
    """A log-count ratio and weight per hashed n-gram, plus the intercept and slope that map a margin to log-odds."""

    bits: int
    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    calibration: tuple[float, float]

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a `score` column with the predicted probability of label 1.

        Each row is scored independently on its full text, so identical texts get identical scores. A null or empty
        text has no n-grams, so its margin is just the bias.
        """
        scores = make_broadcast_udf(self._chances, "double")(as_text_column(text_col))
        return with_struct_fields(docs, struct(scores.alias("score")))

    def _chances(self, texts: pa.Array) -> pa.Array:
        text_indices, features = ngram_features(texts, self.bits)
        ratios = self.ratios[features]
        dot_products, squared_norms = (
            np.bincount(text_indices, ratios * factor, len(texts))
            for factor in (self.weights[features], ratios)
        )
        margins = self.bias + dot_products / np.sqrt(
            np.where(squared_norms > 0, squared_norms, 1)
        )
        return pa.array(sigmoid(self.calibration[0] + self.calibration[1] * margins))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    bits: int = 20,
    cost: float = 1.0,
    max_fit_rows: int = 10_000,
    max_fit_bytes: int = 32 * 2**20,
) -> QualityModel:
    """Train a model with 2**`bits` features on the labelled documents, as resolved by `labelled_texts`.

    N-grams are counted over all labelled documents. The weights are fitted with hinge-loss penalty `cost` on a sample
    capped at `max_fit_rows` texts and `max_fit_bytes`. Scores are calibrated on a held-out quarter of that sample,
    using a second model whose counts and weights exclude it. With no labels, every score is 0.5.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        texts = scratch.store(labelled_texts(docs, labels, label_col, id_col, text_col))
        partial_counts = texts.mapInArrow(
            partial(_count_features, bits=bits), "slot int, n_texts long"
        )
        totals = partial_counts.groupBy("slot").sum("n_texts").toArrow()
        features_udf = make_kernel_udf(partial(_feature_lists, bits=bits), "array<int>")
        sample = bounded_sample(texts, max_fit_rows, max_fit_bytes)
        sample = sample.select(
            xxhash64("text").alias("lot"), "label", features_udf("text").alias("row")
        ).toArrow()
    counts = np.zeros((2**bits, 2))
    counts.ravel()[totals[0].to_numpy()] = totals[1].to_numpy()
    sample = sample.sort_by("lot")
    (offsets, features), classes = (
        flatten_lists(sample["row"].combine_chunks()),
        sample["label"].to_numpy(),
    )
    rows = [features[start:end].to_numpy() for start, end in pairwise(offsets)]

    ratios = log_count_ratios(counts)
    weights, bias = fit_hinge(
        _scale_and_normalize(rows, ratios), classes, 2**bits, cost
    )
    calibration = _fit_calibration(rows, classes, counts, cost)
    return QualityModel(bits, ratios, weights.astype(np.float32), bias, calibration)


def _feature_lists(texts: pa.Array, bits: int) -> pa.ListArray:
    text_indices, features = ngram_features(texts, bits)
    return group_by_segment(text_indices, len(texts), features.astype(np.int32))


def _count_features(
    batches: Iterable[pa.RecordBatch], bits: int
) -> Iterator[pa.RecordBatch]:
    """Count one partition's texts per `slot`, where `slot = 2 * feature + label`."""
    counts = np.zeros(2 * 2**bits, np.int64)
    for chunk in split_text_batches(batches):
        text_indices, features = ngram_features(chunk["text"], bits)
        np.add.at(counts, 2 * features + chunk["label"].to_numpy()[text_indices], 1)
    yield pa.record_batch(
        {"slot": np.flatnonzero(counts).astype(np.int32), "n_texts": counts[counts > 0]}
    )


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute log-count ratios from one count column per class. Smoothing scales by class size, so unseen n-grams get 0."""
    totals = counts.sum(axis=0) + 1
    smoothed_freqs = counts / totals + 1 / totals.min()
    return np.log(smoothed_freqs[:, 1] / smoothed_freqs[:, 0]).astype(np.float32)


def _scale_and_normalize(
    rows: list[np.ndarray], ratios: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    return [
        (row, (values := ratios[row]) / (np.linalg.norm(values) or 1)) for row in rows
    ]


def fit_hinge(
    rows: list[tuple[np.ndarray, np.ndarray]],
    classes: np.ndarray,
    n_features: int,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Fit SVM weights and bias to sparse (features, values) rows by dual coordinate descent (Hsieh et al., 2008).

    Each step optimizes one row's dual variable. Rows whose dual variable stays at a bound are dropped from the active
    set (shrinking). The solver converges when a full pass finds every projected gradient within the tolerance.
    """
    weights = np.zeros(n_features)
    bias = 0.0
    signs = (2.0 * classes - 1).tolist()
    alphas = [0.0] * len(rows)
    hessian_diag = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(0)
    active = range(len(rows))
    while True:
        max_violation, updated_indices = 0.0, []
        for i in rng.permutation(active).tolist():
            features, values = rows[i]
            gradient = signs[i] * (float(weights.take(features) @ values) + bias) - 1
            new_alpha = min(max(alphas[i] - gradient / hessian_diag[i], 0.0), cost)
            if step := signs[i] * (new_alpha - alphas[i]):
                weights[features] += step * values
                alphas[i], bias, max_violation = (
                    new_alpha,
                    bias + step,
                    max(max_violation, abs(gradient)),
                )
                updated_indices.append(i)
        if max_violation <= _TOLERANCE and len(active) == len(rows):
            return weights, bias
        active = updated_indices if max_violation > _TOLERANCE else range(len(rows))


def _fit_calibration(
    rows: list[np.ndarray], classes: np.ndarray, counts: np.ndarray, cost: float
) -> tuple[float, float]:
    is_holdout = np.arange(len(rows)) % _CALIBRATION_FOLDS == 0
    counts = counts.copy()
    for i in np.flatnonzero(is_holdout):
        counts[rows[i], classes[i]] -= 1
    scaled_rows = _scale_and_normalize(rows, log_count_ratios(counts))
    weights, bias = fit_hinge(
        [scaled_rows[i] for i in np.flatnonzero(~is_holdout)],
        classes[~is_holdout],
        len(counts),
        cost,
    )
    margins = np.array(
        [
            bias + weights[features] @ values
            for features, values in scaled_rows[::_CALIBRATION_FOLDS]
        ]
    )
    return tuple(fit_logistic(margins, classes[is_holdout], _PRIOR_CALIBRATION))
