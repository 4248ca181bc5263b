"""Toxicity scores from a linear classifier over character n-grams with naive Bayes scaling.

Following Wang and Manning (2012), each n-gram feature is multiplied by its log-count ratio, the
log of its relative frequency in toxic versus non-toxic texts. As a result, the logistic regression
regularizes n-grams with strong naive Bayes evidence less than the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sheetmill.llm.columns import sanitize_text
from sheetmill.llm.labelled import sample_labelled_texts
from sheetmill.llm.staging import stage
from sheetmill.llm.tasks import partition_sum, make_row_udf

NGRAM_SIZES = range(3, 9)

_NUM_HASH_BUCKETS = 1 << 21
_CHUNK_SIZE = 1 << 16

# Normalize n-gram counts to a fixed page length so that longer texts do not score as more toxic.
# The padding smooths the rate, so one n-gram in a very short text does not count as hundreds.
_PAGE, _PADDING = 3000, 500

# Critical value of the G-test for independence between an n-gram and the label at p = 0.001.
_CHI_SQUARED_THRESHOLD = 10.83

_NEWTON_STEPS, _BLOCK_ROWS = 30, 2048


@dataclass(frozen=True)
class NgramFeatures:
    """Hashes and log-count ratios of the n-grams selected as features."""

    hashes: np.ndarray
    ratios: np.ndarray

    def of(self, text: str) -> np.ndarray:
        """Return the feature vector: each n-gram's log rate in the text times its ratio."""
        num_slots = len(self.hashes) + 1
        counts = sum(
            np.bincount(self._slots.take(chunk), minlength=num_slots)
            for chunk in _hash_ngrams(text)
        )
        return _log_rates(counts[1:], text) * self.ratios

    def packed(self, text: str) -> bytes:
        """Serialize the feature vector as float16, with a trailing 1 for the bias term."""
        return np.append(self.of(text), 1).astype("<f2").tobytes()

    @cached_property
    def _slots(self) -> np.ndarray:
        slots = np.zeros(_NUM_HASH_BUCKETS, np.min_scalar_type(len(self.hashes)))
        slots[self.hashes] = np.arange(1, len(self.hashes) + 1)
        return slots


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model over scaled n-gram features."""

    features: NgramFeatures
    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        """Return the probability that the text is toxic."""
        return float(
            _sigmoid((self.features.of(text) * self.weights).sum() + self.bias)
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    max_labelled: int = 20_000,
    max_features: int = 1024,
    penalty: float = 3.0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Train a toxicity model on the full text of at most ``max_labelled`` labelled documents.

    Per-class n-gram counts and features are computed on the executors; only ``max_labelled`` rows
    of ``max_features`` values are collected for the regression. See :func:`sample_labelled_texts`
    for how null, duplicate and conflicting labels are handled. With a single class, every text
    scores close to that class; with no labels, every text scores 0.5.
    """
    examples = stage(
        sample_labelled_texts(docs, labels, label, max_labelled, doc_id, text)
    )
    counts = partition_sum(
        examples.select("label", "text"),
        (2, _NUM_HASH_BUCKETS),
        _accumulate_class_totals,
    )
    features = _select_significant_ngrams(counts, max_features)
    features_udf = make_row_udf(examples, features, NgramFeatures.packed, "binary")
    rows = sorted(
        examples.select(
            "doc_id", "label", features_udf("text").alias("values")
        ).collect()
    )
    design_matrix = np.frombuffer(b"".join(row.values for row in rows), "<f2")
    design_matrix = design_matrix.reshape(len(rows), len(features.hashes) + 1)
    weights = _fit_logistic_regression(
        design_matrix, np.array([row.label for row in rows]), penalty
    )
    return ToxicityModel(features, weights[:-1], float(weights[-1]))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, replacing any existing column of that name.

    The score depends only on the full text, so identical texts get identical scores. A null text
    is treated as empty and scored from the bias alone.
    """
    score_udf = make_row_udf(docs, model, ToxicityModel.score, "double")
    return docs.withColumn("toxicity", score_udf(sanitize_text(text)))


def _hash_ngrams(text: str) -> Iterator[np.ndarray]:
    """Yield the hashes of all n-grams in the lowercased text, chunked by start offset."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    for start in range(0, len(code_points), _CHUNK_SIZE):
        chunk = code_points[start : start + _CHUNK_SIZE + NGRAM_SIZES[-1] - 1]
        hashes, hashes_by_size = np.zeros_like(chunk), []
        for size in range(1, NGRAM_SIZES[-1] + 1):
            last_chars = chunk[size - 1 : size - 1 + _CHUNK_SIZE]
            hashes = (hashes[: len(last_chars)] ^ last_chars) * np.uint32(0x9E3779B1)
            hashes ^= hashes >> np.uint32(15)
            if size in NGRAM_SIZES:
                hashes_by_size.append(hashes)
        yield np.concatenate(hashes_by_size) & np.uint32(_NUM_HASH_BUCKETS - 1)


def _log_rates(counts: np.ndarray, text: str) -> np.ndarray:
    return np.log1p(counts * (_PAGE / (len(text) + _PADDING)))


def _accumulate_class_totals(totals: np.ndarray, batch: pa.RecordBatch) -> None:
    """Sum n-gram features by class, quantized to 1/16 so that the sums are order-independent."""
    for row in batch.to_pylist():
        hashes, counts = np.unique(
            np.concatenate(list(_hash_ngrams(row["text"]))), return_counts=True
        )
        totals[row["label"]][hashes] += (
            np.ceil(16 * _log_rates(counts, row["text"])) / 16
        )


def _select_significant_ngrams(counts: np.ndarray, max_features: int) -> NgramFeatures:
    """Select the n-grams whose counts differ most significantly between classes, by G-test."""
    totals = counts.sum(axis=1, keepdims=True)
    if not totals.all():
        return NgramFeatures(np.zeros(0, np.int64), np.zeros(0))
    class_shares = totals / totals.sum()
    seen_hashes = np.flatnonzero(counts.sum(axis=0))
    observed = counts[:, seen_hashes]
    expected = observed.sum(axis=0) * class_shares
    g_statistic = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(
        axis=0
    )
    top_indices = np.argsort(-g_statistic, kind="stable")[:max_features]
    if (g_statistic > _CHI_SQUARED_THRESHOLD).any():
        top_indices = top_indices[g_statistic[top_indices] > _CHI_SQUARED_THRESHOLD]
    log_prob_clean, log_prob_toxic = np.log(
        (observed[:, top_indices] + 2 * class_shares) / totals
    )
    return NgramFeatures(seen_hashes[top_indices], log_prob_toxic - log_prob_clean)


def _fit_logistic_regression(
    design_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit by Newton's method with step halving. The last weight is the weakly regularized bias."""
    penalties = np.append(np.full(design_matrix.shape[1] - 1, penalty), 0.01)
    blocks = [
        slice(start, start + _BLOCK_ROWS)
        for start in range(0, len(design_matrix), _BLOCK_ROWS)
    ]
    weights, margins = np.zeros(design_matrix.shape[1]), np.zeros(len(design_matrix))

    def loss(weights: np.ndarray, margins: np.ndarray) -> float:
        return (
            np.logaddexp(0, margins) - labels * margins
        ).sum() + penalties @ weights**2 / 2

    for _ in range(_NEWTON_STEPS):
        gradient = penalties * weights
        hessian = np.diag(penalties)
        for block in blocks:
            rows = design_matrix[block].astype(float)
            predicted = _sigmoid(margins[block])
            gradient += (predicted - labels[block]) @ rows
            rows *= np.sqrt(predicted * (1 - predicted))[:, None]
            hessian += rows.T @ rows
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-2:
            break
        margin_step = np.concatenate(
            [design_matrix[block].astype(float) @ step for block in blocks]
        )
        while loss(weights - step, margins - margin_step) > loss(weights, margins):
            step, margin_step = step / 2, margin_step / 2
        weights, margins = weights - step, margins - margin_step
    return weights


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))
