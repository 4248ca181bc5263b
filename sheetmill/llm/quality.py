"""Quality scoring with kernel ridge regression over document statistics.

Random Fourier features (Rahimi and Recht 2007) approximate a Gaussian kernel, which makes the
regression linear: each partition computes partial sums of the normal equations, and the driver
solves one small system. Isotonic regression then calibrates ridge scores into probabilities. It is
fitted on leave-one-out scores to avoid label leakage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, stddev_pop

from sheetmill.llm.arrays import to_matrix
from sheetmill.llm.columns import sanitize_text
from sheetmill.llm.labelled import sample_labelled_texts
from sheetmill.llm.staging import stage
from sheetmill.llm.tasks import partition_sum, make_row_udf
from sheetmill.llm.text_statistics import STATISTICS, compute_text_statistics

# Lower bound on the standard deviation used to scale low-variance statistics, such as the digit
# ratio. Without it, a single phone number would make a short text an outlier.
_MIN_SCALE = 0.1

_SCORE_STEPS = 500
_BLOCK_ROWS = 4096


@dataclass(frozen=True)
class FourierFeatures:
    """Cosines of random projections, whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, bandwidths: np.ndarray, size: int, seed: int) -> FourierFeatures:
        """Sample ``size`` random features for a kernel with the given per-dimension bandwidths."""
        rng = np.random.default_rng(seed)
        frequencies = rng.standard_normal((len(bandwidths), size)) / bandwidths[:, None]
        return cls(frequencies, rng.uniform(0, 2 * np.pi, size))

    def of(self, points: np.ndarray) -> np.ndarray:
        """Compute the features of a single point, or of each row of a matrix."""
        return np.cos(points @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and the monotonic calibration curve that maps scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, text: str) -> float:
        """Return the probability that the text is high quality."""
        ridge_score = (
            self.features.of(np.array(compute_text_statistics(text))) @ self.weights
        )
        return round(
            float(np.interp(ridge_score, self.ridge_scores, self.probabilities)), 6
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    max_labelled: int = 200_000,
    size: int = 512,
    penalty: float = 0.1,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Train on the full text of at most ``max_labelled`` documents labelled in ``labels``.

    The model has ``size`` features and no intercept, so out-of-distribution text tends to score
    low. See :func:`sample_labelled_texts` for how null, duplicate and conflicting labels are
    handled. With a single class, every text scores as that class; with no labels, it scores 0.5.
    """
    labelled_df = sample_labelled_texts(docs, labels, label, max_labelled, doc_id, text)
    statistics_udf = make_row_udf(
        labelled_df,
        None,
        lambda _, text: compute_text_statistics(text),
        "array<double>",
    )
    examples_df = stage(
        labelled_df.select("label", statistics_udf("text").alias("point"))
    )

    dims = range(len(STATISTICS))
    stddevs = examples_df.agg(*[stddev_pop(col("point")[dim]) for dim in dims]).first()
    stddevs = np.maximum([round(stddev or 0.0, 4) for stddev in stddevs], _MIN_SCALE)
    features = FourierFeatures.draw(stddevs * np.sqrt(len(dims)), size, seed)

    def accumulate_normal_equations(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for feature_matrix, targets in _iter_feature_blocks(features, batch):
            acc[:-1] += feature_matrix.T @ feature_matrix
            acc[-1] += targets @ feature_matrix

    normal_equations = partition_sum(
        examples_df, (size + 1, size), accumulate_normal_equations
    )
    gram_inverse = np.linalg.inv(normal_equations[:-1] + penalty * np.eye(size))
    # Round away floating-point differences caused by the order in which partitions are summed.
    weights = np.round(gram_inverse @ normal_equations[-1], 5)

    def accumulate_score_histogram(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for feature_matrix, targets in _iter_feature_blocks(features, batch):
            leverage = ((feature_matrix @ gram_inverse) * feature_matrix).sum(axis=1)
            loo_scores = (feature_matrix @ weights - leverage * targets) / (
                1 - leverage
            )
            bins = np.rint(np.clip(loo_scores, 0, 1) * _SCORE_STEPS).astype(int)
            np.add.at(acc, (targets, bins), 1)

    negatives, positives = partition_sum(
        examples_df, (2, _SCORE_STEPS + 1), accumulate_score_histogram
    )
    curve = fit_isotonic_curve(
        np.linspace(0, 1, _SCORE_STEPS + 1), positives, negatives + positives
    )
    return QualityModel(features, weights, *curve)


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add a ``quality`` score from 0 to 1, replacing any existing column with that name.

    The score depends only on the full text, so identical texts get identical scores. Null text is
    scored as an empty string, whose statistics are all zero.
    """
    score_udf = make_row_udf(docs, model, QualityModel.score, "double")
    return docs.withColumn("quality", score_udf(sanitize_text(text)))


def fit_isotonic_curve(
    scores: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators over ascending ``scores``; return mean scores and positive rates."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([scores * counts, positives, counts])[counts > 0]:
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, positive_counts, pool_sizes = np.transpose(pools or [[0.0, 0.5, 1.0]])
    return score_sums / pool_sizes, positive_counts / pool_sizes


def _iter_feature_blocks(
    features: FourierFeatures, batch: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a batch's feature matrix and labels in blocks of at most ``_BLOCK_ROWS`` rows."""
    for start in range(0, len(batch), _BLOCK_ROWS):
        block = batch.slice(start, _BLOCK_ROWS)
        yield features.of(to_matrix(block["point"], len(STATISTICS))), block[
            "label"
        ].to_numpy()
