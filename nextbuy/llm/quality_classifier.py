"""Document quality classifier using regularized quadratic discriminant analysis (QDA) on text statistics.

Good and bad documents are each modeled as a Gaussian with its own covariance. QDA suits this task because good
documents form a tight cluster with bad ones scattered around it, so the classes are not linearly separable.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, expr

from nextbuy.llm.measures import TextMetrics
from nextbuy.llm.workers import apply_text_udf
from nextbuy.operators.joins import lookup_join
from nextbuy.settings import get_broadcast_bytes


def _share(count: int, total: int, smoothing: int) -> float:
    """Arcsine-transform a proportion to stabilize its variance. ``smoothing`` avoids extreme values for short text."""
    return math.asin(math.sqrt(count / (total + smoothing)))


STATISTICS = {
    "words": lambda metrics: math.log(metrics.n_words + 20),
    "word_length": lambda metrics: math.log(
        (metrics.word_chars + 25) / (metrics.n_words + 5)
    ),
    "line_length": lambda metrics: math.log(
        (metrics.n_words + 50) / (metrics.n_lines + 1)
    ),
    "symbols": lambda metrics: _share(metrics.n_symbols, metrics.word_chars, 10),
    "capitals": lambda metrics: _share(metrics.n_capitals, metrics.word_chars, 40),
    "digits": lambda metrics: _share(
        metrics.count(string.digits.encode()), metrics.word_chars, 400
    ),
    "stops": lambda metrics: _share(metrics.count(b".,;:"), metrics.word_chars, 40),
    "exclamations": lambda metrics: _share(
        metrics.count(b"!?"), metrics.word_chars, 10
    ),
    "reused_words": lambda metrics: _share(
        metrics.n_words - metrics.n_distinct_words, metrics.n_words, 2
    ),
    "echoes": lambda metrics: _share(metrics.n_echoes, metrics.n_words, 10),
    "repeated_passages": lambda metrics: _share(
        metrics.n_repeat_words, metrics.n_words, 100
    ),
    "repeated_lines": lambda metrics: _share(metrics.n_dup_lines, metrics.n_lines, 10),
}

_MIN_VARIANCE = 1e-6
_BYTES_PER_ID = 64


def document_statistics(text: Column | str = "text") -> Column:
    """Compute ``STATISTICS`` over the full text as a feature array. Values are finite even for null or empty text."""

    def compute_statistics(text_bytes: bytes) -> list[float]:
        metrics = TextMetrics(text_bytes)
        return [statistic(metrics) for statistic in STATISTICS.values()]

    return apply_text_udf(compute_statistics, "array<double>", text)


class Gaussian:
    """A multivariate normal distribution. The covariance is factored once, so a density needs one matrix product."""

    def __init__(self, mean: np.ndarray, covariance: np.ndarray):
        self.mean, self.covariance = mean, covariance
        cholesky = np.linalg.cholesky(covariance)
        self._whitening = np.linalg.inv(cholesky).T
        self._log_volume = np.log(np.diag(cholesky)).sum()

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return each row's log density up to a constant: -(squared Mahalanobis distance + log determinant) / 2."""
        return (
            -0.5 * np.square((points - self.mean) @ self._whitening).sum(axis=1)
            - self._log_volume
        )


@dataclass(frozen=True)
class QualityModel:
    """The feature distributions of good and bad documents, and the prior log odds that a document is good."""

    good: Gaussian
    bad: Gaussian
    prior_log_odds: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability that the document is good for each row of features."""
        log_odds = (
            self.good.log_density(features)
            - self.bad.log_density(features)
            + self.prior_log_odds
        )
        return np.exp(-np.logaddexp(0.0, -log_odds))

    def score(self, statistics: Column | str) -> Column:
        """Apply ``probability`` to a ``document_statistics`` column."""

        def quality_score(rows: pa.Array) -> pa.Array:
            return pa.array(
                self.probability(
                    rows.flatten().to_numpy().reshape(-1, len(self.good.mean))
                )
            )

        return arrow_udf(quality_score, "double")(statistics)


def _class_moments(examples: DataFrame, n_features: int) -> np.ndarray:
    """Sum the outer product of z with itself over each class, where z is the feature vector with a 1 prepended."""
    terms = ["1D", *(f"statistics[{index}]" for index in range(n_features))]
    rows, columns = np.triu_indices(n_features + 1)
    sums = ", ".join(
        f"sum({terms[row]} * {terms[column]})" for row, column in zip(rows, columns)
    )
    moments = np.zeros((2, n_features + 1, n_features + 1))
    for label, values in (
        examples.groupBy("quality").agg(expr(f"array({sums})")).collect()
    ):
        moments[label, rows, columns] = moments[label, columns, rows] = values
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / max(1.0, moments[0, 0])
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)


def fit_quality_model(
    features: DataFrame,
    labels: DataFrame,
    pooling: float = 0.05,
    shrinkage: float = 0.02,
) -> QualityModel:
    """Fit the model on all ``features`` rows (``doc_id``, ``statistics``) with a ``quality`` of 0 or 1 in ``labels``.

    Each class covariance is blended with the pooled covariance by ``pooling``, then shrunk toward the diagonal of
    overall variances by ``shrinkage``, so it is positive definite for any sample size. Spark aggregates the moments,
    and only two small matrices are collected to the driver.

    Null ids and other label values are ignored, labels are deduplicated, and a document with both labels counts toward
    both classes. If either class is empty, every document scores the smoothed prior, which is 0.5 with no examples.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    valid_labels = valid_labels.select("doc_id", col("quality").cast("int")).distinct()
    moments = _class_moments(
        lookup_join(
            features.select("doc_id", "statistics"), valid_labels, "doc_id", "inner"
        ),
        len(STATISTICS),
    )
    counts = moments[:, 0, 0]
    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled = np.tensordot(counts, covariances, 1) / max(1.0, counts.sum())
    variances = np.diag(_mean_and_covariance(moments.sum(axis=0))[1])

    def fit_gaussian(label: int) -> Gaussian:
        blended = (1 - pooling) * covariances[label] + pooling * pooled
        return Gaussian(
            means[label],
            (1 - shrinkage) * blended + np.diag(shrinkage * variances + _MIN_VARIANCE),
        )

    good = fit_gaussian(1)
    return QualityModel(
        good,
        fit_gaussian(0) if counts.all() else good,
        math.log((counts[1] + 1) / (counts[0] + 1)),
    )


def extract_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``statistics`` for each document, the narrow feature table used to fit a model."""
    return docs.select("doc_id", document_statistics().alias("statistics"))


def extract_training_features(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Run ``extract_features`` for training only, covering at least the documents in ``labels``.

    If the labels are small enough to broadcast, unlabeled documents are skipped. Otherwise all documents are processed,
    because filtering them would shuffle the text. The fitted model is the same either way.
    """
    if labels.count() * _BYTES_PER_ID <= get_broadcast_bytes(docs.sparkSession):
        docs = docs.join(broadcast(labels.select("doc_id")), "doc_id", "left_semi")
    return extract_features(docs)


def classify_quality(
    docs: DataFrame, model: QualityModel, statistics_column: str | None = None
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5), without a shuffle.

    The score depends only on the text, so identical texts get the same score. Null and empty texts are scored too.
    If ``statistics_column`` names a column of precomputed ``document_statistics``, the text is not read again.
    """
    scored = docs.withColumn(
        "score", model.score(statistics_column or document_statistics())
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
