"""Document quality scoring with regularised quadratic discriminant analysis of text statistics.

Each class is a Gaussian over the transformed statistics. Its covariance is shrunk towards the
pooled covariance and towards a multiple of the identity (Friedman, 1989).
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from escale.llm.batches import (
    WHITESPACE_TO_SPACE,
    TEXT_BYTES,
    Words,
    to_list_array,
    count_bytes,
    with_arrow_columns,
)
from escale.operators.frames import aggregate

STATISTICS = (
    "length",
    "word_length",
    "word_variety",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "commonest_word",
    "stuttered_words",
    "repeated_windows",
)

_PUNCTUATION = ".,;:?'\"()-"
_SYMBOLS = "".join(sorted(set(string.punctuation) - set(_PUNCTUATION)))
# Smooth the ratios with a pseudocount of plain words so that short texts are not outliers.
_PRIOR_WORDS = 20
_PRIOR_WORD_BYTES = 5


def _compute_statistics(texts: pa.Array) -> dict:
    words = Words.of(texts, WHITESPACE_TO_SPACE)
    n_words = words.counts + _PRIOR_WORDS
    n_bytes = words.totals(words.ends - words.starts) + _PRIOR_WORDS * _PRIOR_WORD_BYTES
    doc_indices, _, occurrences = words.distinct()
    max_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_counts, doc_indices, occurrences)
    n_distinct = np.bincount(doc_indices, minlength=len(texts)) + _PRIOR_WORDS
    is_consecutive_repeat = (words.ids == np.roll(words.ids, -1)) & (words.n_left > 1)

    def arcsine_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(numerator / denominator))

    features = {
        "length": np.log(n_words),
        "word_length": np.log(n_bytes / n_words),
        "word_variety": np.log(n_distinct) / np.log(n_words),
        "capitals": arcsine_ratio(
            count_bytes(texts, string.ascii_uppercase.encode()), n_bytes
        ),
        "digits": arcsine_ratio(count_bytes(texts, string.digits.encode()), n_bytes),
        "punctuation": arcsine_ratio(
            count_bytes(texts, _PUNCTUATION.encode()), n_bytes
        ),
        "symbols": arcsine_ratio(count_bytes(texts, _SYMBOLS.encode()), n_bytes),
        "commonest_word": arcsine_ratio(max_word_counts, n_words),
        "stuttered_words": arcsine_ratio(words.totals(is_consecutive_repeat), n_words),
        "repeated_windows": arcsine_ratio(
            words.totals(words.in_repeated_window(5)), n_words
        ),
    }
    matrix = np.column_stack([features[name] for name in STATISTICS])
    return {
        "statistics": to_list_array(
            matrix.ravel(), np.arange(len(texts) + 1) * len(STATISTICS)
        )
    }


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add a `statistics` array computed over each full text, in `STATISTICS` order.

    Counts are log-transformed and ratios use the arcsine square root transform, which makes them
    roughly Gaussian. All values are finite, even for null or empty text.
    """
    return with_arrow_columns(
        docs, TEXT_BYTES, _compute_statistics, "statistics array<double>"
    )


@dataclass(frozen=True)
class Gaussian:
    """A class distribution. `whitening` is its covariance's precomputed inverse Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, prior: float, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        """Build a Gaussian by factorising `covariance`, which must be positive definite."""
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant shared by all classes."""
        squared_mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return self.log_weight - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Fitted class distributions for poor (label 0) and good (label 1) documents."""

    poor: Gaussian
    good: Gaussian

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of good quality for each row of statistics."""
        log_odds = self.good.log_density(features) - self.poor.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def with_score(self, df: DataFrame) -> DataFrame:
        """Add a `score` between 0 and 1, computed from the `statistics` column."""

        def score_batch(statistics: pa.Array) -> dict:
            features = statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))
            return {"score": self.probabilities(features)}

        return with_arrow_columns(df, "statistics", score_batch, "score double")


def _class_moments(examples: DataFrame, label_col: str) -> dict[int, tuple]:
    """Compute the count, mean and covariance of each class in a single aggregation."""
    dimensions = range(len(STATISTICS))
    upper_indices = np.triu_indices(len(STATISTICS))
    means = ", ".join(f"avg(x[{i}])" for i in dimensions)
    products = ", ".join(f"sum(x[{i}] * x[{j}])" for i, j in zip(*upper_indices))
    labelled = examples.selectExpr(f"int({label_col}) AS y", "statistics AS x").filter(
        "y IN (0, 1)"
    )
    class_stats = aggregate(
        labelled,
        ["y"],
        n="count(*)",
        mean=f"array({means})",
        products=f"array({products})",
    )
    moments = {}
    for row in class_stats.collect():
        second_moment = np.zeros((len(STATISTICS), len(STATISTICS)))
        second_moment[upper_indices] = second_moment.T[upper_indices] = np.divide(
            row.products, row.n
        )
        moments[row.y] = (
            row.n,
            np.array(row.mean),
            second_moment - np.outer(row.mean, row.mean),
        )
    return moments


def fit(
    examples: DataFrame,
    label_col: str = "quality",
    pooling: float = 0.5,
    ridge: float = 0.1,
) -> QualityModel:
    """Fit the model on all rows with `statistics` and a label of 0 or 1, including duplicates.

    `pooling` is the shrinkage weight of the pooled covariance. `ridge` is the weight of the
    identity, in units of pooled standard deviations. If either class has no examples, every score
    is the smoothed fraction of good examples (0.5 for empty input).
    """
    if not (0 <= pooling <= 1 and 0 < ridge <= 1):
        raise ValueError("pooling must be from 0 to 1, and ridge above 0 and at most 1")
    moments = _class_moments(examples, label_col)
    class_counts = np.array([moments[y][0] if y in moments else 0 for y in (0, 1)])
    priors = (class_counts + 1) / (class_counts.sum() + 2)
    if len(moments) < 2:
        zero_mean = np.zeros(len(STATISTICS))
        identity = np.eye(len(STATISTICS))
        return QualityModel(
            *(Gaussian.of(prior, zero_mean, identity) for prior in priors)
        )

    pooled_cov = (
        sum(n * covariance for n, _, covariance in moments.values())
        / class_counts.sum()
    )
    variances = np.maximum(np.diag(pooled_cov), 1e-6)

    def shrink_covariance(covariance: np.ndarray) -> np.ndarray:
        blended_cov = (1 - pooling) * covariance + pooling * pooled_cov
        mean_variance = max(np.mean(np.diag(blended_cov) / variances), 1e-3)
        return (1 - ridge) * blended_cov + ridge * mean_variance * np.diag(variances)

    return QualityModel(
        *(
            Gaussian.of(priors[y], moments[y][1], shrink_covariance(moments[y][2]))
            for y in (0, 1)
        )
    )
