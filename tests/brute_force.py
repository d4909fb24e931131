"""Single-machine reference implementations used to verify the distributed ML code."""

import math

import numpy as np
import pandas as pd

from escale.operators.features import PRE_TRIP


def encode_features(
    train_df: pd.DataFrame, df: pd.DataFrame, replace_outliers: bool = True
) -> pd.DataFrame:
    """Encode the pre-trip features of `df`, with all preprocessing fitted on `train_df`."""
    columns = {}
    for name in PRE_TRIP.continuous:
        median = train_df[name].median()
        q1, q3 = train_df[name].fillna(median).quantile([0.25, 0.75])
        margin = 1.5 * (q3 - q1) if replace_outliers else np.inf
        train_values, values = (
            frame[name].where(frame[name].between(q1 - margin, q3 + margin), median)
            for frame in (train_df, df)
        )
        columns[name] = (values - train_values.mean()) / (train_values.std(ddof=0) or 1)
    for name in PRE_TRIP.flags:
        train_values, values = (
            frame[name].fillna(train_df[name].mode()[0]) for frame in (train_df, df)
        )
        standardised = (values - train_values.mean()) / train_values.std(ddof=0)
        columns[name] = values if replace_outliers else standardised
    for name in PRE_TRIP.text:
        values = df[name].fillna(train_df[name].mode()[0])
        columns |= {
            f"{name}={category}": values == category
            for category in sorted(train_df[name].dropna().unique())
        }
    return pd.DataFrame(columns).astype(float)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def logistic_objective(
    design: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> float:
    """Compute class-balanced log loss plus an L2 penalty. Column 0 of `design` is the intercept."""
    sample_weights = (len(labels) / (3 * np.bincount(labels)))[labels]
    losses = -np.log(softmax(design @ weights)[np.arange(len(labels)), labels])
    return sample_weights @ losses + np.square(weights[1:]).sum() / 2


def fit_logistic_weights(design: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Minimise `logistic_objective` iteratively, using a fixed upper bound on its Hessian."""
    sample_weights = (len(labels) / (3 * np.bincount(labels)))[labels, None]
    penalty_matrix = np.diag(np.arange(design.shape[1]) > 0).astype(float)
    inverse_hessian_bound = np.linalg.inv(
        design.T @ (sample_weights * design) / 2 + penalty_matrix
    )
    weights = np.zeros((design.shape[1], 3))
    for _ in range(500):
        residuals = sample_weights * (softmax(design @ weights) - np.eye(3)[labels])
        weights -= inverse_hessian_bound @ (
            design.T @ residuals + penalty_matrix @ weights
        )
    return weights


def silhouettes(points: np.ndarray, cluster_labels: np.ndarray) -> np.ndarray:
    """Compute each point's exact silhouette coefficient from all pairwise Euclidean distances."""
    sq_norms = np.square(points).sum(axis=1)
    distances = np.sqrt(
        np.maximum(sq_norms[:, None] + sq_norms - 2 * points @ points.T, 0)
    )
    membership = cluster_labels[:, None] == np.unique(cluster_labels)
    distance_sums = distances @ membership
    cluster_sizes = membership.sum(axis=0)
    own_size = membership @ cluster_sizes
    intra_dist = distance_sums[membership] / np.maximum(own_size - 1, 1)
    inter_dist = np.where(membership, np.inf, distance_sums / cluster_sizes).min(axis=1)
    return np.where(
        own_size > 1, (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist), 0
    )


def metrics(confusion: list[int]) -> dict[str, float]:
    """Compute accuracy, balanced accuracy and macro F1 from a flattened confusion matrix."""
    matrix = np.reshape(confusion, (math.isqrt(len(confusion)), -1))
    correct = np.diag(matrix)
    actual = matrix.sum(axis=1)
    predicted = matrix.sum(axis=0)
    is_present = actual + predicted > 0
    return {
        "accuracy": correct.sum() / matrix.sum(),
        "balanced_accuracy": np.mean(correct[actual > 0] / actual[actual > 0]),
        "macro_f1": np.mean(2 * correct[is_present] / (actual + predicted)[is_present]),
    }
