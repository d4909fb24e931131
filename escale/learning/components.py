"""Principal component analysis (PCA) of the segmentation feature space."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.stat import Summarizer

from escale.functions.literals import literal
from escale.learning.points import FeatureLayout, sum_over_batches
from escale.learning.space import FeatureSpace
from escale.schema import SEED
from escale.session import run_concurrently
from escale.sources.workspace import checkpoint

# MLlib builds the full covariance matrix, which is quadratic in the number of features.
MAX_DENSE_WIDTH = 1000
_SUBSPACE_SIZE = 32
_MAX_PASSES = 1_000


def principal_axes(space: FeatureSpace, n_axes: int = 2) -> list[str]:
    """Return expressions that project a mean-centred point onto the top principal components.

    Each component's sign is chosen so that its largest-magnitude loading is positive.
    """
    layout = space.layout
    if layout.width < n_axes:
        raise ValueError(f"the trips have fewer than {n_axes} coordinates")
    solver = (
        _pca_by_covariance
        if layout.width <= MAX_DENSE_WIDTH
        else _pca_by_subspace_iteration
    )
    mean, components = solver(space, n_axes)
    signed_axes = [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in components.T]
    return [
        f"{layout.projection(axis)} - {literal(mean @ axis)}" for axis in signed_axes
    ]


def _pca_by_covariance(
    space: FeatureSpace, n_axes: int
) -> tuple[np.ndarray, np.ndarray]:
    vectors_df = checkpoint(space.layout.with_vector(space.prepared).select("vector"))
    pca_model, [mean] = run_concurrently(
        vectors_df.sparkSession,
        lambda: PCA(k=n_axes, inputCol="vector").fit(vectors_df),
        vectors_df.select(Summarizer.mean(vectors_df.vector)).first,
    )
    return mean.toArray(), pca_model.pc.toArray()


def _pca_by_subspace_iteration(
    space: FeatureSpace, n_axes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Multiply a small basis by the covariance matrix, once per data pass, until convergence."""
    cov_product = np.random.default_rng(SEED).normal(
        size=(space.layout.width, _SUBSPACE_SIZE)
    )
    for _ in range(_MAX_PASSES):
        basis = np.linalg.qr(cov_product).Q
        sums = sum_over_batches(
            space.points, partial(_projected_sums, space.layout, basis)
        )
        mean = sums[:, -1] / space.n_trips
        cov_product = sums[:, :-1] / space.n_trips - np.outer(mean, mean @ basis)
        eigvals, eigvecs = np.linalg.eigh(basis.T @ cov_product)
        top_eigvecs = eigvecs[:, ::-1][:, :n_axes]
        if (
            np.abs(
                cov_product @ top_eigvecs - basis @ top_eigvecs * eigvals[::-1][:n_axes]
            ).max()
            < 1e-11
        ):
            return mean, basis @ top_eigvecs
    raise ValueError(f"the principal axes have not settled after {_MAX_PASSES} passes")


def _projected_sums(
    layout: FeatureLayout, basis: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    """Return the batch's weighted `X.T @ X @ basis`, plus a last column of weighted feature sums."""
    points = layout.read(batch)
    weights = batch["weight"].to_numpy()[:, None]
    return points.weighted_sums(np.hstack([weights * points.dot(basis), weights]))
