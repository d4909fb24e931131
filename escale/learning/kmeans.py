"""MLlib k-means on all points for several values of k, keeping the best initialisation for each."""

import logging
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame

from escale.functions.literals import array
from escale.learning.points import FeatureLayout, repartition_deterministically
from escale.learning.space import FeatureSpace
from escale.schema import SEED
from escale.session import run_concurrently
from escale.sources.workspace import cached

MAX_ITERATIONS = 300

# A run has converged when no centroid moves more than this, in standardised units.
_TOLERANCE = 2e-3
# Approximate cap on the total points across concurrent runs, as each run holds its own copy.
_MAX_CONCURRENT_POINTS = 8_000_000
_MAX_CONCURRENT_STARTS = 8
_LOG = logging.getLogger(__name__)


def _fit_single_start(
    points: DataFrame, k: int, seed: int
) -> tuple[float, KMeansModel]:
    estimator = KMeans(
        k=k,
        seed=seed,
        featuresCol="vector",
        weightCol="weight",
        maxIter=MAX_ITERATIONS,
        tol=_TOLERANCE,
    )
    # MLlib decodes a cached DataFrame on every iteration, but persists the vectors of an uncached one.
    model = estimator.fit(points.select("weight", "vector"))
    summary = model.summary
    if summary.numIter == MAX_ITERATIONS:
        _LOG.warning("k-means with k=%d and seed %d has not settled", k, seed)
    # Round to nine significant digits so that equal-cost runs tie regardless of summation order.
    return float(f"{summary.trainingCost:.9g}"), model


def fit_segmentations(
    space: FeatureSpace, k_values: Iterable[int], n_starts: int = 10, seed: int = SEED
) -> dict[int, KMeansModel]:
    """Return the lowest-cost model without empty clusters per k, if any; ties go to the first run."""
    n_points = space.points.count()
    # Each iteration does little work per point, so use large partitions.
    ordered_df = repartition_deterministically(
        space.points, n_points, "draw", min_rows_per_task=40_000
    )
    best_models = {}
    with cached(
        space.layout.with_vector(ordered_df).select("vector", "weight")
    ) as points:
        runs = [
            (k, seed + i) for k in k_values if k <= n_points for i in range(n_starts)
        ]
        parallelism = min(
            _MAX_CONCURRENT_POINTS // (n_points + 1) + 1, _MAX_CONCURRENT_STARTS
        )
        fit_fns = (partial(_fit_single_start, points, *run) for run in runs)
        results = run_concurrently(points.sparkSession, *fit_fns, at_once=parallelism)
        for (k, _), (_, model) in sorted(
            zip(runs, results), key=lambda pair: pair[1][0]
        ):
            if k not in best_models and sum(map(bool, model.summary.clusterSizes)) == k:
                best_models[k] = model
    return dict(sorted(best_models.items()))


def with_segments(
    df: DataFrame, layout: FeatureLayout, models: Sequence[KMeansModel]
) -> DataFrame:
    """Add a `segments` array column with each row's nearest-centroid index in each model."""
    clustered_df = layout.with_vector(df)
    segment_cols = [f"_segment_{i}" for i in range(len(models))]
    for col_name, model in zip(segment_cols, models):
        clustered_df = model.transform(clustered_df).withColumnRenamed(
            "prediction", col_name
        )
    return clustered_df.selectExpr(*df.columns, f"{array(segment_cols)} AS segments")
