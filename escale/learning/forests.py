"""Random forest training with MLlib."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorSlicer

from escale.learning.examples import Examples
from escale.learning.trees import (
    DISABLED_OUTPUT_COLS,
    Cut,
    Forest,
    ForestSplits,
    extract_nodes,
)
from escale.schema import SEED
from escale.session import ConcurrentRowLimiter, run_concurrently

# MLlib's maximum supported tree depth, used when no depth limit is set.
MAX_TREE_DEPTH = 30
# Per-task memory budget for split statistics; MLlib takes extra passes if a level exceeds it.
_STATISTICS_MB = 32
_MAX_CONCURRENT_FITS = 3
# A running fit uses at least 1 KB per row, so fits above this row count run sequentially.
MAX_ROWS_FOR_CONCURRENT_FIT = 250_000
# Above this, one forest saturates the executors, and other learners would evict its cached rows.
MAX_ROWS_BESIDE_OTHERS = 4_000_000
# Shared budget, since all folds and targets of an experiment fit forests on the same executors.
_CONCURRENT_FIT_ROW_BUDGET = ConcurrentRowLimiter(4_000_000)


@dataclass(frozen=True)
class RandomForest:
    """Random forest hyperparameters. `max_features` is 'sqrt', 'log2' or 'all'."""

    n_estimators: int
    max_depth: int | None
    min_samples_leaf: int = 1
    min_samples_split: int = 2
    max_features: str = "sqrt"
    balanced: bool = True
    seed: int = SEED

    @property
    def limits(self) -> tuple[int, int, int]:
        """The number of trees, maximum depth and minimum rows required to split a node."""
        min_split_rows = max(self.min_samples_split, 2 * self.min_samples_leaf)
        return self.n_estimators, self.max_depth or MAX_TREE_DEPTH, min_split_rows

    def n_tried(self, n_features: int) -> int:
        """Return the number of candidate features per node, out of `n_features`."""
        subset_size_fn = {"sqrt": math.sqrt, "log2": math.log2, "all": int}[
            self.max_features
        ]
        return max(1, int(subset_size_fn(n_features)))


def fit_forests(examples: Examples, forests: Sequence[RandomForest]) -> list[Forest]:
    """Fit several forests; those that differ only in their `limits` share one fit.

    Bootstrap sampling follows each row's `draw`, so results do not depend on input partitioning
    or row order.
    """
    if not forests:
        return []
    families: dict[RandomForest, list[RandomForest]] = {}
    for config in forests:
        family_key = replace(
            config, n_estimators=0, max_depth=None, min_samples_split=0
        )
        families.setdefault(family_key, []).append(config)
    n_rows = sum(examples.class_sizes)
    parallelism = _MAX_CONCURRENT_FITS if n_rows <= MAX_ROWS_FOR_CONCURRENT_FIT else 1
    with _CONCURRENT_FIT_ROW_BUDGET.holding(n_rows):
        fit_family = partial(
            _fit_family, replace(examples, rows=examples.vectors), examples.n_set()
        )
        fit_fns = (partial(fit_family, family) for family in families.values())
        results = run_concurrently(
            examples.rows.sparkSession, *fit_fns, at_once=parallelism
        )
    models_by_config = {
        config: forest for family in results for config, forest in family.items()
    }
    return [models_by_config[config] for config in forests]


def _fit_family(
    examples: Examples, n_set: np.ndarray, family: Sequence[RandomForest]
) -> dict[RandomForest, Forest]:
    """Fit the largest forest of a family and derive the others by truncating it.

    MLlib has no `min_samples_split`, so nodes below that size are pruned to leaves after training.
    """
    spark = examples.rows.sparkSession
    layout = examples.layout
    base_config, (n_trees, depth, _) = family[0], map(
        max, zip(*(config.limits for config in family))
    )
    # Categories rarer than the minimum leaf size cannot be split on, but widen every row in MLlib.
    usable_indices = np.flatnonzero(n_set >= base_config.min_samples_leaf).tolist() or [
        0
    ]
    slicer = VectorSlicer(inputCol="vector", outputCol="usable", indices=usable_indices)
    feature_stages = [slicer] if len(usable_indices) < layout.width / 2 else []
    features_col, n_features = (
        ("usable", len(usable_indices)) if feature_stages else ("vector", layout.width)
    )
    full_model = RandomForestClassifier(
        featuresCol=features_col,
        weightCol="weight",
        leafCol="leaves",
        numTrees=n_trees,
        maxDepth=depth,
        minInstancesPerNode=base_config.min_samples_leaf,
        featureSubsetStrategy=str(min(base_config.n_tried(layout.width), n_features)),
        maxMemoryInMB=_STATISTICS_MB,
        seed=base_config.seed,
        **DISABLED_OUTPUT_COLS,
    ).fit(
        PipelineModel(feature_stages).transform(
            examples.weighted_vectors(base_config.balanced)
        )
    )

    pipeline = PipelineModel([*feature_stages, full_model])

    @cache
    def get_nodes() -> pa.Table:
        return extract_nodes(spark, full_model)

    @cache
    def get_splits() -> ForestSplits:
        return ForestSplits(
            get_nodes(),
            layout,
            np.array(usable_indices) if feature_stages else np.arange(n_features),
        )

    forests_by_votes: dict[tuple[int, bytes], Forest] = {}

    @cache
    def build_forest(*limits: int) -> Forest:
        if limits == (n_trees, depth, 2 * base_config.min_samples_leaf):
            return Forest(layout, pipeline)
        truncation = Cut.of(get_nodes(), *limits)
        # Deduplicate forests whose limits prune the same nodes, so each is scored only once.
        votes_key = len(truncation.first_leaves), truncation.votes.tobytes()
        return forests_by_votes.setdefault(
            votes_key, Forest(layout, pipeline, truncation, get_splits())
        )

    return {config: build_forest(*config.limits) for config in family}
