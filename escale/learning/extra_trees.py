"""Extremely randomised trees (Geurts et al., 2006), which MLlib lacks, trained with aggregations.

Each level takes two passes, shared by all trees. The first computes the range of each candidate
feature per node and samples a threshold from it. The second counts the classes on both sides, and
the executors choose each node's best split. Tasks pre-aggregate blocks of rows, so rows are not
duplicated per tree and candidate split. The result is a standard MLlib forest.
"""

import math
import random
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row

from escale.functions.literals import array, literal
from escale.learning.examples import Examples
from escale.learning.points import FeatureLayout
from escale.learning.trees import NODES_SCHEMA, Forest, build_model_from_nodes
from escale.operators.frames import aggregate
from escale.schema import SEED
from escale.sources.tables import literal_table

# Arrow batches are combined into blocks to amortise the per-node overhead over more rows.
_BATCHES_PER_BLOCK = 10
_MAX_CACHED_COLUMNS = 256

# The (feature index, threshold, is_left) of each split on the path from the root to a node.
_Path = tuple[tuple[int, float, bool], ...]


@dataclass
class _Node:
    """A tree node. Values <= `threshold` go to the node at index `left`, the rest to `left + 1`."""

    tree: int
    counts: list[int]
    coordinate: int = 0
    threshold: float = 0.0
    left: int | None = None
    is_open: bool = True
    path: _Path = ()

    def child(self, counts: list[int], is_left: bool) -> "_Node":
        return _Node(
            self.tree,
            counts,
            path=(*self.path, (self.coordinate, self.threshold, is_left)),
        )


@dataclass(frozen=True)
class _TreeLevel:
    """Open nodes by index. Each block yields one partial aggregate per node and candidate split."""

    layout: FeatureLayout
    paths: dict[int, _Path]
    tried: list[list[int]]

    def ranges(self, rows: DataFrame) -> DataFrame:
        """Compute the per-block minimum (`low`) and maximum (`high`) of each candidate feature."""

        def compute_ranges(block: pa.Table) -> Iterator[tuple]:
            for node_idx, node_mask, columns in self._members(block):
                row_indices = np.flatnonzero(node_mask)
                for split_idx, column in enumerate(columns):
                    values = column.take(row_indices)
                    yield node_idx, split_idx, float(values.min()), float(values.max())

        return self._by_block(rows, compute_ranges, "double")

    def sides(
        self, rows: DataFrame, thresholds: list[list[float]], n_classes: int
    ) -> DataFrame:
        """Compute per-block class counts left (`low`) and right (`high`) of each candidate split."""

        def compute_split_counts(block: pa.Table) -> Iterator[tuple]:
            sorted_block = block.sort_by("label")
            bounds = np.searchsorted(
                sorted_block["label"].to_numpy(), range(n_classes + 1)
            ).tolist()

            def count_by_class(mask: np.ndarray) -> list[int]:
                return [
                    np.count_nonzero(mask[start:end]) for start, end in pairwise(bounds)
                ]

            for node_idx, node_mask, columns in self._members(sorted_block):
                for split_idx, column in enumerate(columns):
                    left_mask = node_mask & _left_split_mask(
                        column, thresholds[node_idx][split_idx]
                    )
                    yield node_idx, split_idx, count_by_class(
                        left_mask
                    ), count_by_class(node_mask ^ left_mask)

        return self._by_block(rows, compute_split_counts, "array<bigint>")

    def _members(
        self, block: pa.Table
    ) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
        """Yield the index, row mask and candidate columns of each open node with rows in the block."""
        points = self.layout.read(block)
        numeric = points.numeric.T.copy()
        active = points.active.T.copy()

        @lru_cache(_MAX_CACHED_COLUMNS)
        def get_column(feature_idx: int) -> np.ndarray:
            is_numeric = feature_idx < len(numeric)
            return (
                numeric[feature_idx]
                if is_numeric
                else (active == feature_idx).any(axis=0)
            )

        for node_idx, path in self.paths.items():
            node_mask = np.ones(len(points), bool)
            for feature_idx, threshold, is_left in path:
                left_mask = _left_split_mask(get_column(feature_idx), threshold)
                node_mask &= left_mask if is_left else ~left_mask
            if node_mask.any():
                yield node_idx, node_mask, [
                    get_column(feature_idx) for feature_idx in self.tried[node_idx]
                ]

    def _by_block(
        self,
        rows: DataFrame,
        aggregate_fn: Callable[[pa.Table], Iterator[tuple]],
        kind: str,
    ) -> DataFrame:
        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            while block := list(islice(batches, _BATCHES_PER_BLOCK)):
                if columns := list(zip(*aggregate_fn(pa.Table.from_batches(block)))):
                    yield pa.record_batch(
                        columns, names=["node", "attempt", "low", "high"]
                    )

        schema = f"node bigint, attempt bigint, low {kind}, high {kind}"
        return rows.select("label", *self.layout.columns).mapInArrow(
            process_partition, schema
        )


def _left_split_mask(column: np.ndarray, threshold: float) -> np.ndarray:
    # Comparing a boolean one-hot column with a number would first cast it to doubles.
    return (
        ~column if column.dtype == bool and 0 <= threshold < 1 else column <= threshold
    )


@dataclass(frozen=True)
class ExtraTrees:
    """Trains each tree on all rows; nodes try one random split on each of sqrt(n) features."""

    n_estimators: int
    max_depth: int
    min_samples_leaf: int = 1
    balanced: bool = True
    seed: int = SEED

    def fit(self, examples: Examples) -> Forest:
        """Fit a classifier to the training examples."""
        layout = examples.layout
        weights = examples.class_weights(self.balanced)
        rng = random.Random(self.seed)
        n_candidates = math.isqrt(layout.width)
        nodes = [_Node(tree, examples.class_sizes) for tree in range(self.n_estimators)]
        for _ in range(self.max_depth):
            candidates = [rng.sample(range(layout.width), n_candidates) for _ in nodes]
            level = _TreeLevel(
                layout,
                {i: node.path for i, node in enumerate(nodes) if node.is_open},
                candidates,
            )
            ranges_df = aggregate(
                level.ranges(examples.rows),
                ["node", "attempt"],
                low="min(low)",
                high="max(high)",
            )
            thresholds = [[0.0] * n_candidates for _ in nodes]
            for node_idx, split_idx, low, high in sorted(ranges_df.collect()):
                thresholds[node_idx][split_idx] = rng.uniform(low, high)
                # If all its candidate features are constant, a node resamples in the next iteration.
                nodes[node_idx].is_open &= low == high
            partial_counts_df = level.sides(examples.rows, thresholds, len(weights))
            for node_idx, (
                _,
                split_idx,
                left_counts,
                right_counts,
            ) in self._best_splits(partial_counts_df, weights):
                node = nodes[node_idx]
                node.coordinate, node.threshold = (
                    candidates[node_idx][split_idx],
                    thresholds[node_idx][split_idx],
                )
                node.left = len(nodes)
                nodes += [
                    node.child(left_counts, is_left=True),
                    node.child(right_counts, is_left=False),
                ]
        nodes_df = literal_table(
            examples.rows.sparkSession, _to_mllib_nodes(nodes, weights), NODES_SCHEMA
        )
        model = build_model_from_nodes(
            nodes_df.coalesce(1), self.n_estimators, layout.width, len(weights)
        )
        return Forest(layout, PipelineModel([model]))

    def _best_splits(
        self, partial_counts_df: DataFrame, weights: np.ndarray
    ) -> list[Row]:
        """Return the valid split with the lowest weighted Gini impurity for each impure node."""
        classes = range(len(weights))
        split_counts_df = aggregate(
            partial_counts_df,
            ["node", "attempt"],
            **{
                side: array(f"sum({side}[{k}])" for k in classes)
                for side in ("low", "high")
            },
        )

        def count_expr(side: str) -> str:
            return " + ".join(f"{side}[{k}]" for k in classes)

        def purity_expr(side: str) -> str:
            terms = [f"{side}[{k}] * {literal(weights[k])}" for k in classes]
            return f"try_divide({' + '.join(f'pow({t}, 2)' for t in terms)}, {' + '.join(terms)})"

        n_classes = " + ".join(f"int(low[{k}] + high[{k}] > 0)" for k in classes)
        valid_splits_df = split_counts_df.filter(
            f"least({count_expr('low')}, {count_expr('high')}) >= {self.min_samples_leaf} AND {n_classes} > 1"
        )
        best_expr = f"max(struct({purity_expr('low')} + {purity_expr('high')}, attempt, low, high))"
        return sorted(aggregate(valid_splits_df, ["node"], best=best_expr).collect())


def _to_mllib_nodes(nodes: list[_Node], weights: np.ndarray) -> list[dict]:
    """Convert nodes to MLlib's persistence format, assigning node IDs per tree."""
    tree_sizes = dict.fromkeys((node.tree for node in nodes), 0)
    node_ids = []
    for node in nodes:
        node_ids.append(tree_sizes[node.tree])
        tree_sizes[node.tree] += 1

    def to_node_data(node: _Node, node_id: int) -> dict:
        weighted_counts = weights * node.counts
        left_id, right_id = (
            (-1, -1) if node.left is None else node_ids[node.left : node.left + 2]
        )
        return {
            "id": node_id,
            "prediction": float(weighted_counts.argmax()),
            "impurity": 1 - np.square(weighted_counts / weighted_counts.sum()).sum(),
            "impurityStats": weighted_counts,
            "rawCount": sum(node.counts),
            "gain": 0.0,
            "leftChild": left_id,
            "rightChild": right_id,
            "split": {
                "featureIndex": node.coordinate,
                "leftCategoriesOrThreshold": [node.threshold],
                "numCategories": -1,
            },
        }

    return [
        {"treeID": n.tree, "nodeData": to_node_data(n, node_id)}
        for n, node_id in zip(nodes, node_ids)
    ]
