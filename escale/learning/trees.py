"""Fitted forests. All are MLlib models, including those truncated or trained outside MLlib."""

import json
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.types import ArrayType, DoubleType

from escale.learning.points import FeatureLayout, Points
from escale.sources import storage
from escale.sources.documents import read_document, write_document
from escale.sources.tables import literal_table
from escale.sources.workspace import run_folder

# Schema of MLlib's saved tree nodes. Children follow their parent; a leaf's child ids are -1.
NODES_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint,
    gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""

# Only the probability column is needed.
DISABLED_OUTPUT_COLS = {"rawPredictionCol": "", "predictionCol": ""}


@dataclass(frozen=True, eq=False)
class Cut:
    """A truncation of a fitted forest: pruned leaves use the prediction of their cutoff ancestor.

    `votes` holds the class probabilities of all leaves, and `first_leaves` holds the offset of each
    retained tree's first leaf in `votes`.
    """

    votes: np.ndarray
    first_leaves: np.ndarray

    @classmethod
    def of(
        cls, nodes: pa.Table, n_trees: int, max_depth: int, min_split_rows: int
    ) -> "Cut":
        """Keep the first `n_trees`, pruning at `max_depth` and at nodes below `min_split_rows`."""
        ids, left, right, n_rows = (
            nodes[name].to_numpy()
            for name in ("id", "leftChild", "rightChild", "rawCount")
        )
        roots = np.flatnonzero(ids == 0)
        leaves = np.flatnonzero(left < 0)
        effective_node = np.arange(len(ids))
        frontier, depth = roots, 0
        while (parents := frontier[left[frontier] >= 0]).size:
            children = (
                parents - ids[parents] + np.array([left[parents], right[parents]])
            )
            should_prune = (n_rows[parents] < min_split_rows) | (depth >= max_depth)
            effective_node[children[:, should_prune]] = effective_node[
                parents[should_prune]
            ]
            frontier, depth = children.ravel(), depth + 1
        class_weights = (
            pc.list_flatten(nodes["impurityStats"]).to_numpy().reshape(len(ids), -1)
        )
        votes = class_weights[effective_node[leaves]]
        totals = votes.sum(axis=1, keepdims=True)
        return cls(
            votes / np.where(totals > 0, totals, 1),
            np.searchsorted(leaves, roots[:n_trees]),
        )

    def probabilities(self, leaf_indices: pa.Array) -> pa.Array:
        """Return the mean class probabilities for each point's list of leaf indices."""
        means = self.mean_votes(
            leaf_indices.flatten().to_numpy().reshape(len(leaf_indices), -1).T
        )
        return pa.ListArray.from_arrays(
            range(0, means.size + 1, means.shape[1]), means.ravel()
        )

    def mean_votes(self, leaf_indices: np.ndarray) -> np.ndarray:
        """Return the mean class probabilities for leaf indices of shape (n_trees, n_points)."""
        sums = np.zeros((leaf_indices.shape[1], self.votes.shape[1]))
        # Accumulate one tree at a time to keep the sums in the CPU cache.
        for leaf_offset, tree_leaves in zip(self.first_leaves, leaf_indices):
            sums += self.votes[leaf_offset:].take(tree_leaves.astype(np.intp), axis=0)
        return sums / len(self.first_leaves)


class ForestSplits:
    """The splits of a fitted forest, stored for vectorised traversal over a batch of points."""

    def __init__(
        self, nodes: pa.Table, layout: FeatureLayout, vector_indices: np.ndarray
    ):
        """`vector_indices` maps each of the forest's training features to its index in a point."""
        ids, left, right = (
            nodes[name].to_numpy() for name in ("id", "leftChild", "rightChild")
        )
        node_indices = np.arange(len(ids))
        self._is_split = left >= 0
        self._roots = node_indices[ids == 0]
        root_offsets = node_indices - ids
        # A leaf is its own child, so points that reach one stay there while others descend.
        self._children = np.where(
            self._is_split, root_offsets + [left, right], node_indices
        ).T.ravel()
        n_leaves_before = np.cumsum(~self._is_split) - ~self._is_split
        self._leaf_numbers = (n_leaves_before - n_leaves_before[root_offsets]).astype(
            np.int32
        )

        features, thresholds, _ = nodes["split"].filter(self._is_split).flatten()
        split_dims = vector_indices[features.to_numpy()]
        n_numeric = len(layout.numeric)
        column_ends = np.cumsum([1] * n_numeric + list(layout.slots.values()))
        self._column = np.zeros(len(ids), np.intp)
        self._column[self._is_split] = np.searchsorted(
            column_ends, split_dims, side="right"
        )
        # A point goes right if its value is in (_above, _up_to]: over a threshold, or one slot.
        self._above, self._up_to = np.zeros((2, len(ids)))
        is_slot = split_dims >= n_numeric
        self._above[self._is_split] = np.where(
            is_slot, split_dims - 1, pc.list_flatten(thresholds)
        )
        self._up_to[self._is_split] = np.where(is_slot, split_dims, np.inf)

    def leaves(self, points: Points) -> np.ndarray:
        """Return the MLlib leaf index for each tree (rows) and each point (columns)."""
        feature_matrix = np.hstack([points.numeric, points.active])
        row_offsets = np.arange(len(points)) * feature_matrix.shape[1]
        leaf_indices = []
        for root in self._roots:
            current_nodes = np.array([root])
            while self._is_split.take(current_nodes).any():
                values = feature_matrix.take(
                    row_offsets + self._column.take(current_nodes)
                )
                is_right = (values > self._above.take(current_nodes)) & (
                    values <= self._up_to.take(current_nodes)
                )
                current_nodes = self._children.take(2 * current_nodes + is_right)
            leaf_indices.append(
                np.broadcast_to(self._leaf_numbers.take(current_nodes), len(points))
            )
        return np.array(leaf_indices)


@dataclass(frozen=True, eq=False)
class Forest:
    """A pipeline that maps feature vectors to class probabilities averaged over its trees."""

    layout: FeatureLayout
    pipeline: PipelineModel
    cut: Cut | None = None
    splits: ForestSplits | None = None

    def with_probabilities(self, prepared_df: DataFrame, output_col: str) -> DataFrame:
        """Add class probabilities as an array column; truncations of a forest share a traversal."""
        if self.cut is None:
            return self._with_output(prepared_df, "probability", output_col)
        leaves_col = f"_leaves_{self.pipeline.uid}"
        if leaves_col not in prepared_df.columns:
            prepared_df = self._with_output(prepared_df, "leaves", leaves_col)
        cut = self.cut

        def predict_probabilities(leaf_indices: pa.Array) -> pa.Array:
            return cut.probabilities(leaf_indices)

        return prepared_df.withColumn(
            output_col,
            arrow_udf(predict_probabilities, ArrayType(DoubleType()))(leaves_col),
        )

    def _with_output(
        self, prepared_df: DataFrame, vector_col: str, output_col: str
    ) -> DataFrame:
        scored_df = self.pipeline.transform(self.layout.with_vector(prepared_df))
        return scored_df.select(
            *prepared_df.columns, vector_to_array(vector_col).alias(output_col)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the classifier to a model folder."""
        self.pipeline.write().session(spark).save(f"{folder}/forest")
        cut_state = self.cut and {
            name: values.tolist() for name, values in vars(self.cut).items()
        }
        write_document(spark, f"{folder}/forest.json", {"cut": cut_state})

    @classmethod
    def load(cls, spark: SparkSession, folder: str, layout: FeatureLayout) -> "Forest":
        """Load the classifier from a model folder."""
        cut_state = read_document(spark, f"{folder}/forest.json")["cut"]
        cut = cut_state and Cut(
            **{name: np.array(values) for name, values in cut_state.items()}
        )
        return cls(
            layout, PipelineModel.read().session(spark).load(f"{folder}/forest"), cut
        )


def with_truncated_forest_predictions(
    prepared_df: DataFrame, layout: FeatureLayout, forests: Mapping[str, Forest]
) -> DataFrame:
    """Add a predicted class column named after each truncated forest; ties go to the lowest class.

    All forests are scored in one UDF call per batch, with one traversal per distinct `splits`.
    """
    if not forests:
        return prepared_df
    names, cuts_by_splits = list(forests), {}
    for name, forest in forests.items():
        cuts_by_splits.setdefault(forest.splits, {})[name] = forest.cut

    def predict(rows: pa.Array) -> pa.Array:
        points = layout.read(pa.RecordBatch.from_struct_array(rows))
        predictions = {}
        for splits, cuts in cuts_by_splits.items():
            leaf_indices = splits.leaves(points)
            for name, cut in cuts.items():
                predictions[name] = (
                    cut.mean_votes(leaf_indices).argmax(axis=1).astype(np.int32)
                )
        return pa.StructArray.from_arrays([predictions[name] for name in names], names)

    schema = ", ".join(f"{name} int" for name in names)
    predictions_col = arrow_udf(predict, schema)(struct(*layout.columns))
    return prepared_df.withColumn("_classes", predictions_col).select(
        *prepared_df.columns, "_classes.*"
    )


def extract_nodes(
    spark: SparkSession, model: RandomForestClassificationModel
) -> pa.Table:
    """Return a model's nodes sorted by tree and id, with `NODES_SCHEMA` fields as columns."""
    folder = run_folder(spark, "forests")
    model.write().session(spark).save(folder)
    nodes_df = (
        spark.read.schema(NODES_SCHEMA)
        .parquet(f"{folder}/data")
        .select("treeID", "nodeData.*")
    )
    return nodes_df.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])


def build_model_from_nodes(
    nodes_df: DataFrame, n_trees: int, n_features: int, n_classes: int
) -> RandomForestClassificationModel:
    """Build an MLlib model from `NODES_SCHEMA` rows, with `vector` as its features column."""
    spark = nodes_df.sparkSession
    folder = run_folder(nodes_df.sparkSession, "forests")

    def build_metadata(class_name: str, params: dict, **sizes: int) -> str:
        identity = {
            "class": f"org.apache.spark.ml.classification.{class_name}",
            "uid": class_name,
        }
        provenance = {"timestamp": 0, "sparkVersion": spark.version}
        return json.dumps(
            identity | provenance | sizes | {"paramMap": params, "defaultParamMap": {}}
        )

    tree_template = {
        "metadata": build_metadata("DecisionTreeClassificationModel", {}),
        "weights": 1.0,
    }
    tree_rows = (tree_template | {"treeID": tree_id} for tree_id in range(n_trees))
    trees_df = literal_table(
        spark, tree_rows, "treeID int, metadata string, weights double"
    )
    trees_df.coalesce(1).write.parquet(f"{folder}/treesMetadata")
    nodes_df.write.parquet(f"{folder}/data")
    forest_metadata = build_metadata(
        "RandomForestClassificationModel",
        {
            "numTrees": n_trees,
            "impurity": "gini",
            "featuresCol": "vector",
            **DISABLED_OUTPUT_COLS,
        },
        numTrees=n_trees,
        numFeatures=n_features,
        numClasses=n_classes,
    )
    storage.write_bytes(
        spark, f"{folder}/metadata/part-00000", forest_metadata.encode()
    )
    return RandomForestClassificationModel.read().session(spark).load(folder)
