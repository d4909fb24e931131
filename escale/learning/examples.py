"""Labelled, preprocessed training data for classifiers."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from escale.functions.literals import array, literals
from escale.learning.points import FeatureLayout, repartition_deterministically
from escale.operators.frames import aggregate
from escale.operators.sampling import balanced_class_weights
from escale.sources.workspace import checkpoint


@dataclass(frozen=True)
class Examples:
    """Preprocessed rows with a zero-based `label` and a random `draw` key, plus class counts."""

    rows: DataFrame
    layout: FeatureLayout
    class_sizes: list[int]

    @classmethod
    def of(cls, df: DataFrame, layout: FeatureLayout, n_classes: int) -> "Examples":
        """Build a training set from a DataFrame, counting the rows in each class."""
        counts_expr = array(f"count_if(label = {k})" for k in range(n_classes))
        [class_sizes] = aggregate(df, class_sizes=counts_expr).first()
        if not any(class_sizes):
            raise ValueError("there are no rows to learn from")
        return cls(df, layout, class_sizes)

    def n_set(self) -> np.ndarray:
        """Count the rows with a non-zero value for each feature."""
        numeric_cols = self.layout.numeric
        counts = np.zeros(self.layout.width)
        nonzero_indices = array(
            [
                f"if({name} != 0, {index}, NULL)"
                for index, name in enumerate(numeric_cols)
            ]
            + [f"{name} + {len(numeric_cols)}" for name in self.layout.slots]
        )
        indices_df = self.rows.selectExpr(
            f"explode({nonzero_indices}) AS place"
        ).filter("place IS NOT NULL")
        counts_table = aggregate(indices_df, ["place"], n_rows="count(*)").toArrow()
        counts[counts_table["place"].to_numpy()] = counts_table["n_rows"].to_numpy()
        return counts

    @cached_property
    def vectors(self) -> DataFrame:
        """The `label` and `vector` columns, ordered by `draw` and checkpointed once.

        MLlib plans its input three times per fit and would otherwise repeat the shuffle each time.
        """
        keyed_df = self.rows.select("draw", "label", *self.layout.columns)
        ordered_df = repartition_deterministically(
            keyed_df, sum(self.class_sizes), "draw", "label"
        )
        # MLlib aggregates binary features much faster as continuous than as categorical features.
        vector_col = col("vector").alias(
            "vector", metadata={"ml_attr": {"num_attrs": self.layout.width}}
        )
        return checkpoint(
            self.layout.with_vector(ordered_df).select("label", vector_col)
        )

    def weighted_vectors(self, balanced: bool) -> DataFrame:
        """Return the `vector`, `label` and `weight` columns for MLlib training."""
        # Quantise the weights so their sums are exact regardless of task completion order.
        weights = np.round(self.class_weights(balanced) * 2**24) / 2**24
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": len(self.class_sizes)}
        }
        return self.layout.with_vector(self.rows).select(
            "vector",
            col("label").alias("label", metadata=label_metadata),
            expr(f"array({literals(weights)})[label] AS weight"),
        )

    def class_weights(self, balanced: bool) -> np.ndarray:
        """Return each class's sample weight: inverse to its frequency if `balanced`, otherwise 1."""
        class_counts = {k: count for k, count in enumerate(self.class_sizes) if count}
        weights = balanced_class_weights(class_counts) if balanced else {}
        return np.array([weights.get(k, 1.0) for k in range(len(self.class_sizes))])
