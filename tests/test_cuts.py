"""Tests for predictions from random forests derived by pruning larger ones."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from escale.learning.classifiers import with_predictions
from escale.learning.examples import Examples
from escale.learning.forests import RandomForest, fit_forests
from escale.learning.points import FeatureLayout
from escale.learning.trees import Cut


def test_pruned_forest_does_not_hold_all_tree_votes_in_memory():
    rng = np.random.default_rng(0)
    pruned_forest = Cut(rng.random((960, 3)), first_leaves=np.arange(100) * 8)
    leaf_indices = rng.integers(8, size=(2000, 120))
    leaves = pa.array(leaf_indices.astype(float).tolist())
    votes = pruned_forest.votes[pruned_forest.first_leaves + leaf_indices[:, :100]]
    tracemalloc.start()
    probabilities = pruned_forest.probabilities(leaves)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert probabilities.to_pylist() == votes.mean(axis=1).tolist()
    assert peak_bytes < votes.nbytes / 10


@pytest.mark.parametrize("n_places", [3, 40], ids=["all slots", "sliced"])
def test_pruned_forests_are_deduplicated_and_scored_in_one_udf_pass(
    spark, capsys, n_places
):
    df = spark.range(600, numPartitions=2).selectExpr(
        "sin(id) AS x",
        "nullif(int(id % 4), 3) AS place_slot",
        f"int({n_places} + id % 3) AS kind_slot",
        "int(x > 0) + int(id % 3 = 1 OR id % 4 = 2) AS label",
        "id AS draw",
    )
    layout = FeatureLayout(("x",), (), {"place_slot": n_places, "kind_slot": 3})
    pruning_limits = [(2, 20), (2, 21), (1, 20), (3, 150), (3, 2)]
    param_grid = [
        RandomForest(5, max_depth, min_leaf, min_split)
        for min_leaf in (1, 9)
        for max_depth, min_split in pruning_limits
    ]
    models = fit_forests(Examples.of(df, layout, n_classes=3), param_grid)
    scored_df = with_predictions(df, layout, models)
    scored_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert models[0] is models[1] and models[0] is not models[2]

    batch_predictions = np.array([row.predictions for row in scored_df.collect()])
    for forest, predictions in zip(models, batch_predictions.T, strict=True):
        expected = [
            np.argmax(row.p) for row in forest.with_probabilities(df, "p").collect()
        ]
        assert predictions.tolist() == expected
