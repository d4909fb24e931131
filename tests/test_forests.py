"""Tests for the saved nodes and held-out accuracy of random forests and extra trees."""

import time
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, udf

from escale.learning import forests
from escale.learning.examples import Examples
from escale.learning.extra_trees import ExtraTrees
from escale.learning.forests import RandomForest, fit_forests
from escale.learning.points import FeatureLayout
from escale.learning.trees import Forest, extract_nodes
from escale.session import run_concurrently

LAYOUT = FeatureLayout(continuous=("x", "y"), flags=("flag",), slots={"colour_slot": 4})


@pytest.fixture(scope="module")
def table() -> pa.Table:
    rng = np.random.default_rng(0)
    x, y, noise = rng.normal(size=(3, 1500))
    flag = rng.integers(2, size=1500)
    colour = rng.integers(4, size=1500)
    label = np.digitize(
        x + 2 * (colour == 2) - flag * np.abs(y) + 0.3 * noise, [-0.8, 0.2]
    )
    random_key = rng.integers(-(2**63), 2**63 - 1, size=1500)
    return pa.table(
        {
            "x": x,
            "y": y,
            "flag": flag * 1.0,
            "colour_slot": colour,
            "label": label,
            "draw": random_key,
        }
    )


@pytest.fixture(scope="module")
def examples(spark, table) -> Examples:
    return Examples.of(spark.createDataFrame(table.slice(0, 1000)), LAYOUT, n_classes=3)


def nodes(spark, forest: Forest) -> dict[tuple[int, int], dict]:
    saved_nodes = extract_nodes(spark, forest.pipeline.stages[-1]).to_pylist()
    return {(node["treeID"], node["id"]): node for node in saved_nodes}


def probabilities(spark, forest: Forest, input_table: pa.Table) -> np.ndarray:
    scored_df = forest.with_probabilities(
        spark.createDataFrame(input_table), "p"
    ).select("p")
    return np.array([row.p for row in scored_df.collect()])


def test_pruned_forest_respects_its_own_hyperparameters(
    spark, examples, table, tmp_path
):
    large_learner = RandomForest(6, max_depth=10, max_features="all")
    small_learner = replace(
        large_learner, n_estimators=3, max_depth=4, min_samples_split=150
    )
    full_forest, pruned_forest = fit_forests(examples, [large_learner, small_learner])
    nodes_by_id = nodes(spark, full_forest)

    def predict_tree(tree_id: int, row: dict) -> np.ndarray:
        features = [row["x"], row["y"], row["flag"], *np.eye(4)[row["colour_slot"]]]
        node = nodes_by_id[tree_id, 0]
        for _ in range(4):
            if node["leftChild"] >= 0 and node["rawCount"] >= 150:
                feature_index, [threshold], _ = node["split"].values()
                node = nodes_by_id[
                    tree_id,
                    node[
                        (
                            "leftChild"
                            if features[feature_index] <= threshold
                            else "rightChild"
                        )
                    ],
                ]
        return np.divide(node["impurityStats"], sum(node["impurityStats"]))

    expected = [
        np.mean([predict_tree(tree_id, row) for tree_id in range(3)], axis=0)
        for row in table.to_pylist()
    ]
    pruned_forest.save(spark, str(tmp_path))
    reloaded = Forest.load(spark, str(tmp_path), LAYOUT)
    np.testing.assert_allclose(probabilities(spark, reloaded, table), expected)


@pytest.mark.parametrize(
    "learner", [RandomForest(40, max_depth=None), ExtraTrees(40, max_depth=7)]
)
def test_reloaded_forest_predicts_held_out_rows(
    spark, examples, table, tmp_path, learner
):
    is_extra_trees = isinstance(learner, ExtraTrees)
    forest = (
        learner.fit(examples) if is_extra_trees else fit_forests(examples, [learner])[0]
    )
    forest.save(spark, str(tmp_path))
    held_out = table.slice(1000)
    reloaded_probs = probabilities(
        spark, Forest.load(spark, str(tmp_path), LAYOUT), held_out
    )
    np.testing.assert_allclose(reloaded_probs, probabilities(spark, forest, held_out))
    np.testing.assert_allclose(reloaded_probs.sum(axis=1), 1)
    assert np.mean(reloaded_probs.argmax(axis=1) == held_out["label"].to_numpy()) > 0.75


def test_extra_trees_sample_thresholds_within_node_range_and_count_all_rows(
    spark, examples, table
):
    x_only_examples = replace(examples, layout=FeatureLayout(("x",), (), {}))
    nodes_by_id = nodes(
        spark, ExtraTrees(200, max_depth=2, min_samples_leaf=3).fit(x_only_examples)
    )
    x = table["x"].to_numpy()[:1000]
    labels = table["label"].to_numpy()[:1000]
    scaled_thresholds = []

    def check_subtree(tree_id: int, node_id: int, mask: np.ndarray) -> None:
        node = nodes_by_id[tree_id, node_id]
        weighted_counts = np.bincount(
            labels[mask], minlength=3
        ) * examples.class_weights(True)
        assert node["rawCount"] >= 3 and node["impurityStats"] == pytest.approx(
            weighted_counts
        )
        if node["leftChild"] != -1:
            [threshold] = node["split"]["leftCategoriesOrThreshold"]
            scaled_thresholds.append((threshold - x[mask].min()) / np.ptp(x[mask]))
            check_subtree(tree_id, node["leftChild"], mask & (x <= threshold))
            check_subtree(tree_id, node["rightChild"], mask & (x > threshold))

    for tree_id in range(200):
        check_subtree(tree_id, 0, np.ones(1000, bool))
    assert (
        len(set(scaled_thresholds)) == len(scaled_thresholds) > 300
        and 0.45 < np.mean(scaled_thresholds) < 0.55
    )


def test_forest_is_independent_of_partitioning(spark, examples, table):
    repartitioned = replace(examples, rows=examples.rows.repartition(11, "colour_slot"))
    expected, actual = (
        fit_forests(data, [RandomForest(10, max_depth=3)])[0]
        for data in (examples, repartitioned)
    )
    assert (
        probabilities(spark, expected, table) == probabilities(spark, actual, table)
    ).all()


def test_too_few_rows_to_split_yields_single_leaf_trees(spark, examples, table):
    [forest] = fit_forests(
        examples, [RandomForest(5, max_depth=3, min_samples_leaf=900)]
    )
    np.testing.assert_allclose(probabilities(spark, forest, table), 1 / 3, atol=0.05)


def test_forest_handles_high_cardinality_categorical_feature(spark):
    df = spark.range(30_000).selectExpr(
        "double(id % 3) AS x",
        "int(id) AS place_slot",
        "int(id % 3) AS label",
        "id AS draw",
    )
    wide_examples = Examples.of(
        df, FeatureLayout(("x",), (), {"place_slot": 30_000}), n_classes=3
    )
    [forest] = fit_forests(
        wide_examples, [RandomForest(120, 3, min_samples_leaf=30, max_features="all")]
    )
    assert (
        forest.with_probabilities(df.limit(99), "p").filter("p[label] = 1").count()
        == 99
    )


def test_forests_on_large_datasets_are_fitted_sequentially(examples, monkeypatch):
    events = []

    def fake_fit_family(examples, nonzero_counts, family):
        events.append("start")
        time.sleep(0.2)
        events.append("end")
        return dict.fromkeys(family)

    monkeypatch.setattr(forests, "_fit_family", fake_fit_family)
    large_examples = replace(examples, class_sizes=[100_000] * 3)
    fit_forests(
        large_examples,
        [RandomForest(5, 2, min_samples_leaf=size) for size in (1, 2, 3)],
    )
    assert events == ["start", "end"] * 3


def test_large_forests_for_different_targets_are_fitted_sequentially(
    spark, examples, monkeypatch
):
    events = []

    def fake_fit_family(examples, nonzero_counts, family):
        events.append("start")
        time.sleep(1)
        events.append("end")
        return dict.fromkeys(family)

    monkeypatch.setattr(forests, "_fit_family", fake_fit_family)
    datasets = (
        replace(examples, class_sizes=[1_000_000] * n_classes) for n_classes in (3, 5)
    )
    run_concurrently(
        spark, *(partial(fit_forests, data, [RandomForest(5, 2)]) for data in datasets)
    )
    assert events == ["start", "end"] * 2


def test_single_forest_does_not_redundantly_cache_training_rows(examples, monkeypatch):
    def fake_fit_family(examples, nonzero_counts, family):
        return dict.fromkeys(family, examples.rows.is_cached)

    monkeypatch.setattr(forests, "_fit_family", fake_fit_family)
    assert fit_forests(examples, [RandomForest(5, 2)]) == [False]


def test_nonzero_feature_counts_exclude_zeros_and_unknown_categories(spark):
    rows = [
        (0.0, -1.0, 1.0, 3),
        (-0.0, 2.0, 0.0, None),
        (0.5, 3.0, 0.0, 3),
        (0.0, 0.0, 1.0, 0),
    ]
    features_df = spark.createDataFrame(
        rows, "x double, y double, flag double, colour_slot int"
    )
    assert Examples(features_df, LAYOUT, [4]).n_set().tolist() == [1, 3, 2, 1, 0, 0, 2]


def test_forest_rows_are_partitioned_by_random_key_only_once(spark):
    udf_calls = spark.sparkContext.accumulator(0)
    key_udf = udf(lambda row_id: udf_calls.add(1) or row_id, "bigint")
    df = spark.range(0, 12, numPartitions=1).select(
        expr("double(id) AS x"),
        expr("int(id % 3) AS label"),
        key_udf("id").alias("draw"),
    )
    fit_forests(
        Examples(df, FeatureLayout(("x",), (), {}), [4, 4, 4]),
        [RandomForest(2, max_depth=1)],
    )
    assert udf_calls.value == 12
