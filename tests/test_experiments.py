"""Tests for scheduling and resource sharing between the models of a large experiment."""

import time

import pytest

from escale.learning import classifiers
from escale.learning.classifiers import (
    LogisticLearner,
    MajorityBaseline,
    fit_classifiers,
)
from escale.learning.examples import Examples
from escale.learning.forests import RandomForest
from escale.learning.points import FeatureLayout


def work(events: list[str], result):
    events.append("start")
    time.sleep(0.2)
    events.append("end")
    return result


def test_large_forest_is_not_fitted_concurrently_with_other_learners(
    spark, monkeypatch
):
    events = []
    monkeypatch.setattr(MajorityBaseline, "fit", lambda *_: work(events, "majority"))
    monkeypatch.setattr(
        classifiers,
        "fit_forests",
        lambda _, learners: [work(events, "forest") for _ in learners],
    )
    large_examples = Examples(spark.range(1), None, [2_000_000] * 3)
    assert fit_classifiers(
        large_examples, [RandomForest(5, 2), MajorityBaseline()]
    ) == ["forest", "majority"]
    assert events == ["start", "end"] * 2


@pytest.mark.parametrize("max_rows", [5, 500], ids=["in turn", "side by side"])
def test_logistic_fit_reuses_forest_feature_vectors(spark, monkeypatch, max_rows):
    monkeypatch.setattr(classifiers, "MAX_ROWS_BESIDE_OTHERS", max_rows)
    df = spark.range(60).selectExpr(
        "id % 3 + id / 20D AS x", "int(id % 3) AS label", "id AS draw"
    )
    examples = Examples.of(df, FeatureLayout(("x",), (), {}), n_classes=3)
    assembled = []
    expected = LogisticLearner().fit(examples).model
    with_vector = FeatureLayout.with_vector

    def spy_with_vector(layout, prepared):
        assembled.append("vector" not in prepared.columns)
        return with_vector(layout, prepared)

    monkeypatch.setattr(FeatureLayout, "with_vector", spy_with_vector)
    logistic, _ = fit_classifiers(
        examples, [LogisticLearner(), RandomForest(2, max_depth=1)]
    )
    assert sum(assembled) == 1
    assert logistic.model.coefficientMatrix.toArray() == pytest.approx(
        expected.coefficientMatrix.toArray()
    )
