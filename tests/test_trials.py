"""Test how cross-validation folds are scheduled on executors and which rows are scored."""

import time
from escale.learning.forests import RandomForest
from escale.learning.trials import Holdout, cross_validate


def test_large_random_forest_folds_run_sequentially(spark, monkeypatch):
    events = []

    def fake_run(self, learners, score_train):
        events.append("start")
        time.sleep(0.2)
        events.append("end")
        return dict.fromkeys(learners)

    monkeypatch.setattr(Holdout, "run", fake_run)
    cross_validate(
        [Holdout(spark.range(5_000_000), None)] * 3, {"forest": RandomForest(5, 2)}
    )
    assert events == ["start", "end"] * 3
