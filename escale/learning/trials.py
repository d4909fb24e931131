"""Holdout evaluation and cross-validation of candidate models."""

import math
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from escale.learning.classifiers import (
    Classifier,
    Learner,
    fit_classifiers,
    with_predictions,
)
from escale.learning.examples import Examples
from escale.learning.forests import MAX_ROWS_BESIDE_OTHERS, RandomForest
from escale.learning.models import TrainedModel
from escale.learning.points import FeatureLayout
from escale.learning.preparation import Preparation
from escale.operators import metrics
from escale.operators.features import FeatureSet
from escale.operators.frames import aggregate, with_columns
from escale.operators.metrics import ConfusionExpressions
from escale.operators.sampling import with_stratified_folds
from escale.schema import CLASS_NAMES, RATING_NAMES
from escale.session import run_concurrently
from escale.sources.tables import literal_table
from escale.sources.workspace import cached

SCORES_SCHEMA = """test_rows bigint, confusion array<bigint>,
    accuracy double, balanced_accuracy double, macro_f1 double"""


class Target(NamedTuple):
    """A prediction target: the expression for its zero-based label and the number of classes."""

    label: str
    n_classes: int


THREE_CLASSES = Target("classe", len(CLASS_NAMES))
FIVE_RATINGS = Target("satisfaction_client - 1", len(RATING_NAMES))


class Scores(NamedTuple):
    """Evaluation metrics for a classifier on one dataset."""

    n_rows: int
    confusion: list[int]
    accuracy: float
    balanced_accuracy: float
    macro_f1: float

    def matrix(self) -> list[list[int]]:
        """Return the confusion matrix with one row per actual class."""
        n_classes = math.isqrt(len(self.confusion))
        return [
            self.confusion[start : start + n_classes]
            for start in range(0, n_classes * n_classes, n_classes)
        ]

    def class_report(self, spark: SparkSession) -> list[dict]:
        """Return precision, recall and F1 for each of the three classes, and their averages."""
        confusion_df = literal_table(spark, [self._asdict()], "confusion array<bigint>")
        return [
            row.asDict()
            for row in metrics.classification_report(confusion_df).collect()
        ]


@dataclass(frozen=True)
class Trial:
    """A fitted candidate with its holdout scores and, optionally, its training scores."""

    learner: Learner
    preparation: Preparation
    classifier: Classifier
    train_rows: int
    test: Scores
    train: Scores | None

    def summary(self) -> dict:
        """Return the train and test row counts and the holdout scores."""
        return {
            "train_rows": self.train_rows,
            "test_rows": self.test.n_rows,
            **self.test._asdict(),
        }


@dataclass(frozen=True)
class Holdout:
    """A train/test split marked by `held_out`, with preprocessing fitted on training rows only."""

    rows: DataFrame
    preparation: Preparation

    @classmethod
    def of(
        cls,
        keyed_df: DataFrame,
        features: FeatureSet,
        holdout_condition: str = "jeu = 'test'",
    ) -> "Holdout":
        """Hold out the rows that match a condition, by default the test split."""
        split_df = with_columns(keyed_df, held_out=holdout_condition)
        return cls(split_df, Preparation.fit(split_df.filter("NOT held_out"), features))

    def restricted_to(self, features: FeatureSet) -> "Holdout":
        """Return the same split for a feature subset, without refitting the preprocessing."""
        return Holdout(self.rows, self.preparation.restricted_to(features))

    def run(
        self,
        learners: Mapping[Hashable, Learner],
        target: Target = THREE_CLASSES,
        score_train: bool = False,
    ) -> dict[Hashable, Trial]:
        """Fit all learners on the training rows, then evaluate them in a single pass."""
        layout = self.preparation.layout
        with cached(self._labelled(target)) as prepared_df:
            examples = Examples.of(
                prepared_df.filter("NOT held_out"), layout, target.n_classes
            )
            classifiers = fit_classifiers(examples, list(learners.values()))
            eval_df = prepared_df if score_train else prepared_df.filter("held_out")
            scores = _score(
                eval_df, layout, classifiers, ConfusionExpressions(target.n_classes)
            )
        return {
            name: Trial(
                learner,
                self.preparation,
                classifiers[i],
                train_rows=sum(examples.class_sizes),
                test=scores[i, True],
                train=scores.get((i, False)),
            )
            for i, (name, learner) in enumerate(learners.items())
        }

    def train_scores(
        self, classifier: Classifier, target: Target = THREE_CLASSES
    ) -> Scores:
        """Evaluate a fitted classifier on the full training set."""
        train_df = self._labelled(target).filter("NOT held_out")
        scores = _score(
            train_df,
            self.preparation.layout,
            [classifier],
            ConfusionExpressions(target.n_classes),
        )
        return scores[0, False]

    def _labelled(self, target: Target) -> DataFrame:
        return self.preparation.apply(self.rows).selectExpr(
            f"{target.label} AS label",
            "held_out",
            "draw",
            *self.preparation.layout.columns,
        )


def _score(
    prepared_df: DataFrame,
    layout: FeatureLayout,
    classifiers: Sequence[Classifier],
    confusion: ConfusionExpressions,
) -> dict[tuple[int, bool], Scores]:
    """Return scores by (classifier index, held_out), collecting at most two rows per classifier."""
    predictions_df = with_predictions(prepared_df, layout, classifiers).selectExpr(
        "label", "held_out", "posexplode_outer(predictions) AS (place, predicted)"
    )
    confusion_df = aggregate(
        predictions_df,
        ["place", "held_out"],
        confusion=confusion.counted("label", "predicted"),
    )
    metrics_df = with_columns(
        confusion_df, n_rows=confusion.size(), **confusion.metrics()
    )
    return {
        (row.place, row.held_out): Scores(*(row[name] for name in Scores._fields))
        for row in metrics_df.collect()
    }


def best_candidate_name(trials: Mapping[str, Trial]) -> str:
    """Return the name of the candidate with the highest holdout macro F1, breaking ties by name."""
    return min(trials, key=lambda name: (-trials[name].test.macro_f1, name))


def best_model(trials: Mapping[str, Trial]) -> TrainedModel:
    """Return the best candidate together with its fitted preprocessing."""
    name = best_candidate_name(trials)
    return TrainedModel(name, trials[name].preparation, trials[name].classifier)


def compare_trials(spark: SparkSession, trials: Mapping[str, Trial]) -> DataFrame:
    """Return one row per candidate with its holdout scores; `retenu` marks the best."""
    best_name = best_candidate_name(trials)
    rows = (
        trial.summary() | {"modele": name, "retenu": name == best_name}
        for name, trial in trials.items()
    )
    return literal_table(
        spark,
        rows,
        f"modele string, train_rows bigint, {SCORES_SCHEMA}, retenu boolean",
    )


def build_fold_holdouts(
    keyed_df: DataFrame, features: FeatureSet, n_folds: int = 3
) -> list[Holdout]:
    """Build one holdout per stratified fold, refitting the preprocessing for each."""
    folds_df = with_stratified_folds(keyed_df, n_folds)
    tasks = (
        partial(Holdout.of, folds_df, features, f"fold = {fold}")
        for fold in range(n_folds)
    )
    return run_concurrently(keyed_df.sparkSession, *tasks)


def cross_validate(
    folds: Sequence[Holdout],
    learners: Mapping[Hashable, Learner],
    score_train: bool = False,
) -> dict[Hashable, list[Trial]]:
    """Cross-validate each learner and return its trials in fold order."""
    tasks = (partial(fold.run, learners, score_train=score_train) for fold in folds)
    # Large forests train one at a time anyway, and waiting folds would keep their data cached.
    has_forest = any(isinstance(learner, RandomForest) for learner in learners.values())
    run_sequentially = has_forest and folds[0].rows.count() > MAX_ROWS_BESIDE_OTHERS
    trials_by_fold = (
        [task() for task in tasks]
        if run_sequentially
        else run_concurrently(folds[0].rows.sparkSession, *tasks)
    )
    return {name: [trials[name] for trials in trials_by_fold] for name in learners}
