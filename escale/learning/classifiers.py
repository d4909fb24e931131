"""Classifiers for model comparison: a majority baseline, logistic regression and forests."""

import math
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escale.functions.literals import array, literals
from escale.learning.examples import Examples
from escale.learning.extra_trees import ExtraTrees
from escale.learning.forests import MAX_ROWS_BESIDE_OTHERS, RandomForest, fit_forests
from escale.learning.points import FeatureLayout
from escale.learning.trees import Forest, with_truncated_forest_predictions
from escale.operators.frames import with_columns
from escale.session import run_concurrently
from escale.sources.documents import read_document, write_document
from escale.sources.workspace import cached

# Below this many rows, task launch overhead outweighs the task's gradient computation.
_MIN_ROWS_PER_GRADIENT_TASK = 40_000


@dataclass(frozen=True)
class ConstantClassifier:
    """Predicts the same class probabilities for every trip."""

    probabilities: list[float]

    def with_probabilities(self, features_df: DataFrame, name: str) -> DataFrame:
        """Add the class probabilities as an array column."""
        return with_columns(
            features_df, **{name: f"array({literals(self.probabilities)})"}
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the classifier to a model directory."""
        write_document(spark, f"{folder}/constant.json", vars(self))

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, layout: FeatureLayout
    ) -> "ConstantClassifier":
        """Load the classifier from a model directory."""
        return cls(**read_document(spark, f"{folder}/constant.json"))


@dataclass(frozen=True)
class LinearClassifier:
    """A fitted multinomial logistic regression."""

    layout: FeatureLayout
    model: LogisticRegressionModel

    def with_probabilities(self, features_df: DataFrame, name: str) -> DataFrame:
        """Add the class probabilities as an array column."""
        scored_df = self.model.transform(self.layout.with_vector(features_df))
        return scored_df.withColumn(name, vector_to_array("probability")).drop(
            "probability"
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the classifier to a model directory."""
        self.model.write().session(spark).save(f"{folder}/logistic")

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, layout: FeatureLayout
    ) -> "LinearClassifier":
        """Load the classifier from a model directory."""
        return cls(
            layout,
            LogisticRegressionModel.read().session(spark).load(f"{folder}/logistic"),
        )


@dataclass(frozen=True)
class MajorityBaseline:
    """Baseline that always predicts the most frequent class; ties go to the lowest label."""

    def fit(self, examples: Examples) -> ConstantClassifier:
        """Fit a classifier to the training examples."""
        class_counts = examples.class_sizes
        return ConstantClassifier(
            np.eye(len(class_counts))[np.argmax(class_counts)].tolist()
        )


@dataclass(frozen=True)
class LogisticLearner:
    """Minimises total weighted log loss plus an L2 penalty: squared coefficients over `2 * c`."""

    c: float = 1.0
    balanced: bool = True
    max_iterations: int = 500

    def fit(self, examples: Examples) -> LinearClassifier:
        """Fit a classifier to the training examples."""
        n_rows = sum(examples.class_sizes)
        weighted_df = examples.weighted_vectors(self.balanced)
        # MLlib divides the loss by the total weight (the row count), so scale the penalty to match.
        estimator = LogisticRegression(
            family="multinomial",
            featuresCol="vector",
            weightCol="weight",
            rawPredictionCol="",
            predictionCol="",
            regParam=1 / (self.c * n_rows),
            standardization=False,
            maxIter=self.max_iterations,
            tol=1e-3,
        )
        n_partitions = math.ceil(n_rows / _MIN_ROWS_PER_GRADIENT_TASK)
        return LinearClassifier(
            examples.layout, estimator.fit(weighted_df.coalesce(n_partitions))
        )


Learner = MajorityBaseline | LogisticLearner | RandomForest | ExtraTrees
Classifier = ConstantClassifier | LinearClassifier | Forest


def fit_classifiers(
    examples: Examples, learners: Sequence[Learner]
) -> list[Classifier]:
    """Fit the learners concurrently; on large datasets, random forests run after the others."""
    forests = [learner for learner in learners if isinstance(learner, RandomForest)]
    others = [learner for learner in learners if learner not in forests]
    logistic = [learner for learner in others if isinstance(learner, LogisticLearner)]
    spark, shared_examples = examples.rows.sparkSession, examples
    with ExitStack() as stack:
        if forests and logistic:
            shared_examples = replace(examples, rows=examples.vectors)
        elif len(logistic) > 1:
            vectors_df = stack.enter_context(
                cached(examples.layout.with_vector(examples.rows))
            )
            shared_examples = replace(examples, rows=vectors_df)
        fit_fns = [
            partial(learner.fit, shared_examples if learner in logistic else examples)
            for learner in others
        ]
        if sum(examples.class_sizes) > MAX_ROWS_BESIDE_OTHERS:
            other_models = run_concurrently(spark, *fit_fns)
            forest_models = fit_forests(examples, forests)
        else:
            forest_models, *other_models = run_concurrently(
                spark, partial(fit_forests, examples, forests), *fit_fns
            )
    classifiers = dict(zip(forests + others, forest_models + other_models))
    return [classifiers[learner] for learner in learners]


def most_probable_class(probabilities: str) -> str:
    """Return an argmax expression over a probability array; ties go to the lowest label."""
    return f"int(array_position({probabilities}, array_max({probabilities}))) - 1"


def with_predictions(
    features_df: DataFrame, layout: FeatureLayout, classifiers: Sequence[Classifier]
) -> DataFrame:
    """Add a `predictions` array column with each classifier's predicted class."""
    scored_df = layout.with_vector(features_df)
    cols_by_id = {}
    truncated_forests = {}
    for classifier in classifiers:
        if id(classifier) in cols_by_id:
            continue
        col_name = cols_by_id[id(classifier)] = f"_class_{len(cols_by_id)}"
        if isinstance(classifier, Forest) and classifier.splits:
            truncated_forests[col_name] = classifier
        else:
            scored_df = classifier.with_probabilities(scored_df, col_name)
            scored_df = with_columns(
                scored_df, **{col_name: most_probable_class(col_name)}
            )
    predictions_expr = array(cols_by_id[id(classifier)] for classifier in classifiers)
    scored_df = with_truncated_forest_predictions(scored_df, layout, truncated_forests)
    return scored_df.selectExpr(
        *features_df.columns, f"{predictions_expr} AS predictions"
    )
