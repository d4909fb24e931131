"""A classifier and its preprocessing, fitted, saved, loaded and applied as a single model."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from escale.functions.literals import is_in
from escale.learning.classifiers import (
    Classifier,
    Learner,
    LinearClassifier,
    fit_classifiers,
    most_probable_class,
)
from escale.learning.examples import Examples
from escale.learning.forests import RandomForest
from escale.learning.preparation import Preparation
from escale.operators.features import FeatureSet
from escale.operators.frames import with_columns
from escale.operators.sampling import with_random_keys
from escale.operators.scoring import PROBABILITY_COLUMNS
from escale.schema import CLASS_NAMES, TABLE_SCHEMAS, to_ddl
from escale.session import run_concurrently
from escale.sources.documents import read_document, write_document
from escale.sources.tables import literal_table
from escale.sources.workspace import cached

_IDENTITY_SCALER = {
    "lower_bound": 0.0,
    "upper_bound": 1.0,
    "center": 0.0,
    "spread": 1.0,
}


@dataclass(frozen=True)
class TrainedModel:
    """A three-class satisfaction model that is ready to serve predictions."""

    name: str
    preparation: Preparation
    classifier: Classifier
    metrics: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, trips: DataFrame, features: FeatureSet, learner: Learner
    ) -> "TrainedModel":
        """Fit on all the given trips. Requires `trip_id`, `classe` and the feature columns."""
        train_df = trips.selectExpr("trip_id", "classe AS label", *features.names)
        passthrough_cols = ["label"]
        if isinstance(learner, RandomForest):
            # Bootstrap sampling needs a random key for every row, including each duplicate.
            train_df = with_random_keys(train_df)
            passthrough_cols = ["label", "draw"]
        with cached(train_df):
            # Materialise the cache first, or each concurrent preprocessing job would populate it.
            train_df.count()
            preparation = Preparation.fit(train_df, features)
            layout = preparation.layout
            points_df = preparation.apply(train_df).select(
                *passthrough_cols, *layout.columns
            )
            with cached(points_df) as prepared_df:
                examples = Examples.of(prepared_df, layout, len(CLASS_NAMES))
                [classifier] = fit_classifiers(examples, [learner])
        return cls(type(learner).__name__, preparation, classifier)

    def score(self, df: DataFrame) -> DataFrame:
        """Add `classe_predite` and `proba_0` to `proba_2`, leaving the input columns unchanged."""
        prepared_df = self.preparation.apply(df.selectExpr("*", "struct(*) AS _given"))
        return self.classifier.with_probabilities(
            prepared_df, "_probabilities"
        ).selectExpr(
            "_given.*",
            f"{most_probable_class('_probabilities')} AS classe_predite",
            *(
                f"_probabilities[{k}] AS {name}"
                for k, name in enumerate(PROBABILITY_COLUMNS)
            ),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder; `model.json` is written last as a completion marker."""
        run_concurrently(
            spark,
            lambda: self.preparation.save(folder),
            lambda: self.classifier.save(spark, folder),
        )
        metadata = {
            "name": self.name,
            "kind": type(self.classifier).__name__,
            "metrics": self.metrics,
        }
        write_document(spark, f"{folder}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TrainedModel":
        """Load a saved model."""
        metadata = read_document(spark, f"{folder}/model.json")
        classifier_cls = {
            candidate.__name__: candidate for candidate in get_args(Classifier)
        }[metadata["kind"]]
        preparation = Preparation.load(spark, folder)
        classifier = classifier_cls.load(spark, folder, preparation.layout)
        return cls(metadata["name"], preparation, classifier, metadata["metrics"])

    def terms(self) -> DataFrame:
        """Export a logistic model as one row per term, using the `served_model` table schema."""
        if not isinstance(self.classifier, LinearClassifier):
            raise TypeError(f"{self.name} is not a linear model")
        preparation = self.preparation
        model = self.classifier.model
        numeric_cols = preparation.layout.numeric
        weights = [
            {f"weight_{k}": weight for k, weight in enumerate(term_weights)}
            for term_weights in [
                model.interceptVector.toArray(),
                *model.coefficientMatrix.toArray().T,
            ]
        ]
        fill_values = {"intercept": 1.0, **preparation.commonest}
        named_terms = [
            {"term": name}
            | preparation.scalers.get(name, {"fill_value": fill_values.get(name)})
            for name in ("intercept", *numeric_cols)
        ]
        slot_terms = [{"slot": slot} for slot in range(len(weights) - len(named_terms))]
        terms_df = literal_table(
            preparation.slots.sparkSession,
            (
                _IDENTITY_SCALER | term | term_weights
                for term, term_weights in zip(named_terms + slot_terms, weights)
            ),
            to_ddl(TABLE_SCHEMAS["served_model"] | {"slot": "int"}),
        )
        category_term = "concat(feature, '=', category)"
        # A missing category is imputed with the mode.
        default_terms = [
            f"{name}={fill_values.get(name)}" for name in preparation.features.text
        ]
        return with_columns(
            terms_df.join(preparation.slots, "slot", "left"),
            term=f"coalesce(term, {category_term})",
            fill_value=f"coalesce(fill_value, double({is_in(category_term, default_terms)}))",
        ).select(*TABLE_SCHEMAS["served_model"])
