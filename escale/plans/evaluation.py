"""Evaluate models on the trip history and on live predictions with known outcomes.

The history is scored with the `served_model` table, or with the model specified by `metadata_path`.
"""

from pyspark.sql import DataFrame, SparkSession

from escale.functions.numbers import round_probability
from escale.operators import fairness, metrics, outcomes
from escale.operators.frames import aggregate
from escale.operators.scoring import PROBABILITY_COLUMNS
from escale.plans.history import pre_trip_training_set
from escale.plans.serving import load_scorer
from escale.schema import TEXT_INPUTS
from escale.sources.tables import read_table

__all__ = [
    "score_trip_history",
    "confusion_counts",
    "class_precision_recall",
    "roc_auc_by_class",
    "history_roc_points",
    "subgroup_performance",
    "budget_band_errors",
    "labelled_predictions",
    "live_model_ranking",
    "live_roc_points",
]


def _score_training_set(
    spark: SparkSession, data_dir: str, metadata_path: str | None
) -> DataFrame:
    return load_scorer(spark, data_dir, metadata_path).score(
        pre_trip_training_set(spark, data_dir)
    )


def _compute_confusion_matrix(
    spark: SparkSession, data_dir: str, metadata_path: str | None
) -> DataFrame:
    scored_df = _score_training_set(spark, data_dir, metadata_path)
    return aggregate(scored_df, confusion=metrics.THREE_CLASS_CONFUSION.counted())


def _read_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.label_predictions(
        read_table(spark, data_dir, "prediction_log"),
        read_table(spark, data_dir, "trip_outcomes"),
    )


def score_trip_history(
    spark: SparkSession, data_dir: str, metadata_path: str | None = None
) -> DataFrame:
    """Return the true class, predicted class and probabilities for each cleaned historical trip."""
    scored_df = _score_training_set(spark, data_dir, metadata_path)
    return scored_df.select("trip_id", "classe", "classe_predite", *PROBABILITY_COLUMNS)


def confusion_counts(
    spark: SparkSession, data_dir: str, metadata_path: str | None = None
) -> DataFrame:
    """Compute the confusion matrix on the cleaned history."""
    return metrics.confusion_matrix(
        _compute_confusion_matrix(spark, data_dir, metadata_path)
    )


def class_precision_recall(
    spark: SparkSession, data_dir: str, metadata_path: str | None = None
) -> DataFrame:
    """Compute per-class precision, recall and F1, plus accuracy and averages, on cleaned trips."""
    return metrics.classification_report(
        _compute_confusion_matrix(spark, data_dir, metadata_path)
    )


def roc_auc_by_class(
    spark: SparkSession, data_dir: str, metadata_path: str | None = None
) -> DataFrame:
    """Compute the one-vs-rest ROC AUC for each satisfaction class."""
    scored_df = _score_training_set(spark, data_dir, metadata_path)
    return metrics.roc_auc(metrics.one_vs_rest(scored_df, PROBABILITY_COLUMNS))


def history_roc_points(
    spark: SparkSession, data_dir: str, metadata_path: str | None = None
) -> DataFrame:
    """Compute one-vs-rest ROC curves on the cleaned history at serving precision (4 decimals)."""
    scored_df = _score_training_set(spark, data_dir, metadata_path)
    rounded_probs = [
        round_probability(probability, 4) for probability in PROBABILITY_COLUMNS
    ]
    return metrics.roc_points(metrics.one_vs_rest(scored_df, rounded_probs))


def subgroup_performance(
    spark: SparkSession, data_dir: str, metadata_path: str | None = None
) -> DataFrame:
    """Compute model metrics by client type, destination and the other categorical inputs."""
    return fairness.subgroup_metrics(
        _score_training_set(spark, data_dir, metadata_path), TEXT_INPUTS
    )


def budget_band_errors(
    spark: SparkSession, data_dir: str, metadata_path: str | None = None
) -> DataFrame:
    """Compute error rates per budget quartile to detect wealth-related bias."""
    return fairness.errors_by_budget_quartile(
        _score_training_set(spark, data_dir, metadata_path)
    )


def labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join logged predictions to the satisfaction reported after each trip."""
    return _read_labelled_predictions(spark, data_dir).select(
        *(
            "request_id",
            "timestamp_utc",
            "model_name",
            "destination",
            "classe_predite",
            "confidence",
        ),
        "reported_at",
        "satisfaction_client",
        "classe",
        "correct",
    )


def live_model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank served models against a baseline by macro F1 on labelled live predictions."""
    return outcomes.rank_models(_read_labelled_predictions(spark, data_dir))


def live_roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-vs-rest ROC curves for live predictions with known outcomes."""
    return metrics.roc_points(
        outcomes.logged_roc_cases(_read_labelled_predictions(spark, data_dir))
    )
