"""Volume, confidence and label distribution metrics for the prediction log."""

from pyspark.sql import DataFrame

from escale.functions.numbers import percent
from escale.operators.frames import aggregate, unpivot
from escale.operators.profiles import with_shares
from escale.schema import MODEL_METRICS

VOLUME_AGGREGATES = {
    "nb_predictions": "count(*)",
    "low_confidence_count": "count_if(low_confidence)",
}
LOW_CONFIDENCE_RATE = percent("low_confidence_count", "nb_predictions")

# Mergeable aggregates, shared by the batch and running summaries.
ACTIVITY_AGGREGATES = VOLUME_AGGREGATES | {
    "low_confidence_rate": percent(
        VOLUME_AGGREGATES["low_confidence_count"], VOLUME_AGGREGATES["nb_predictions"]
    ),
    "average_confidence": "avg(confidence)",
    "first_prediction_utc": "min(timestamp_utc)",
    "last_prediction_utc": "max(timestamp_utc)",
}

MODEL_NAME_EXPR = "coalesce(model_name, 'inconnu')"
PREDICTED_LABEL_EXPR = "coalesce(libelle_prediction, 'inconnu')"


def overall_activity(predictions: DataFrame) -> DataFrame:
    """Summarise the prediction log in one unrounded row, including the latest model metrics."""
    has_metrics = f"coalesce({', '.join(f'model_metrics.{m}' for m in MODEL_METRICS)}) IS NOT NULL"
    ordering_key = f"if({has_metrics}, struct(timestamp_utc, request_id), NULL)"
    return aggregate(
        predictions,
        **ACTIVITY_AGGREGATES,
        nb_insatisfait="count_if(libelle_prediction = 'insatisfait_1_2')",
        latest_model_metrics=f"max_by(model_metrics, {ordering_key})",
    )


def distribution(predictions: DataFrame) -> DataFrame:
    """Return prediction counts and percentages per predicted label and per model."""
    unpivoted = unpivot(
        predictions,
        {"label": PREDICTED_LABEL_EXPR, "model": MODEL_NAME_EXPR},
        ("feature", "category"),
    )
    return with_shares(
        aggregate(unpivoted, ["feature", "category"], n_rows="count(*)")
    ).selectExpr(
        "feature AS dimension",
        "category AS valeur",
        "n_rows AS nombre",
        f"{percent('n_rows', 'n_values', 2)} AS pourcentage",
    )
