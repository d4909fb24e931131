"""Normalise the output of any sentiment analyser to a signed score and three classes."""

from pyspark.sql import DataFrame

from escale.functions.literals import name_at_index, is_in
from escale.functions.text import strip_and_lower
from escale.operators.frames import aggregate, with_columns

# Names of sentiment classes 0 to 2, and the raw analyser labels that map to positive or negative
# sentiment.
SENTIMENTS = ("negatif", "neutre", "positif")
POSITIVE_LABELS = (
    "4 stars",
    "5 stars",
    "positive",
    "positif",
    "label_2",
    "label_3",
    "label_4",
)
NEGATIVE_LABELS = ("1 star", "2 stars", "negative", "negatif", "label_0")

SENTIMENT_COLUMNS = ("score_avis", "sentiment_avis_label", "sentiment_avis")


def with_sentiment_class(df: DataFrame, polarity_expr: str) -> DataFrame:
    """Add the sentiment label and class index (0 to 2) based on the sign of `polarity_expr`."""
    class_index = f"int(sign({polarity_expr})) + 1"
    return with_columns(
        df,
        sentiment_avis_label=name_at_index(class_index, SENTIMENTS),
        sentiment_avis=class_index,
    )


def harmonize_sentiment(raw_sentiment_df: DataFrame) -> DataFrame:
    """Map `raw_label` and `score` to a signed score and class; unknown labels are neutral."""
    label = strip_and_lower("raw_label")
    polarity_df = with_columns(
        raw_sentiment_df,
        _direction=f"CASE WHEN {is_in(label, POSITIVE_LABELS)} THEN 1 "
        f"WHEN {is_in(label, NEGATIVE_LABELS)} THEN -1 ELSE 0 END",
    )
    scored_df = with_columns(
        polarity_df, score_avis="coalesce(bround(_direction * score, 2), 0D)"
    )
    return with_sentiment_class(scored_df, "_direction").drop("_direction")


def compute_sentiment_agreement(
    labelled_df: DataFrame, harmonized_df: DataFrame
) -> DataFrame:
    """Cross-tabulate each analyser's sentiment against the satisfaction class of the same trips.

    Both sides are deduplicated before the join, so each sentiment row matches at most three rows.
    """
    classes_df = labelled_df.select("trip_id", "classe").distinct()
    sentiment_df = harmonized_df.select(
        "trip_id", "analyser", "sentiment_avis"
    ).distinct()
    counts_df = aggregate(
        sentiment_df.join(classes_df, "trip_id"),
        ["analyser", "classe", "sentiment_avis"],
        nb_sejours="count(*)",
    )
    return with_columns(
        counts_df,
        share="nb_sejours / sum(nb_sejours) OVER (PARTITION BY analyser, classe)",
        agrees="sentiment_avis = classe",
    )
