"""Evaluate production predictions against the satisfaction that customers later reported."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from escale.functions.times import MICROSECONDS_PER_DAY
from escale.operators.cleaning import VALID_RATING
from escale.operators.fairness import MIN_SUPPORT
from escale.operators.features import with_class
from escale.operators.frames import aggregate, latest_per_key, with_columns
from escale.operators.metrics import one_vs_rest
from escale.operators.ordering import Ordered
from escale.schema import CLASSES

REPORTING_WINDOW_MICROSECONDS = 60 * MICROSECONDS_PER_DAY


def _with_correctness(matched_df: DataFrame) -> DataFrame:
    return with_columns(with_class(matched_df), correct="classe = classe_predite")


def label_predictions(log_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Inner-join each prediction to its latest valid report and add the ground-truth `classe`.

    Both sides are deduplicated on `request_id` before the join to avoid key skew.
    """
    outcomes_df = latest_per_key(
        reports_df.filter(VALID_RATING),
        ["request_id"],
        version=["reported_at", "satisfaction_client"],
    )
    predictions_df = with_columns(
        log_df,
        model_name="coalesce(model_name, 'inconnu')",
        destination="input.destination",
    ).dropDuplicates(["request_id"])
    return _with_correctness(predictions_df.join(outcomes_df, "request_id"))


def match_reports(predictions_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Join predictions to their reports from the next 60 days. Both inputs must be deduplicated."""
    delay = "unix_micros(reported_at) - unix_micros(timestamp_utc)"
    joined_df = reports_df.select(
        "request_id", "reported_at", "satisfaction_client"
    ).join(
        predictions_df.select("request_id", "timestamp_utc", "classe_predite"),
        "request_id",
    )
    return _with_correctness(
        joined_df.filter(f"{delay} BETWEEN 0 AND {REPORTING_WINDOW_MICROSECONDS}")
    )


def rank_models(labelled_df: DataFrame, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Evaluate models with at least `min_support` labelled rows and rank by descending macro F1."""
    # The log may contain any class, so group by class instead of using a fixed confusion matrix.
    exploded_df = labelled_df.selectExpr(
        "*", "explode(array_distinct(array(classe, classe_predite))) AS k"
    )
    class_counts_df = aggregate(
        exploded_df,
        ["model_name", "k"],
        actual="count_if(classe = k)",
        predicted="count_if(classe_predite = k)",
        hits="count_if(correct)",
    )
    metrics_df = aggregate(
        class_counts_df,
        ["model_name"],
        support="sum(actual)",
        accuracy="sum(hits) / sum(actual)",
        balanced_accuracy="avg(try_divide(hits, actual))",
        macro_f1="avg(2 * hits / (actual + predicted))",
        baseline_macro_f1="2 * max(actual) / (max(actual) + sum(actual)) / count_if(actual > 0)",
    ).filter(f"support >= {min_support}")
    comparison_df = with_columns(
        metrics_df, gain_vs_baseline="macro_f1 - baseline_macro_f1"
    )
    ranked_df = Ordered(comparison_df, [desc("macro_f1"), "model_name"]).with_position()
    return with_columns(ranked_df, rang="int(rang)")


def logged_roc_cases(labelled_df: DataFrame) -> DataFrame:
    """Build one-vs-rest samples using the logged probabilities as scores."""
    scores = [
        f"array_max(transform(probabilities, p -> if(p.classe = {k}, p.probabilite, NULL)))"
        for k in CLASSES
    ]
    return one_vs_rest(labelled_df, scores)
