"""Jobs that ingest the prediction log and monitor predictions and input drift.

Drift is measured against the `served_profile` table, or against the profile in the model metadata
at `metadata_path`. A log or profile that does not exist yet is treated as empty.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from escale.functions.times import utc_month, utc_week
from escale.operators import activity, alerts, drift, outcomes
from escale.operators.drift import Profile
from escale.operators.features import with_class, with_pre_trip_features
from escale.operators.frames import aggregate, with_columns
from escale.operators.log_lines import MalformedLogError, parse_lines
from escale.operators.metrics import THREE_CLASS_CONFUSION
from escale.operators.ordering import Ordered
from escale.plans.history import pre_trip_training_set
from escale.plans.serving import load_scorer
from escale.schema import LOG_RECORD_SCHEMA
from escale.session import run_concurrently
from escale.sources import storage
from escale.sources.documents import read_document, read_table_section
from escale.sources.loose_files import read_log_lines
from escale.sources.tables import literal_table, read_for_parsing, read_table_or_empty
from escale.sources.workspace import checkpoint, run_folder, store

__all__ = [
    "load_prediction_log",
    "prediction_distribution",
    "low_confidence_review_list",
    "numeric_drift",
    "categorical_drift",
    "category_shift_details",
    "monthly_drift_against_history",
    "weekly_alert_decisions",
    "quarterly_retraining_review",
]


def read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the prediction log, or return an empty DataFrame if it does not exist."""
    return read_table_or_empty(spark, data_dir, "prediction_log")


def read_profile(
    spark: SparkSession, data_dir: str, metadata_path: str | None = None
) -> Profile:
    """Read the training profile used as the baseline for drift detection."""
    if metadata_path is None:
        return Profile.from_table(
            read_table_or_empty(spark, data_dir, "served_profile")
        )
    metadata = (
        read_document(spark, metadata_path)
        if storage.exists(spark, metadata_path)
        else {}
    )
    profile = metadata.get("training_reference_profile", {})
    numeric = profile.get("numeric_features", [])
    categorical = profile.get("categorical_features")
    return Profile.from_parts(
        literal_table(spark, numeric, "feature string, mean double, std double"),
        read_table_section(
            spark, categorical, "feature string, category string, share double"
        ),
    )


def load_prediction_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    log_path: str | None = None,
) -> DataFrame:
    """Parse JSON log lines, writing valid ones to `predictions` and malformed ones to `quarantine`.

    Lines are read from the text files at `log_path` if given, otherwise from `data_dir`. If
    `strict` is set, a malformed line fails the job before any output is written.
    """
    if log_path:
        lines_df = read_log_lines(spark, log_path)
    else:
        lines_df = read_table_or_empty(
            spark, data_dir, "prediction_log_lines", read_for_parsing
        )
    parsed_df = checkpoint(parse_lines(lines_df))
    malformed_df = parsed_df.filter("malformed").select("line_id", "line_text")
    if strict and not malformed_df.isEmpty():
        [first_malformed_id] = malformed_df.selectExpr("min(line_id)").first()
        raise MalformedLogError(
            f"line {first_malformed_id} of the log is not one JSON object"
        )
    run_dir = run_folder(spark, "prediction_log", output_dir)
    valid_df = parsed_df.filter("NOT malformed").select("line_id", *LOG_RECORD_SCHEMA)
    run_concurrently(
        spark,
        lambda: valid_df.write.parquet(f"{run_dir}/predictions"),
        lambda: malformed_df.write.parquet(f"{run_dir}/quarantine"),
    )
    return parsed_df.drop("line_text")


def prediction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of logged predictions by predicted label and by model."""
    return activity.distribution(read_prediction_log(spark, data_dir))


def low_confidence_review_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each week's low-confidence predictions for manual review, lowest confidence first."""
    predictions_df = (
        read_prediction_log(spark, data_dir)
        .filter("low_confidence")
        .selectExpr(
            "request_id",
            f"{utc_week('timestamp_utc')} AS week_start",
            "timestamp_utc",
            "model_name",
            "classe_predite",
            "confidence",
            "input.client_type",
            "input.destination",
            "input.budget_total",
        )
        .distinct()
    )
    order_by = [asc_nulls_last("confidence"), "timestamp_utc", "request_id"]
    ranked_df = Ordered(predictions_df, order_by, within=["week_start"]).with_position()
    return ranked_df.select(
        "request_id", "week_start", "rang", *predictions_df.columns[2:]
    )


def numeric_drift(
    spark: SparkSession, data_dir: str, metadata_path: str | None = None
) -> DataFrame:
    """Measure the shift in each numeric feature's mean between training and live requests."""
    profile = read_profile(spark, data_dir, metadata_path)
    return drift.numeric_drift(read_prediction_log(spark, data_dir), profile)


def categorical_drift(
    spark: SparkSession, data_dir: str, metadata_path: str | None = None
) -> DataFrame:
    """Measure categorical drift between training and live requests, and list unknown categories.

    Unknown categories form one array per feature; `category_shift_details` returns them as rows.
    """
    profile = read_profile(spark, data_dir, metadata_path)
    counts_df = checkpoint(
        drift.aggregate_categorical_features(
            drift.logged_features(read_prediction_log(spark, data_dir))
        )
    )
    unknown_df = aggregate(
        drift.unknown_categories(counts_df, profile),
        ["feature"],
        names="sort_array(collect_list(category))",
    )
    return (
        drift.categorical_drift(counts_df, profile)
        .join(unknown_df, "feature", "left")
        .selectExpr(
            "feature",
            "total_variation_distance",
            "level",
            "coalesce(names, array()) AS unknown_categories",
            "current_top_values",
        )
    )


def category_shift_details(
    spark: SparkSession, data_dir: str, metadata_path: str | None = None
) -> DataFrame:
    """Report which categories are new, missing, or over- or under-represented, and since when."""
    profile = read_profile(spark, data_dir, metadata_path)
    return drift.category_shifts(read_prediction_log(spark, data_dir), profile)


def monthly_drift_against_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly feature drift in live requests against a recomputed trip history profile."""
    profile = Profile.from_rows(pre_trip_training_set(spark, data_dir))
    log_df = read_prediction_log(spark, data_dir)
    return drift.scores_by_period(
        log_df, profile, "month_start", utc_month("timestamp_utc")
    )


def _decisions_by_period(
    log_df: DataFrame, profile: Profile, period_column: str, period_expr: str
) -> DataFrame:
    drift_status_df = alerts.with_drift_status(
        volumes=aggregate(
            log_df, [f"{period_expr} AS {period_column}"], **activity.VOLUME_AGGREGATES
        ),
        scores=drift.scores_by_period(log_df, profile, period_column, period_expr),
        has_profile=not profile.moments.isEmpty(),
        by=[period_column],
    )
    return alerts.with_decision(drift_status_df)


def weekly_alert_decisions(
    spark: SparkSession, data_dir: str, metadata_path: str | None = None
) -> DataFrame:
    """Evaluate alerts and the retraining decision independently for each week of the log."""
    log_df = read_prediction_log(spark, data_dir)
    profile = read_profile(spark, data_dir, metadata_path)
    return _decisions_by_period(
        log_df, profile, "week_start", utc_week("timestamp_utc")
    ).select(
        "week_start",
        *activity.VOLUME_AGGREGATES,
        "alerts",
        "drift_features",
        "decision",
        "retraining_recommended",
    )


def quarterly_retraining_review(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    metadata_path: str | None = None,
) -> DataFrame:
    """Report each quarter's alerts, model performance on labelled requests and recommended action.

    Labelled requests with consistent inputs are written to `labelled` as new training data, and
    the rest to `set_aside`. The job may recommend retraining but never triggers it.
    """
    log_df = read_prediction_log(spark, data_dir)
    profile = read_profile(spark, data_dir, metadata_path)
    model = load_scorer(spark, data_dir, metadata_path)
    run_dir = run_folder(spark, "quarterly_review", output_dir)
    quarter_expr = f"trunc({utc_month('timestamp_utc')}, 'quarter')"
    group_keys = ["quarter_start"]
    outcomes_df = read_table_or_empty(spark, data_dir, "trip_outcomes")
    labelled_df = checkpoint(
        outcomes.label_predictions(log_df, outcomes_df).selectExpr(
            f"{quarter_expr} AS quarter_start",
            "request_id",
            "input.*",
            "satisfaction_client",
            "input IS NOT NULL AND (input.prix_vol > input.budget_total) IS NOT TRUE AS usable",
        )
    )
    labelled_df.filter("NOT usable").drop("usable").write.parquet(
        f"{run_dir}/set_aside"
    )
    usable_df = store(
        labelled_df.filter("usable").drop("usable"), f"{run_dir}/labelled"
    )
    scored_df = model.score(with_class(with_pre_trip_features(usable_df)))
    confusion_df = aggregate(
        scored_df,
        group_keys,
        n_usable="count(*)",
        confusion=THREE_CLASS_CONFUSION.counted(),
    )
    decision_expr = """CASE WHEN NOT retraining_recommended THEN 'keep_model'
        WHEN n_usable > 0 THEN 'propose_retraining' ELSE 'collect_labels' END"""
    return (
        _decisions_by_period(log_df, profile, "quarter_start", quarter_expr)
        .join(
            aggregate(labelled_df, group_keys, n_labelled="count(*)"),
            group_keys,
            "left",
        )
        .join(
            with_columns(confusion_df, **THREE_CLASS_CONFUSION.metrics()),
            group_keys,
            "left",
        )
        .selectExpr(
            *group_keys,
            "nb_predictions",
            "alerts",
            "drift_features",
            "coalesce(n_labelled, 0L) AS n_labelled",
            "coalesce(n_usable, 0L) AS n_usable",
            f"coalesce(confusion, array_repeat(0L, {THREE_CLASS_CONFUSION.n_classes**2})) AS confusion",
            "macro_f1",
            f"{decision_expr} AS decision",
        )
    )
