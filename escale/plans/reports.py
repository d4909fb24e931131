"""Monitoring reports: each job returns its summary metrics and writes the full report as JSON."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from escale.functions.numbers import format_or_na, percent
from escale.operators import activity, alerts, drift
from escale.operators.drift import Profile
from escale.operators.frames import unpivot
from escale.operators.scoring import LOW_CONFIDENCE_BELOW
from escale.plans.monitoring import read_prediction_log, read_profile
from escale.schema import METRICS
from escale.session import run_concurrently
from escale.sources.documents import write_table_section, write_document
from escale.sources.tables import literal_table
from escale.sources.workspace import checkpoint, run_folder

__all__ = ["monitoring_summary", "drift_report", "alert_report", "kpi_dashboard"]

# Each report is a projection of a single row of prediction log statistics.
_SUMMARY_EXPRS = (
    "nb_predictions",
    "first_prediction_utc",
    "last_prediction_utc",
    "low_confidence_count",
    "bround(low_confidence_rate, 2) AS low_confidence_rate",
    "bround(average_confidence, 4) AS average_confidence",
    *(f"latest_model_metrics.{metric} AS latest_{metric}" for metric in METRICS),
)
_DRIFT_FINDING_EXPRS = {
    "sample_size_warning": f"nb_predictions < {alerts.MIN_SAMPLE_SIZE}",
    "alerts_count": "size(warning_features) + size(critical_features)",
    "warning_features": "warning_features",
    "critical_features": "critical_features",
}
_DRIFT_EXPRS = (
    "drift_status AS status",
    "nb_predictions AS nb_predictions_analyzed",
    *(
        f"if(drift_status = 'ok', {expr}, NULL) AS {name}"
        for name, expr in _DRIFT_FINDING_EXPRS.items()
    ),
)
_DECISION_EXPRS = (
    "status",
    "decision",
    "nb_predictions",
    "retraining_recommended",
    "requires_human_review",
    "alerts",
    "drift_features",
    "recommendations",
)

# KPI name -> (SQL expression, display format).
_KPIS = {
    "predictions": ("double(nb_predictions)", "%.0f"),
    "taux_insatisfait": (percent("nb_insatisfait", "nb_predictions"), "%.1f %%"),
    "faible_confiance": ("low_confidence_rate", "%.1f %%"),
    "confiance_moyenne": ("average_confidence", "%.3f"),
    **{metric: (f"latest_model_metrics.{metric}", "%.3f") for metric in METRICS},
}


def _fields(stats_df: DataFrame, exprs: Iterable[str]) -> dict:
    [fields] = stats_df.selectExpr(*exprs).toArrow().to_pylist()
    return fields


def _write_distribution_section(log_df: DataFrame, folder: str) -> dict:
    return {
        "distribution": write_table_section(
            activity.distribution(log_df), f"{folder}/distribution"
        )
    }


def _build_drift_report(
    log_df: DataFrame, profile: Profile, folder: str
) -> tuple[DataFrame, dict]:
    """Return a single-row DataFrame (activity, drift status, decision) and the drift report."""
    spark = log_df.sparkSession

    def analyze_categorical_features() -> list:
        counts_df = checkpoint(
            drift.aggregate_categorical_features(drift.logged_features(log_df))
        )
        return run_concurrently(
            spark,
            lambda: drift.categorical_drift(counts_df, profile).toArrow().to_pylist(),
            lambda: write_table_section(
                drift.unknown_categories(counts_df, profile), f"{folder}/unknown"
            ),
        )

    (
        activity_df,
        numeric_drift,
        (categorical_drift, unknown_categories),
        is_profile_empty,
    ) = run_concurrently(
        spark,
        lambda: checkpoint(activity.overall_activity(log_df)),
        lambda: drift.numeric_drift(log_df, profile).toArrow().to_pylist(),
        analyze_categorical_features,
        profile.moments.isEmpty,
    )
    levels_df = literal_table(
        spark, numeric_drift + categorical_drift, "feature string, level string"
    )
    stats_df = checkpoint(
        alerts.with_decision(
            alerts.with_drift_status(activity_df, levels_df, not is_profile_empty)
        )
    )
    return stats_df, _fields(stats_df, _DRIFT_EXPRS) | {
        "numeric_drift": numeric_drift,
        "categorical_drift": categorical_drift,
        "unknown_categories": unknown_categories,
        "alerts": [
            feature
            for feature in numeric_drift + categorical_drift
            if feature["level"] != "ok"
        ],
        "thresholds": {
            "numeric": drift.NUMERIC_THRESHOLDS,
            "categorical": drift.CATEGORICAL_THRESHOLDS,
        },
    }


def _build_alert_report(
    log_df: DataFrame, profile: Profile, folder: str
) -> tuple[DataFrame, dict]:
    """Return the statistics row from `_build_drift_report` and the alert report.

    The alert report embeds the summary and drift reports.
    """
    (stats_df, drift_section), distribution = run_concurrently(
        log_df.sparkSession,
        lambda: _build_drift_report(log_df, profile, folder),
        lambda: _write_distribution_section(log_df, folder),
    )
    return stats_df, _fields(stats_df, _DECISION_EXPRS) | {
        "summary": _fields(stats_df, _SUMMARY_EXPRS) | distribution,
        "drift": drift_section,
        "thresholds": {
            "minimum_sample_size": alerts.MIN_SAMPLE_SIZE,
            "low_confidence_below": LOW_CONFIDENCE_BELOW,
            "low_confidence_rate": alerts.LOW_CONFIDENCE_THRESHOLDS,
        },
    }


def monitoring_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise log volume, time range, confidence and latest model metrics in `summary.json`."""
    log_df = read_prediction_log(spark, data_dir)
    folder = run_folder(spark, "summary", output_dir)
    activity_df, distribution = run_concurrently(
        spark,
        lambda: checkpoint(activity.overall_activity(log_df)),
        lambda: _write_distribution_section(log_df, folder),
    )
    write_document(
        spark,
        f"{folder}/summary.json",
        _fields(activity_df, _SUMMARY_EXPRS) | distribution,
    )
    return activity_df.selectExpr(*_SUMMARY_EXPRS)


def drift_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    metadata_path: str | None = None,
) -> DataFrame:
    """Detect feature drift in logged inputs against the training profile and write `drift.json`."""
    log_df = read_prediction_log(spark, data_dir)
    profile = read_profile(spark, data_dir, metadata_path)
    folder = run_folder(spark, "drift", output_dir)
    stats_df, report = _build_drift_report(log_df, profile, folder)
    write_document(spark, f"{folder}/drift.json", report)
    return stats_df.selectExpr(*_DRIFT_EXPRS)


def alert_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    metadata_path: str | None = None,
) -> DataFrame:
    """Write alerts and a retraining recommendation to `alerts.json`; never trigger retraining."""
    log_df = read_prediction_log(spark, data_dir)
    profile = read_profile(spark, data_dir, metadata_path)
    folder = run_folder(spark, "alerts", output_dir)
    stats_df, report = _build_alert_report(log_df, profile, folder)
    write_document(spark, f"{folder}/alerts.json", report)
    return stats_df.selectExpr(*_DECISION_EXPRS)


def kpi_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    metadata_path: str | None = None,
) -> DataFrame:
    """Compute the business dashboard's raw and formatted KPI values and write `dashboard.json`."""
    log_df = read_prediction_log(spark, data_dir)
    profile = read_profile(spark, data_dir, metadata_path)
    folder = run_folder(spark, "dashboard", output_dir)
    stats_df, report = _build_alert_report(log_df, profile, folder)
    kpi_exprs = {
        name: f"{expr}, {format_or_na(expr, fmt)}"
        for name, (expr, fmt) in _KPIS.items()
    }
    kpis_df = unpivot(
        stats_df,
        kpi_exprs | {"decision": "double(NULL), decision"},
        ("kpi", "valeur", "affichage"),
    )
    write_document(
        spark,
        f"{folder}/dashboard.json",
        {"kpis": kpis_df.toArrow().to_pylist()} | report,
    )
    return kpis_df
