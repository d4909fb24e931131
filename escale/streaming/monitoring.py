"""Monitoring tables updated incrementally from the prediction log.

There is no watermark: a late row updates its event-time period whenever it arrives. State still
stays small because it holds one row per group rather than one per prediction.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from escale.functions.literals import is_in
from escale.functions.numbers import level
from escale.functions.times import utc_day
from escale.operators import activity, alerts, drift
from escale.operators.features import PRE_TRIP
from escale.operators.frames import aggregate, unpivot
from escale.plans.monitoring import read_profile
from escale.sources.workspace import checkpoint, output_folder
from escale.streaming.arrivals import read_stream, run
from escale.streaming.tables import KeyedTable

__all__ = [
    "stream_running_summary",
    "stream_low_confidence_windows",
    "stream_daily_drift",
]

_DAILY_DRIFT_SCHEMA = """jour date, feature string, n_values bigint, score double, level string,
    sample_size_warning boolean"""


def _upsert_aggregates(
    agg_df: DataFrame, key: Sequence[str], folder: str, name: str
) -> DataFrame:
    """Upsert a streaming aggregation into a table with one row per group and return its rows."""
    spark = agg_df.sparkSession
    table = KeyedTable(spark, f"{folder}/{name}", agg_df.schema.toDDL(), key)
    run(
        spark,
        agg_df.writeStream.outputMode("update").foreachBatch(table.upsert),
        folder,
    )
    return table.read()


def stream_running_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain counts and confidence per model and predicted label in the `summary` table."""
    summary_df = aggregate(
        read_stream(spark, data_dir, "prediction_log"),
        [
            f"{activity.MODEL_NAME_EXPR} AS model_name",
            f"{activity.PREDICTED_LABEL_EXPR} AS libelle_prediction",
        ],
        **activity.ACTIVITY_AGGREGATES,
    )
    folder = output_folder(spark, "running_summary", output_dir)
    return _upsert_aggregates(
        summary_df, ["model_name", "libelle_prediction"], folder, "summary"
    )


def stream_low_confidence_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain low-confidence rates and alert levels per sliding 7-day UTC window in `windows`."""
    log_df = read_stream(spark, data_dir, "prediction_log")
    windows_df = aggregate(
        log_df,
        ["window(timestamp_utc, '7 days', '1 day') AS week"],
        **activity.VOLUME_AGGREGATES,
    )
    level_expr = level(activity.LOW_CONFIDENCE_RATE, **alerts.LOW_CONFIDENCE_THRESHOLDS)
    rates_df = windows_df.selectExpr(
        "week.start AS window_start",
        "week.end AS window_end",
        *activity.VOLUME_AGGREGATES,
        f"{activity.LOW_CONFIDENCE_RATE} AS low_confidence_rate",
        f"if(nb_predictions < {alerts.MIN_SAMPLE_SIZE}, 'insufficient', {level_expr}) AS level",
    )
    folder = output_folder(spark, "confidence_windows", output_dir)
    return _upsert_aggregates(rates_df, ["window_start"], folder, "windows")


def stream_daily_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    metadata_path: str | None = None,
) -> DataFrame:
    """Maintain daily drift scores against the training profile in the `daily_drift` table.

    The stream keeps running aggregates and rescores the affected days after each batch.
    """
    folder = output_folder(spark, "daily_drift", output_dir)
    profile = read_profile(spark, data_dir, metadata_path)
    stats_df = _aggregate_daily_stats(read_stream(spark, data_dir, "prediction_log"))
    stats_table = KeyedTable(
        spark,
        f"{folder}/tallies",
        stats_df.schema.toDDL(),
        ["jour", "feature", "category"],
        snapshot_every=16,
    )
    scores_table = KeyedTable(
        spark, f"{folder}/daily_drift", _DAILY_DRIFT_SCHEMA, ["jour", "feature"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stats_table.upsert(batch_df.sortWithinPartitions("jour"), batch_id)
        days_df = stats_table.changed_by(batch_id).select("jour").distinct()
        # The files are sorted by day, so a range filter lets Parquet skip the pages of other days.
        in_range = col("jour").between(
            *days_df.selectExpr("min(jour)", "max(jour)").first()
        )
        affected_df = checkpoint(
            stats_table.read().filter(in_range).join(days_df, "jour", "left_semi")
        )
        scores_table.upsert(_compute_daily_drift_scores(affected_df, profile), batch_id)

    run(
        spark,
        stats_df.writeStream.outputMode("update").foreachBatch(process_batch),
        folder,
    )
    return scores_table.read()


def _aggregate_daily_stats(log_df: DataFrame) -> DataFrame:
    """Aggregate daily row counts (feature '*'), numeric counts and sums, and category counts."""
    exprs = {"*": "string(NULL), 0D"}
    exprs |= {name: f"string(NULL), double({name})" for name in PRE_TRIP.numeric}
    exprs |= {name: f"{name}, if({name} IS NULL, NULL, 0D)" for name in PRE_TRIP.text}
    features_df = drift.logged_features(log_df, f"{utc_day('timestamp_utc')} AS jour")
    unpivoted_df = unpivot(
        features_df, exprs, ("feature", "category", "value"), keep=["jour"]
    )
    return aggregate(
        unpivoted_df.filter("value IS NOT NULL"),
        ["jour", "feature", "category"],
        n_rows="count(*)",
        total="sum(value)",
    )


def _compute_daily_drift_scores(
    stats_df: DataFrame, profile: drift.Profile
) -> DataFrame:
    numeric_df, categorical_df = (
        stats_df.filter(is_in("feature", features))
        for features in (PRE_TRIP.numeric, PRE_TRIP.text)
    )
    warnings_df = stats_df.filter("feature = '*'").selectExpr(
        "jour", f"n_rows < {alerts.MIN_SAMPLE_SIZE} AS sample_size_warning"
    )
    scores_df = drift.scores_from_aggregates(
        numeric_df, categorical_df, profile, by=["jour"]
    )
    return scores_df.join(warnings_df, "jour")
