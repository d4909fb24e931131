"""Streaming jobs that deduplicate and score prediction requests."""

from pyspark.sql import DataFrame, SparkSession

from escale.operators import scoring
from escale.operators.frames import union_all
from escale.plans.serving import load_scorer
from escale.schema import TABLE_SCHEMAS, to_ddl
from escale.session import run_concurrently
from escale.sources.workspace import checkpoint, output_folder
from escale.streaming.arrivals import deduplicate_stream, read_stream, run
from escale.streaming.tables import AppendTable

__all__ = ["stream_dedupe_requests", "stream_score_requests"]


def _read_deduplicated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_stream(
        read_stream(spark, data_dir, "scoring_requests"), ["request_id"]
    )


def stream_dedupe_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append incoming requests to the `requests` table, deduplicating replays by `request_id`."""
    folder = output_folder(spark, "request_landing", output_dir)
    requests_df = _read_deduplicated_requests(spark, data_dir)
    table = AppendTable(spark, f"{folder}/requests", requests_df.schema.toDDL())
    run(
        spark,
        requests_df.writeStream.outputMode("update").foreachBatch(table.append),
        folder,
    )
    return table.read().drop("batch_id")


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    metadata_path: str | None = None,
) -> DataFrame:
    """Score incoming requests into `prediction_log.jsonl`; invalid ones go to `quarantine`."""
    model = load_scorer(spark, data_dir, metadata_path)
    folder = output_folder(spark, "live_scoring", output_dir)
    requests_df = _read_deduplicated_requests(spark, data_dir)
    log_table = AppendTable(
        spark,
        f"{folder}/prediction_log.jsonl",
        to_ddl(TABLE_SCHEMAS["prediction_log"]),
        "json",
    )
    quarantine_table = AppendTable(
        spark,
        f"{folder}/quarantine",
        scoring.get_rejected_requests(requests_df).schema.toDDL(),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        checkpointed_df = checkpoint(batch_df)
        run_concurrently(
            spark,
            lambda: log_table.append(
                scoring.build_log_records(checkpointed_df, model), batch_id
            ),
            lambda: quarantine_table.append(
                scoring.get_rejected_requests(checkpointed_df), batch_id
            ),
        )

    run(
        spark,
        requests_df.writeStream.outputMode("update").foreachBatch(process_batch),
        folder,
    )
    return union_all(
        [log_table.read().drop("input"), quarantine_table.read().drop("input")]
    ).selectExpr(
        "request_id",
        "timestamp_utc",
        "coalesce(errors, array()) AS errors",
        "classe_predite",
        "libelle_prediction",
        "confidence",
        "low_confidence",
    )
