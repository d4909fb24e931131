"""Scoring jobs for prediction requests and uploaded files.

The jobs score with the `served_model` table, or the trained model referenced by `metadata_path`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from escale.functions.times import utc_day
from escale.learning.models import TrainedModel
from escale.operators import scoring, uploads
from escale.operators.ordering import Ordered
from escale.operators.validation import validate
from escale.schema import INPUTS
from escale.session import run_concurrently
from escale.sources.csv_files import write_csv
from escale.sources.documents import read_document
from escale.sources.ledgers import append_new
from escale.sources.loose_files import read_uploaded_files
from escale.sources.tables import read_table
from escale.sources.workspace import checkpoint, output_folder, run_folder

__all__ = [
    "validate_requests",
    "score_requests",
    "flag_risky_requests",
    "scenario_scores",
    "score_csv_uploads",
    "upload_file_digests",
]


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read pending scoring requests, deduplicating replays by `request_id`."""
    return read_table(spark, data_dir, "scoring_requests").dropDuplicates(
        ["request_id"]
    )


def load_trained_model(spark: SparkSession, metadata_path: str) -> TrainedModel:
    """Load the model referenced by a metadata file and check that their features match."""
    metadata = read_document(spark, metadata_path)
    model = TrainedModel.load(spark, metadata["model_path"])
    if set(metadata["feature_columns"]) != set(model.preparation.features.names):
        raise ValueError(
            f"{metadata_path} lists other features than its model was fitted on"
        )
    return model


def load_scorer(
    spark: SparkSession, data_dir: str, metadata_path: str | None = None
) -> scoring.Scorer:
    """Load the scoring model; if it is missing, fail before anything is scored or written."""
    if metadata_path:
        return load_trained_model(spark, metadata_path)
    return scoring.ServedModel(read_table(spark, data_dir, "served_model"))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every request against the input rules, and normalise the accepted ones."""
    return validate(read_requests(spark, data_dir).drop("received_at"))


def score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    metadata_path: str | None = None,
) -> DataFrame:
    """Score the valid requests, append the new ones to `prediction_log.jsonl` and return that log.

    Invalid requests go to `rejected` with their reasons. Both tables are partitioned by month.
    """
    model = load_scorer(spark, data_dir, metadata_path)
    requests_df = read_table(spark, data_dir, "scoring_requests")
    folder = output_folder(spark, "scoring", output_dir)
    predictions_df = scoring.build_log_records(
        requests_df.dropDuplicates(["request_id"]), model
    )
    rejected_df = scoring.get_rejected_requests(requests_df).dropDuplicates(
        ["request_id"]
    )
    append = partial(append_new, key="request_id", dated_by="timestamp_utc")
    log_df, _ = run_concurrently(
        spark,
        lambda: append(
            predictions_df, f"{folder}/prediction_log.jsonl", file_format="json"
        ),
        lambda: append(rejected_df, f"{folder}/rejected"),
    )
    return log_df.drop("objective", "model_name", "input", "model_metrics")


def flag_risky_requests(
    spark: SparkSession, data_dir: str, n_reasons: int = 3
) -> DataFrame:
    """Rank each day's predicted-dissatisfied requests by descending risk, with top risk factors."""
    model = scoring.ServedModel(read_table(spark, data_dir, "served_model"))
    accepted_df = validate(read_requests(spark, data_dir)).filter("accepted")
    risky_df = scoring.with_prediction(accepted_df, model).filter("classe_predite = 0")
    explained_df = model.with_reasons(
        risky_df, favoured=0, over=2, limit=n_reasons
    ).selectExpr(
        "request_id",
        f"{utc_day('received_at')} AS jour",
        "probabilities[0].probabilite AS risk",
        "low_confidence",
        "reasons",
        "contributions",
    )
    ranking = Ordered(
        checkpoint(explained_df), [desc("risk"), "request_id"], within=["jour"]
    )
    return ranking.with_position().select(
        "request_id", "jour", "rang", *explained_df.columns[2:]
    )


def scenario_scores(
    spark: SparkSession, data_dir: str, metadata_path: str | None = None
) -> DataFrame:
    """Score each valid request under each of the four lodging types, for advisers to compare."""
    accepted_df = validate_requests(spark, data_dir).filter("accepted")
    return scoring.score_lodging_scenarios(
        accepted_df, load_scorer(spark, data_dir, metadata_path)
    )


def score_csv_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    metadata_path: str | None = None,
    uploads_path: str | None = None,
) -> DataFrame:
    """Score uploaded CSV files record by record; invalid records or files do not fail the job.

    Scored records go to `scored.csv`. Failed records go to `failed`, as do files with missing
    columns (reported as line -1). If `uploads_path` is set, its files are scored instead of the
    `csv_uploads` table, and the `files` output maps each file to its `upload_id`.
    """
    model = load_scorer(spark, data_dir, metadata_path)
    folder = run_folder(spark, "uploads", output_dir)
    if uploads_path:
        files_df = read_uploaded_files(spark, uploads_path)
        files_df.drop("csv_text").write.parquet(f"{folder}/files")
    else:
        files_df = read_table(spark, data_dir, "csv_uploads")
    results_df = checkpoint(uploads.score_files(files_df, model))
    scored_df = results_df.filter("size(errors) = 0").select(
        "upload_id", "ligne", *INPUTS, *uploads.PREDICTION_COLUMNS
    )
    failed_df = results_df.filter("size(errors) > 0").select(
        "upload_id", "ligne", "errors", "missing_columns"
    )
    run_concurrently(
        spark,
        lambda: write_csv(scored_df, f"{folder}/scored.csv"),
        lambda: failed_df.write.parquet(f"{folder}/failed"),
    )
    return results_df.select(
        "upload_id", "ligne", "errors", *uploads.PREDICTION_COLUMNS
    )


def upload_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each uploaded file's SHA-256 and size, and the first upload with identical content."""
    return uploads.compute_file_digests(read_table(spark, data_dir, "csv_uploads"))
