"""Streaming jobs for post-trip feedback: satisfaction reports and newly rated trips."""

from pyspark.sql import DataFrame, SparkSession

from escale.operators import cleaning, deliveries, outcomes
from escale.operators.frames import aggregate, latest_per_key, union_all, with_columns
from escale.operators.outcomes import REPORTING_WINDOW_MICROSECONDS
from escale.schema import TRIP_COLUMNS
from escale.session import run_concurrently
from escale.sources.workspace import cached, output_folder
from escale.streaming.arrivals import deduplicate_stream, read_stream, run
from escale.streaming.tables import AppendTable, KeyedTable

__all__ = ["stream_match_outcomes", "stream_upsert_clean_trips"]

_MATCH_SCHEMA = """request_id bigint, reported_at timestamp, satisfaction_client int,
    timestamp_utc timestamp, classe_predite int, classe int, correct boolean"""


def stream_match_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join prediction calls to their reports, in either arrival order, and append to `matches`.

    Either side may be arbitrarily late, so a stream-stream join could never evict its state, and
    would keep all reports for a hot key on one task. Instead, deduplicated calls and reports are
    stored in the `events` table, and each batch is joined with the stored events within 60 days of
    its event-time range.
    """
    folder = output_folder(spark, "outcome_matching", output_dir)
    calls_df = read_stream(spark, data_dir, "prediction_log").selectExpr(
        "'call' AS kind",
        "request_id",
        "unix_micros(timestamp_utc) AS micros",
        "classe_predite AS value",
    )
    reports_df = (
        read_stream(spark, data_dir, "trip_outcomes")
        .filter(cleaning.VALID_RATING)
        .selectExpr(
            "'report' AS kind",
            "request_id",
            "unix_micros(reported_at) AS micros",
            "satisfaction_client AS value",
        )
    )
    events_df = deduplicate_stream(calls_df.unionByName(reports_df), calls_df.columns)
    events_table = AppendTable(spark, f"{folder}/events", events_df.schema.toDDL())
    matches_table = AppendTable(spark, f"{folder}/matches", _MATCH_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events_table.append(batch_df, batch_id)
        matches_table.append(_new_matches(events_table.read(), batch_id), batch_id)

    run(
        spark,
        events_df.writeStream.outputMode("update").foreachBatch(process_batch),
        folder,
    )
    return matches_table.read().drop("batch_id")


def _new_matches(events_df: DataFrame, batch_id: int) -> DataFrame:
    """Return the call-report pairs whose later-arriving event is in this batch."""

    def join_events(
        call_source_df: DataFrame, report_source_df: DataFrame
    ) -> DataFrame:
        def select_events(
            df: DataFrame, kind: str, time_col: str, value_col: str
        ) -> DataFrame:
            exprs = (
                "request_id",
                f"timestamp_micros(micros) AS {time_col}",
                f"value AS {value_col}",
            )
            return df.filter(f"kind = '{kind}'").selectExpr(*exprs)

        return outcomes.match_reports(
            select_events(call_source_df, "call", "timestamp_utc", "classe_predite"),
            select_events(
                report_source_df, "report", "reported_at", "satisfaction_client"
            ),
        )

    new_df = events_df.filter(f"batch_id = {batch_id}")
    min_micros, max_micros = aggregate(
        new_df, first="coalesce(min(micros), 0)", last="coalesce(max(micros), 0)"
    ).first()
    window = REPORTING_WINDOW_MICROSECONDS
    prior_df = events_df.filter(
        f"batch_id < {batch_id} AND micros BETWEEN {min_micros - window} AND {max_micros + window}"
    )
    return union_all(
        [
            join_events(prior_df.unionByName(new_df), new_df),
            join_events(new_df, prior_df),
        ]
    )


def stream_upsert_clean_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest delivery of each trip into the `trips` table and return the clean trips.

    A latest delivery that fails validation stays in the table as a tombstone, so that an older one
    cannot restore the trip. Every invalid delivery goes to `quarantine` with its `broken_rule`.
    """
    folder = output_folder(spark, "clean_deliveries", output_dir)
    normalized_df = cleaning.normalize(read_stream(spark, data_dir, "trip_deliveries"))
    validated_df = with_columns(normalized_df, broken_rule=cleaning.FIRST_FAILED_RULE)
    schema = validated_df.schema.toDDL()
    trips_table = KeyedTable(
        spark,
        f"{folder}/trips",
        schema,
        ["trip_id"],
        deliveries.RECENCY,
        snapshot_every=32,
    )
    quarantine_table = KeyedTable(
        spark, f"{folder}/quarantine", schema, ["delivery_id"], snapshot_every=32
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            invalid_df = cached_df.filter("broken_rule IS NOT NULL").dropDuplicates(
                ["delivery_id"]
            )
            run_concurrently(
                spark,
                lambda: trips_table.upsert(
                    latest_per_key(cached_df, ["trip_id"], deliveries.RECENCY), batch_id
                ),
                lambda: quarantine_table.upsert(invalid_df, batch_id),
            )

    run(spark, validated_df.writeStream.foreachBatch(process_batch), folder)
    return cleaning.clean(trips_table.read()).select(
        *TRIP_COLUMNS, "delivery_id", "received_at"
    )
