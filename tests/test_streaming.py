"""Test streaming jobs with out-of-order data, restarts and replayed micro-batches."""

import os
import random
import time
from pathlib import Path

import pytest

from escale.cli import discover_jobs
from escale.plans.reports import monitoring_summary
from escale.session import run_concurrently
from escale.sources.tables import literal_table
from escale.streaming.arrivals import (
    INTERVAL_SETTING,
    MAX_BYTES_SETTING,
    deduplicate_stream,
    read_stream,
)
from escale.streaming.feedback import stream_match_outcomes, stream_upsert_clean_trips
from escale.streaming.monitoring import stream_running_summary
from escale.streaming.requests import stream_dedupe_requests, stream_score_requests
from escale.streaming.tables import KeyedTable
from tests.support import (
    MONDAY,
    add_files,
    assert_same_rows,
    call,
    delivery,
    get_single_path,
    collect_records,
    report,
    request,
    run_reference_sql,
    read_stored_records,
)

STREAMED_TABLES = {
    "stream_dedupe_requests": ["scoring_requests"],
    "stream_score_requests": ["scoring_requests"],
    "stream_running_summary": ["prediction_log"],
    "stream_low_confidence_windows": ["prediction_log"],
    "stream_daily_drift": ["prediction_log"],
    "stream_match_outcomes": ["prediction_log", "trip_outcomes"],
    "stream_upsert_clean_trips": ["trip_deliveries"],
}


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after writing a batch."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_batching_and_restarts_do_not_change_results(
    spark, awkward_dir, tmp_path, name
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    add_files(
        data_dir,
        **{
            table: read_stored_records(awkward_dir, table)
            for table in ("served_model", "served_profile")
        },
    )
    rows_by_table = {
        table: read_stored_records(awkward_dir, table)
        for table in STREAMED_TABLES[name]
    }
    for rows in rows_by_table.values():
        random.Random(0).shuffle(rows)

    for batch_index in range(3):
        add_files(
            data_dir,
            **{table: rows[batch_index::3] for table, rows in rows_by_table.items()},
        )
        result_df = discover_jobs()[name](spark, str(data_dir), str(output_dir))
        if batch_index == 1:
            delete_last_commit(output_dir)
            discover_jobs()[name](spark, str(data_dir), str(output_dir))
    assert_same_rows(result_df, run_reference_sql(awkward_dir, name))


def test_monitoring_reads_log_written_by_streaming_scoring(spark, small_dir, tmp_path):
    scoring_dir = str(tmp_path / "live")
    summary_dir = str(tmp_path / "summary")
    add_files(tmp_path, served_model=read_stored_records(small_dir, "served_model"))
    for batch in ([request(1), request(2, saison="")], [request(1), request(3)]):
        stream_score_requests(
            spark, add_files(tmp_path, scoring_requests=batch), scoring_dir
        )
        [summary] = collect_records(
            stream_running_summary(spark, scoring_dir, summary_dir)
        )
    assert (summary["nb_predictions"], summary["last_prediction_utc"]) == (2, MONDAY)
    assert monitoring_summary(spark, scoring_dir).first().nb_predictions == 2


def test_deduplication_uses_jvm_partial_aggregation_before_shuffle(spark, tmp_path):
    data_dir = add_files(
        tmp_path, scoring_requests=[request(1)] * 50 + [request(2, saison=None)]
    )
    deduplicated_df = deduplicate_stream(
        read_stream(spark, data_dir, "scoring_requests"), ["request_id"]
    )
    writer = (
        deduplicated_df.writeStream.outputMode("update")
        .format("noop")
        .trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=str(tmp_path / "checkpoint"))
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert "partial_first" in plan.rpartition("Exchange")[2]
    assert "Python" not in plan and "Arrow" not in plan
    assert query.lastProgress.sink.numOutputRows == 2


def test_reads_file_with_old_modification_time(spark, tmp_path):
    output_dir = str(tmp_path / "output")
    stream_dedupe_requests(
        spark, add_files(tmp_path, scoring_requests=[request(1)]), output_dir
    )
    add_files(tmp_path, scoring_requests=[request(2)])
    os.utime(tmp_path / "scoring_requests.parquet" / "1.parquet", (1000, 1000))
    assert stream_dedupe_requests(spark, str(tmp_path), output_dir).count() == 2


def test_stream_keeps_running_with_trigger_interval(spark, tmp_path, configure):
    configure({INTERVAL_SETTING: "100 milliseconds"})
    data_dir = add_files(tmp_path, prediction_log=[call(1)])
    staging_dir = Path(add_files(tmp_path / "later", prediction_log=[call(2)]))

    def add_file_and_stop_query() -> None:
        deadline = time.monotonic() + 60
        while not spark.streams.active and time.monotonic() < deadline:
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            get_single_path(staging_dir.glob("*/*")).rename(
                tmp_path / "prediction_log.parquet" / "later.parquet"
            )
            # Wait twice: the first call may return based on a file listing that predates the new file.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()

    summary_df, _ = run_concurrently(
        spark, lambda: stream_running_summary(spark, data_dir), add_file_and_stop_query
    )
    assert summary_df.first().nb_predictions == 2


def test_keyed_table_keeps_highest_version_across_snapshots(spark, tmp_path):
    schema = "id int, version int"
    table = KeyedTable(
        spark, str(tmp_path), schema, ["id"], ["version"], snapshot_every=2
    )
    assert table.read().collect() == []
    for batch_id, version in enumerate([1, 5, 2, 3]):
        changes_df = literal_table(
            spark,
            [{"id": 9, "version": version}, {"id": batch_id, "version": 0}],
            schema,
        )
        table.upsert(changes_df, batch_id)
        table.upsert(changes_df, batch_id)
    assert sorted(table.read().collect()) == [(0, 0), (1, 0), (2, 0), (3, 0), (9, 5)]
    batch_types = [
        batch_dir.name.partition("-")[2] for batch_dir in sorted(tmp_path.iterdir())
    ]
    assert batch_types == ["snapshot", "changes", "snapshot", "changes"]


def test_invalid_delivery_deletes_trip_and_is_quarantined(spark, tmp_path, configure):
    configure({MAX_BYTES_SETTING: "1"})
    invalid = delivery(2, 7, minute=5, satisfaction_client="0", prix_vol="9999")
    for batch in (
        [delivery(1, 7), delivery(4, 8)],
        [invalid],
        [delivery(3, 7, minute=1), invalid],
    ):
        add_files(tmp_path, trip_deliveries=batch)
    current_df = stream_upsert_clean_trips(
        spark, str(tmp_path), str(tmp_path / "output")
    )
    assert [row.trip_id for row in current_df.collect()] == [8]
    quarantine = KeyedTable(
        spark,
        f"{tmp_path}/output/quarantine",
        "delivery_id bigint, broken_rule string",
        ["delivery_id"],
    )
    assert quarantine.read().collect() == [(2, "cible_satisfaction_client_valide")]


def test_outcome_joins_late_prediction_without_duplicates(spark, tmp_path):
    output_dir = str(tmp_path / "output")
    data_dir = add_files(
        tmp_path, prediction_log=[call(2)], trip_outcomes=[report(1, 3, 5)] * 2
    )
    assert stream_match_outcomes(spark, data_dir, output_dir).isEmpty()
    add_files(
        tmp_path,
        prediction_log=[call(1)] * 2,
        trip_outcomes=[report(1, 3, 5), report(1, 4, 1)],
    )
    matched_df = stream_match_outcomes(spark, data_dir, output_dir)
    actual = matched_df.select("request_id", "satisfaction_client", "correct").collect()
    assert sorted(actual) == [(1, 1, False), (1, 5, True)]
