"""Test the outputs and rerun behavior of the scoring, loading and tracking jobs."""

import csv
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from escale.operators.log_lines import MalformedLogError
from escale.plans.monitoring import load_prediction_log
from escale.plans.reports import monitoring_summary
from escale.plans.serving import score_csv_uploads, score_requests
from tests.support import (
    INPUTS,
    MONDAY,
    add_files,
    collect_by_key,
    get_single_path,
    collect_records,
    request,
    read_stored_records,
)


@pytest.fixture
def served_dir(small_dir, tmp_path) -> Path:
    add_files(
        tmp_path / "data", served_model=read_stored_records(small_dir, "served_model")
    )
    return tmp_path / "data"


def test_rerun_logs_only_new_requests(spark, served_dir, tmp_path):
    output_dir = tmp_path / "output"
    add_files(
        served_dir,
        scoring_requests=[request(1), request(1), request(2, prix_vol="3001")],
    )
    score_requests(spark, str(served_dir), str(output_dir))
    add_files(served_dir, scoring_requests=[request(1), request(3, saison=" ÉTÉ ")])
    assert sorted(
        collect_by_key(
            score_requests(spark, str(served_dir), str(output_dir)), "request_id"
        )
    ) == [1, 3]

    log_text = "".join(
        file.read_text("utf-8")
        for file in output_dir.glob("prediction_log.jsonl/*/part-*")
    )
    assert log_text.count('"saison":"été"') == len(log_text.splitlines()) == 2
    [rejected] = pq.read_table(output_dir / "rejected").to_pylist()
    assert (rejected["errors"], rejected["input"]["prix_vol"]) == (
        ["budget_coherence"],
        "3001",
    )
    summary = collect_records(monitoring_summary(spark, str(output_dir)))[0]
    assert (summary["nb_predictions"], summary["first_prediction_utc"]) == (2, MONDAY)


def test_rerun_prunes_log_partitions_by_request_month(spark, small_dir, tmp_path):
    output_dir = tmp_path / "output"
    model = read_stored_records(small_dir, "served_model")
    may_requests = [request(n, received_at=MONDAY.replace(month=5)) for n in (2, 3)]
    first_dir = add_files(
        tmp_path / "1",
        served_model=model,
        scoring_requests=[request(1), may_requests[0]],
    )
    score_requests(spark, first_dir, str(output_dir))
    # Write a deliberately corrupt file so that any job reading the March partition fails.
    (output_dir / "prediction_log.jsonl/month=2026-03-01/part-0.json.gz").write_bytes(
        b"no archive"
    )
    second_dir = add_files(
        tmp_path / "2", served_model=model, scoring_requests=may_requests
    )
    score_requests(spark, second_dir, str(output_dir))
    log_df = spark.read.json(f"{output_dir}/prediction_log.jsonl/month=2026-05-01")
    assert sorted(collect_by_key(log_df, "request_id")) == [2, 3]


def test_scoring_fails_when_model_is_missing_or_empty(spark, tmp_path):
    data_dir = add_files(tmp_path, scoring_requests=[request(1)])
    with pytest.raises(FileNotFoundError, match="served_model"):
        score_requests(spark, data_dir, str(tmp_path / "output"))
    with pytest.raises(ValueError, match="no usable term"):
        score_requests(
            spark, add_files(tmp_path, served_model=[]), str(tmp_path / "output")
        )
    assert not (tmp_path / "output").exists()


def test_uploads_are_written_as_scored_and_failed_records(spark, served_dir, tmp_path):
    header = ",".join(INPUTS)
    valid_row = ",".join(INPUTS.values())
    csv_texts = [
        f"{header}\n{valid_row.replace('10', '0')}\n{valid_row}\n",
        header.replace("saison", "season"),
    ]
    add_files(
        served_dir,
        csv_uploads=[
            {"upload_id": n, "csv_text": text} for n, text in enumerate(csv_texts)
        ],
    )
    score_csv_uploads(spark, str(served_dir), str(tmp_path))

    readers = (
        csv.DictReader(file.read_text("utf-8").splitlines())
        for file in tmp_path.glob("*/scored.csv/part-*")
    )
    [scored] = (row for reader in readers for row in reader)
    assert (scored["ligne"], scored["saison"]) == ("1", "été") and scored[
        "libelle_prediction"
    ]
    assert pq.read_table(get_single_path(tmp_path.glob("*/failed"))).sort_by(
        "upload_id"
    ).to_pylist() == [
        {
            "upload_id": 0,
            "ligne": 0,
            "errors": ["duree_jours"],
            "missing_columns": None,
        },
        {
            "upload_id": 1,
            "ligne": -1,
            "errors": ["colonnes_manquantes"],
            "missing_columns": ["saison"],
        },
    ]


def test_malformed_log_lines_are_quarantined_or_raise_in_strict_mode(spark, tmp_path):
    # The second line is deliberately truncated.
    lines = [
        {"line_id": n, "line_text": text}
        for n, text in enumerate(['{"confidence": 0.5}', '{"conf', " "])
    ]
    data_dir = add_files(tmp_path, prediction_log_lines=lines)
    with pytest.raises(MalformedLogError, match="line 1"):
        load_prediction_log(spark, data_dir, str(tmp_path), strict=True)
    log_df = load_prediction_log(spark, data_dir, str(tmp_path))
    assert pq.read_table(get_single_path(tmp_path.glob("*/predictions")))[
        "confidence"
    ].to_pylist() == [0.5]
    assert pq.read_table(
        get_single_path(tmp_path.glob("*/quarantine"))
    ).to_pylist() == [lines[1]]

    missing_log_df = load_prediction_log(spark, str(tmp_path / "nowhere"))
    assert missing_log_df.isEmpty() and missing_log_df.dtypes == log_df.dtypes


def test_reads_standalone_csv_and_log_files(spark, served_dir, tmp_path):
    upload_path = tmp_path / "few.csv"
    log_path = tmp_path / "calls.log"
    upload_path.write_text(
        f"{','.join(INPUTS)}\n{','.join(INPUTS.values())}\n", encoding="utf-8-sig"
    )
    [scored] = score_csv_uploads(
        spark, str(served_dir), str(tmp_path), None, str(upload_path)
    ).collect()
    [file_record] = pq.read_table(get_single_path(tmp_path.glob("*/files"))).to_pylist()
    assert scored[:3] == (file_record["upload_id"], 0, []) and file_record[
        "file_name"
    ].endswith("few.csv")

    assert load_prediction_log(spark, str(tmp_path), log_path=str(log_path)).isEmpty()
    # The last line is deliberately truncated.
    log_path.write_text('{"confidence": 0.5}\n\n{"conf')
    log_df = load_prediction_log(spark, str(tmp_path), log_path=str(log_path))
    assert log_df.select("line_id", "malformed").collect() == [(1, False), (3, True)]
