"""Tests for monitoring reports and alert decisions."""

import json

import pytest
from py4j.protocol import Py4JError

from escale.plans.reports import (
    alert_report,
    drift_report,
    kpi_dashboard,
    monitoring_summary,
)
from escale.sources import storage
from escale.sources.documents import (
    PREVIEW_ROWS,
    read_document,
    read_table_section,
    write_table_section,
    write_document,
)
from tests.support import add_files, call, collect_by_key, get_single_path

PROFILE = [
    {"feature": "budget_total", "n_values": 2, "mean": 3000.0, "std": 250.0},
    {
        "feature": "destination",
        "n_values": 2,
        "distribution": [{"category": "valmirande", "share": 1.0}],
    },
]
RETRAIN = "review_and_prepare_retraining"
REVIEW = "monitor_and_review"


def calls(n_calls: int, n_low_confidence: int = 0, **inputs) -> list[dict]:
    return [
        call(
            n,
            inputs=inputs,
            low_confidence=n < n_low_confidence,
            confidence=0.4 if n < n_low_confidence else 0.8,
        )
        for n in range(n_calls)
    ]


@pytest.mark.parametrize(
    ("log", "profile", "alerts", "features", "decision"),
    [
        (calls(20, 7), PROFILE, [], [], "no_action"),
        (
            calls(20, 8, budget_total=3250.0),
            PROFILE,
            ["confidence:warning", "drift:warning"],
            ["budget_total"],
            REVIEW,
        ),
        (calls(20, 12), PROFILE, ["confidence:critical"], [], RETRAIN),
        (
            calls(20, destination="ailleurs", budget_total=3250.0),
            PROFILE,
            ["drift:critical"],
            ["destination"],
            RETRAIN,
        ),
        (
            calls(19, 19, destination="ailleurs"),
            PROFILE,
            ["sample_size:warning", "confidence:critical"],
            [],
            REVIEW,
        ),
        (calls(1), [], ["sample_size:warning", "drift:warning"], [], REVIEW),
        ([], [], [], [], "collect_predictions"),
    ],
    ids=[
        "calm",
        "warnings",
        "unsure",
        "drifting",
        "small sample",
        "no profile",
        "no calls",
    ],
)
def test_alerts_and_decision(spark, tmp_path, log, profile, alerts, features, decision):
    data_dir = add_files(tmp_path, prediction_log=log, served_profile=profile)
    report = alert_report(spark, data_dir, str(tmp_path)).first()
    assert (report.alerts, report.drift_features, report.decision) == (
        alerts,
        features,
        decision,
    )
    assert (report.status, report.nb_predictions) == (
        "ok" if log else "no_data",
        len(log),
    )
    assert report.retraining_recommended == (decision == RETRAIN)
    assert report.requires_human_review == bool(alerts)
    assert len(set(report.recommendations) - {None}) == len(report.recommendations) > 0
    document = json.loads(get_single_path(tmp_path.glob("*/alerts.json")).read_text())
    assert document["summary"]["nb_predictions"] == len(log)
    assert document["drift"]["nb_predictions_analyzed"] == len(log)
    assert document["thresholds"]["minimum_sample_size"] == 20


def test_drift_is_reported_for_small_samples(spark, tmp_path):
    log = calls(1, budget_total=20_000.0, destination="ailleurs")
    data_dir = add_files(tmp_path, prediction_log=log, served_profile=PROFILE)
    assert drift_report(spark, data_dir, str(tmp_path)).first() == (
        "ok",
        1,
        True,
        2,
        [],
        ["budget_total", "destination"],
    )
    document = json.loads(get_single_path(tmp_path.glob("*/drift.json")).read_text())
    assert document["numeric_drift"][0]["normalized_mean_shift"] == 68
    assert document["unknown_categories"]["first_rows"] == [
        {"feature": "destination", "category": "ailleurs", "n_rows": 1}
    ]


def test_latest_metrics_are_selected_by_timestamp_then_request_id(spark, tmp_path):
    log = [
        call(2**63 - 1, day=0, model_metrics={"accuracy": 0.1, "macro_f1": 0.1}),
        call(-3, day=1, model_metrics={"accuracy": 0.2}),
        call(-(2**63), day=1, model_metrics={"accuracy": 0.3, "macro_f1": 0.3}),
        call(4, day=2, model_metrics={}),
    ]
    summary = monitoring_summary(spark, add_files(tmp_path, prediction_log=log)).first()
    assert (summary.latest_accuracy, summary.latest_macro_f1) == (0.2, None)


def test_missing_inputs_return_status_without_raising(spark, tmp_path):
    missing_path = str(tmp_path / "nowhere")
    assert monitoring_summary(spark, missing_path).first() == (
        0,
        None,
        None,
        0,
        *[None] * 5,
    )
    assert drift_report(spark, missing_path).first() == (
        "no_predictions",
        0,
        *[None] * 4,
    )
    no_profile_df = drift_report(
        spark, add_files(tmp_path, prediction_log=calls(2)), metadata_path=missing_path
    )
    assert no_profile_df.first() == ("no_reference_profile", 2, *[None] * 4)


def test_dashboard_kpi_values_and_formatting(spark, tmp_path):
    dissatisfied_prediction = call(
        9,
        libelle_prediction="insatisfait_1_2",
        confidence=None,
        model_metrics={"accuracy": 0.45678},
    )
    data_dir = add_files(
        tmp_path,
        prediction_log=[*calls(2, 1), dissatisfied_prediction] * 400,
        served_profile=PROFILE,
    )
    kpis = collect_by_key(kpi_dashboard(spark, data_dir, str(tmp_path)), "kpi")
    assert kpis["taux_insatisfait"]["valeur"] == pytest.approx(100 / 3)
    assert {name: kpi["affichage"] for name, kpi in kpis.items()} == {
        "predictions": "1200",
        "taux_insatisfait": "33.3 %",
        "faible_confiance": "33.3 %",
        "confiance_moyenne": "0.600",
        "accuracy": "0.457",
        "balanced_accuracy": "N/A",
        "macro_f1": "N/A",
        "decision": "no_action",
    }
    document = json.loads(
        get_single_path(tmp_path.glob("*/dashboard.json")).read_text()
    )
    distribution = document["summary"]["distribution"]["first_rows"]
    counts = {row["valeur"]: row["nombre"] for row in distribution}
    assert counts == {"insatisfait_1_2": 400, "satisfait_4_5": 800, "linear": 1200}


@pytest.mark.parametrize("n_rows", [0, 3, 10_001])
def test_table_section_structure_is_independent_of_row_count(spark, tmp_path, n_rows):
    section = write_table_section(spark.range(n_rows), str(tmp_path / "table"))
    assert list(section) == ["path", "first_rows"]
    assert len(section["first_rows"]) == min(n_rows, PREVIEW_ROWS)
    assert read_table_section(spark, section, "id bigint").count() == n_rows


def test_interrupted_write_preserves_existing_document(spark, tmp_path):
    path = str(tmp_path / "manifest.json")
    write_document(spark, path, {"version": 1})
    write_document(spark, path, {"version": 2})
    with pytest.raises(Py4JError):
        storage.write_bytes(
            spark, path, "no bytes, so the write fails after it has begun"
        )
    assert read_document(spark, path) == {"version": 2}
