"""A copy of the sample tables with hot keys and with odd rows, all made up for the tests."""

import json
from pathlib import Path

from tests.support import (
    INPUTS,
    add_files,
    call,
    delivery,
    report,
    request,
    read_stored_records,
    trip,
)

HOT_KEY_ID = 7
HEADER = ",".join(INPUTS)
RECORD = ",".join(INPUTS.values())

EDGE_CASE_NUMBERS = [
    "5.",
    ".5",
    "+1e2",
    "1e400",
    "-0",
    "0x10",
    "1_000",
    "٣",
    "7d",
    "inf",
    "1e",
    ".",
    " 3\n",
]
EDGE_CASE_TEXTS = [
    "",
    " ",
    "NaN",
    " N/A ",
    "nan nan",
    "\u2003ÉTÉ\u3000",
    "a=b",
    "l'île ${x} \\",
    "😊",
    "\uffee",
]


def _trips(sample: list[dict]) -> list[dict]:
    numeric_cols = (
        "budget_total",
        "duree_jours",
        "prix_vol",
        "satisfaction_client",
        "respect_budget",
    )
    text_cols = ("client_type", "destination", "imprevus", "retour_client")
    return [
        *sample,
        *[trip(HOT_KEY_ID)] * 400,
        *(row | {"trip_id": HOT_KEY_ID} for row in sample[:400]),
        *(
            trip(10, **{column: value})
            for column in numeric_cols
            for value in EDGE_CASE_NUMBERS
        ),
        *(
            trip(11, **{column: value})
            for column in text_cols
            for value in EDGE_CASE_TEXTS
        ),
        {"trip_id": 12},
        {"trip_id": 13, "satisfaction_client": "4.9"},
        trip(14, imprevus=None, reorganisation_necessaire="1"),
        trip(15, prix_vol="3000"),
        trip(16, retour_client="vue splendide, l'hôtel bruyant " * 3000 + "épuisant"),
    ]


def _add_log_edge_cases(sample: list[dict]) -> list[dict]:
    malformed_probabilities = [
        {"classe": 0, "probabilite": 0.2},
        {"classe": 0, "probabilite": 0.3},
        {"classe": 2},
        None,
    ]
    return [
        *sample,
        *[call(HOT_KEY_ID, confidence=0.4, low_confidence=True)] * 300,
        call(10, input=None, confidence=None, low_confidence=True, model_name=None),
        call(11, inputs={"duree_jours": 0, "budget_total": 0.0, "destination": ""}),
        call(
            12,
            day=-1e-9,
            probabilities=malformed_probabilities,
            libelle_prediction=None,
        ),
        *(
            row | {"request_id": -n, "classe_predite": 9}
            for n, row in enumerate(sample[::50])
        ),
        call(13, day=400, model_metrics={"test_rows": 5.0}),
        call(14, day=401, model_metrics={}),
        call(15, day=-25_000.5),
    ]


def _add_log_line_edge_cases(sample: list[dict]) -> list[dict]:
    lines = [
        "{}",
        "\u00a0 ",
        '{"objective": "a"}{"objective": "b"}',
        '{"objective": "a"}, {"objective": "b"}',
        '{"objective": "a"}] trailing',
        "{'objective': 'a'}",
        '[{"objective": "a"}]',
        '"text"',
        ' {"input": {}, "probabilities": [], "model_metrics": null, "objective": "\\u00e9t"} ',
        '{"confidence": "haute", "probabilities": [null, {"classe": "un", "probabilite": 1}]}',
        '{"timestamp_utc": "2026-03-29T02:30:00.000001"}',
        '{"timestamp_utc": "2026-03-08T02:30:00-03:30"}',
        '{"timestamp_utc": "2026-02-30T00:00:00Z", "Objective": "other case"}',
    ]
    return [
        *sample,
        *(
            {"line_id": -index, "line_text": line}
            for index, line in enumerate(lines, 1)
        ),
    ]


def _add_upload_edge_cases(sample: list[dict]) -> list[dict]:
    csv_texts = [
        "",
        "\n\r\n",
        HEADER,
        f"\ufeff\r\n{HEADER}\r\n\r\n{RECORD}\r\n{RECORD}",
        f'destination,{HEADER}\nfirst,{RECORD},extra\n,{RECORD}\n \n""\n,,\n',
        f'note,{HEADER}\n"a ""b"",\r\n\nc\\",{RECORD}\n',
        f"{HEADER.upper()}\n{RECORD}\n",
        f"{HEADER}\n" + f"{RECORD}\n" * 600,
        f'{HEADER},note\n{RECORD},"' + 'long ""cell"", ' * 5000 + '"\n',
    ]
    return [
        *sample,
        *(
            {"upload_id": -index, "csv_text": text}
            for index, text in enumerate(csv_texts * 2, 1)
        ),
    ]


def _add_run_edge_cases(sample: list[dict]) -> list[dict]:
    threshold_metrics = {
        "accuracy": 0.2936,
        "balanced_accuracy": 0.3,
        "macro_f1": 0.2862,
        "train_rows": 1000,
    }
    documents = [
        "{}",
        "[]",
        "{} {}",
        json.dumps(
            {"created_at_utc": "2026-06-06T00:00:00", "metrics": threshold_metrics}
        ),
        json.dumps(
            {
                "created_at_utc": "2026-06-06T01:00:00+02:00",
                "metrics": {"accuracy": "0.9"},
            }
        ),
        json.dumps(
            {
                "metrics": {"flag": True, "tiny": 1e-7, "list": [1]},
                "feature_columns": [],
            }
        ),
    ]
    return [
        *sample,
        *(
            {"run_id": -index, "metadata_json": text}
            for index, text in enumerate(documents, 1)
        ),
    ]


def _add_model_edge_cases(sample: list[dict]) -> list[dict]:
    defaults = {
        "fill_value": 0.0,
        "lower_bound": 0.0,
        "upper_bound": 1.0,
        "center": 0.0,
        "spread": 1.0,
    }
    defaults |= {"weight_0": 0.3, "weight_1": -0.1, "weight_2": 0.2}
    return [
        *sample,
        defaults | {"term": "destination=a=b", "center": 0.25, "spread": 0.0},
        defaults | {"term": "saison=", "fill_value": 0.5, "upper_bound": 0.75},
        *(
            defaults | {"term": ignored}
            for ignored in ("saison", "prix_vol=600", "imprevus=aucun")
        ),
    ]


def write_edge_case_tables(sample_dir: Path, folder: Path) -> None:
    def read_sample(table_name: str) -> list[dict]:
        return read_stored_records(sample_dir, table_name)

    null_overrides = {
        "saison": {"distribution": None},
        "prix_vol": {"std": None},
        "sejour_long": {"mean": None},
    }
    add_files(
        folder,
        trips=_trips(read_sample("trips")),
        trip_deliveries=[
            *read_sample("trip_deliveries"),
            *(
                delivery(-n, HOT_KEY_ID, minute=n % 7, prix_vol=str(n))
                for n in range(1, 150)
            ),
            delivery(-200, 20, minute=1, satisfaction_client="9"),
            delivery(-199, 20, minute=0),
        ],
        scoring_requests=[
            *read_sample("scoring_requests"),
            *[request(HOT_KEY_ID)] * 200,
            *(
                request(-n, duree_jours=value, prix_vol=value)
                for n, value in enumerate(EDGE_CASE_NUMBERS)
            ),
            *(
                request(-n, destination=value, saison=value)
                for n, value in enumerate(EDGE_CASE_TEXTS, 100)
            ),
        ],
        csv_uploads=_add_upload_edge_cases(read_sample("csv_uploads")),
        prediction_log=_add_log_edge_cases(read_sample("prediction_log")),
        prediction_log_lines=_add_log_line_edge_cases(
            read_sample("prediction_log_lines")
        ),
        trip_outcomes=[
            *read_sample("trip_outcomes"),
            *(report(HOT_KEY_ID, day=n / 2, rating=n % 7) for n in range(-10, 140)),
            *(report(-n, day=0, rating=3) for n in range(20)),
            report(12, day=3, rating=1),
            report(12, day=4, rating=None),
        ],
        training_runs=_add_run_edge_cases(read_sample("training_runs")),
        sentiment_outputs=[
            *read_sample("sentiment_outputs"),
            *(
                row | {"trip_id": HOT_KEY_ID}
                for row in read_sample("sentiment_outputs")[:200]
            ),
        ],
        served_model=_add_model_edge_cases(read_sample("served_model")),
        served_profile=[
            row | null_overrides.get(row["feature"], {})
            for row in read_sample("served_profile")
            if row["feature"] not in ("client_type", "duree_jours")
        ],
        review_lexicon=read_sample("review_lexicon"),
    )
