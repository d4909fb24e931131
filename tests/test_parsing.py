"""Check field, CSV and JSON parsing against Python's parsers on reproducibly generated text."""

import csv
import io
import json
import math
import random

import pytest

from escale.functions.text import MISSING_MARKERS
from escale.operators import cleaning, uploads
from escale.operators.log_lines import parse_lines
from tests.support import INPUTS, arrow_table, trip


def random_texts(fragments: list[str], count: int, max_fragments: int) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def test_field_normalisation_matches_python(spark):
    fragments = [
        *"0179..eE+-dxÉİΣßn",
        "an",
        "ull",
        " ",
        "\t",
        "\xa0",
        "\N{IDEOGRAPHIC SPACE}",
        "9" * 60,
    ]
    values = random_texts(fragments, 5000, 5)
    raw_trips = [
        trip(n, destination=value, prix_vol=value) for n, value in enumerate(values)
    ]

    def parse_finite_float(value: str) -> float | None:
        try:
            return float(value) if math.isfinite(float(value)) else None
        except ValueError:
            return None

    for row in cleaning.normalize(
        spark.createDataFrame(arrow_table("trips", raw_trips))
    ).collect():
        text = values[row.trip_id].strip().lower()
        assert row.destination == (None if text in ("", *MISSING_MARKERS) else text)
        assert row.prix_vol == parse_finite_float(text)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_uploaded_records_round_trip_through_csv_writer(spark, line_end, quoting):
    values = iter(random_texts([*'aé😊 ,""\\\n', "\r\n"], 9 * 300, 4))
    rows = [[next(values) for _ in INPUTS] for _ in range(300)]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end, quoting=quoting).writerows(
        [list(INPUTS), *rows]
    )
    upload = arrow_table(
        "csv_uploads", [{"upload_id": 1, "csv_text": buffer.getvalue()}]
    )
    actual = sorted(
        uploads.parse_csv_records(
            uploads.with_header(spark.createDataFrame(upload))
        ).collect()
    )
    assert [list(row[2:]) for row in actual] == [
        [value or None for value in row] for row in rows
    ]


def test_malformed_log_line_flag_matches_python_json_parser(spark):
    # Simulate truncated and spliced lines: join each non-empty prefix of a synthetic line to each suffix.
    valid_line = json.dumps(
        {
            "objective": "é\\",
            "input": {"prix_vol": 6e2},
            "probabilities": [{}],
            "confidence": 0.25,
        }
    )
    offsets = range(len(valid_line) + 1)
    texts = [
        valid_line[:end] + valid_line[start:]
        for end in offsets[1:]
        for start in offsets
    ]
    lines = [{"line_id": n, "line_text": text} for n, text in enumerate(texts)]

    def try_parse_json(text: str) -> dict | None:
        try:
            return json.loads(text)
        except ValueError:
            return None

    parsed_df = parse_lines(
        spark.createDataFrame(arrow_table("prediction_log_lines", lines))
    )
    for row in parsed_df.collect():
        expected = try_parse_json(texts[row.line_id])
        assert row.malformed == (expected is None), texts[row.line_id]
        if expected and isinstance(expected.get("confidence"), float):
            assert row.confidence == expected["confidence"], texts[row.line_id]
