"""Tests for dataset versions, merges, CSV reading and fingerprints."""

import csv
import hashlib
import json

import pyarrow.parquet as pq
import pytest

from escale.operators.integrity import compare_copies, folder_digests
from escale.sources.columns import MissingColumnsError
from escale.sources.csv_files import read_csv
from escale.sources.tables import literal_table, read_table
from tests.support import (
    MONDAY,
    collect_records,
)


@pytest.mark.parametrize("max_cell_bytes", [7, 6], ids=["in one cell", "streamed"])
def test_folder_digest_depends_only_on_content(
    spark, tmp_path, monkeypatch, max_cell_bytes
):
    monkeypatch.setattr("escale.operators.integrity.MAX_CELL_BYTES", max_cell_bytes)
    (tmp_path / "any name%20.gz").write_bytes(b"content")
    expected = b"content"
    for _ in range(3):
        expected = hashlib.sha256(expected).hexdigest().encode()
    assert folder_digests(spark, {"v": str(tmp_path)}).collect() == [
        ("v", expected.decode(), 7)
    ]


def test_csv_header_matching_ignores_order_case_and_whitespace(spark, tmp_path):
    path = tmp_path / "trips.csv"
    path.write_text(
        ' Saison ,Note,TRIP_ID\r\n" été",x,7\r\n,,8\r\n',
        encoding="utf-8-sig",
        newline="",
    )
    schema = {"trip_id": "bigint", "saison": "string"}
    assert read_csv(spark, str(path), schema).collect() == [(7, " été"), (8, None)]
    with pytest.raises(MissingColumnsError, match="client_type"):
        read_table(spark, str(tmp_path), "trips")


def test_mismatched_csv_header_raises_instead_of_misaligning_columns(spark, tmp_path):
    schema = {"saison": "string", "received_at": "timestamp"}
    (tmp_path / "a.csv").write_text("saison,received_at\nhiver,2026-03-02T00:00:00\n")
    assert collect_records(read_csv(spark, str(tmp_path), schema)) == [
        {"saison": "hiver", "received_at": MONDAY}
    ]
    (tmp_path / "b.csv").write_text("received_at,saison\n2026-03-02T00:00:00,hiver\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), schema).collect()


def test_fingerprints_depend_on_row_values_and_duplicate_counts(spark):
    def make_df(*pairs):
        return literal_table(
            spark, ({"a": a, "b": b} for a, b in pairs), "a string, b string"
        )

    variants = {
        "reordered": make_df(("x", None), ("ab", "c"), ("x", None)).repartition(3),
        "other repeats": make_df(("ab", "c"), ("ab", "c"), ("x", None)),
        "moved null": make_df(("ab", "c"), (None, "x"), (None, "x")),
        "moved letter": make_df(("a", "bc"), ("x", None), ("x", None)),
        "empty for null": make_df(("ab", "c"), ("x", ""), ("x", "")),
        "no rows": make_df(),
    }
    results = compare_copies(
        make_df(("ab", "c"), ("x", None), ("x", None)), variants
    ).collect()
    assert {row.variant for row in results if row.unchanged} == {
        "original",
        "reordered",
    }
    assert len({row.fingerprint for row in results}) == len(variants)
