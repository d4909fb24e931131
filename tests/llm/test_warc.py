"""Tests for WARC files: lossless round trips and Zstandard frame layout."""

import base64
import struct
from hashlib import sha1

import pytest
import zstandard

from escale.llm import jobs, warc, warc_files
from tests.llm.support import (
    sort_rows,
    random_text,
    table,
    collect_sorted_tuples,
    with_clashing_columns,
)
from tests.support import get_single_path, read_stored_records

PAGE_SCHEMA = "page_id bigint, url string, html string"


def expected_records(rows: list[tuple], min_bytes: int = 0) -> list[tuple]:
    latest_id_by_html, records = {}, []
    for page_id, _, html in sorted(rows, key=lambda row: row[0] or 0):
        latest_id_by_html[html or ""] = page_id
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = latest_id_by_html[html or ""]
        is_revisit = len(payload) >= min_bytes and page_id != canonical_id
        type_and_reference = (
            ("revisit", canonical_id) if is_revisit else ("response", None)
        )
        records.append(
            (
                page_id,
                len(payload),
                base64.b32encode(sha1(payload).digest()).decode(),
                *type_and_reference,
            )
        )
    return sort_rows(records)


def test_job_round_trips_every_page(spark, medium_dir):
    rows = [tuple(page.values()) for page in read_stored_records(medium_dir, "pages")]
    report_df = jobs.archive_pages(spark, medium_dir)
    assert collect_sorted_tuples(report_df, *report_df.columns) == expected_records(
        rows
    )


@pytest.mark.parametrize("min_bytes", [0, 3])
def test_edge_case_pages_round_trip_and_duplicates_become_revisits(
    spark, tmp_path, nothing_is_small, min_bytes
):
    # The third page is synthetic input that mimics a record terminator and an injected header.
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "http://example.com/é x\r\nWARC-Type: request", "\r\n\r\nWARC/1.1\r\n\0🙂"),
        (None, "http://example.com/", random_text(0, 300_000)),
        *[(5, "http://example.com/twice", "abc")] * 2,
        *((n, f"http://example.com/{n}", "hot") for n in range(10, 40)),
    ]
    pages_df = with_clashing_columns(table(spark, rows, PAGE_SCHEMA))
    records_df = warc.read_archives(
        warc.write_archives(pages_df, str(tmp_path / "a b%"), min_bytes)
    )
    records = records_df.toArrow().to_pylist()
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sort_rows(
        tuple(map(row.get, columns)) for row in records
    ) == expected_records(rows, min_bytes)
    assert {row["payload"] for row in records} == {
        None,
        *((html or "").encode() for *_, html in rows),
    }
    assert len({row["record_id"] for row in records}) == len(rows)


def test_each_file_has_a_leading_dictionary_and_one_frame_per_record(spark, tmp_path):
    rows = [
        (n, f"http://example.com/{n}", random_text(0, 150) + random_text(n, 9))
        for n in range(200)
    ]
    pages_df = table(spark, rows, PAGE_SCHEMA).coalesce(1)
    small_file_config = warc.CompressionConfig(file_bytes=200_000)
    manifest = warc.write_archives(
        pages_df, str(tmp_path), compression=small_file_config
    ).collect()
    assert len(manifest) == 2 and sum(file.n_records for file in manifest) == 200
    for file in manifest:
        content = (tmp_path / file.path.rpartition("/")[2]).read_bytes()
        magic, dict_size = struct.unpack("<II", content[:8])
        assert (magic, len(content)) == (0x184D2A5D, file.n_bytes)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + dict_size])
        )
        remaining, records = content[8 + dict_size :], []
        while remaining:
            assert (
                zstandard.get_frame_parameters(remaining).dict_id
                == dictionary.dict_id()
                != 0
            )
            decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
            records.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
        assert [record.count(b"WARC/1.1\r\n") for record in records] == [
            1
        ] * file.n_records
        assert (
            len(content)
            < sum(len(zstandard.compress(record)) for record in records) / 2
        )


def test_rejects_truncated_file_and_non_empty_output_directory(spark, tmp_path):
    pages_df = table(spark, [(1, None, random_text(0, 50_000))], PAGE_SCHEMA)
    warc.write_archives(pages_df, str(tmp_path))
    path = get_single_path(tmp_path.glob("*.warc.zst"))
    # Deliberately truncate the file to simulate corruption.
    path.write_bytes(path.read_bytes()[:-500])
    with path.open("rb") as file, pytest.raises(ValueError, match="cut short"):
        list(warc_files.read_records(file))
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(tmp_path))
