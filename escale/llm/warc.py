"""Read and write web pages as dictionary-compressed WARC files.

Executors stream the files to and from any file system that Arrow supports (local, HDFS, S3, GCS).
Each file has its own dictionary, trained on its first records, so pages are never collected on a
single node.
"""

import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from escale.llm import warc_files
from escale.llm.joins import skew_join, materialize
from escale.operators.frames import aggregate, shuffle_partitions
from escale.sources import storage
from escale.sources.workspace import store

MANIFEST_SCHEMA = "path string, n_records bigint, n_bytes bigint"
RECORDS_SCHEMA = (
    "page_id bigint, url string, record_type string, record_id string, refers_to bigint, "
    "payload binary, payload_bytes bigint, payload_digest string"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class CompressionConfig:
    """Compression and file size settings.

    Each file holds about `file_bytes` of records; the first `training_bytes` train its dictionary.
    """

    level: int = 3
    dictionary_bytes: int = 110 << 10
    training_bytes: int = 2 << 20
    file_bytes: int = 1 << 30


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and the path within it."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def _take_until_bytes(records: Iterator[bytes], n_bytes: int) -> Iterator[bytes]:
    """Yield records until their total size reaches or exceeds `n_bytes`."""
    while n_bytes > 0 and (record := next(records, None)):
        n_bytes -= len(record)
        yield record


def _target_uri(page_id: int | None, url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else f"urn:page:{page_id}"


def _record(page: dict, folder: str, captured_at: str) -> bytes:
    """Serialise a page as a response record, or as a revisit record if it has an `original`."""

    def make_record_id(
        page_id: int | None, url: str | None, duplicate_index: int = 0
    ) -> str:
        name = f"{folder} {page_id} {url} {page['content'].hex()} {duplicate_index}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    payload = page["payload"]
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page["page_id"], page["url"], page["copy"]),
        "WARC-Date": captured_at,
        "WARC-Target-URI": _target_uri(page["page_id"], page["url"]),
        "WARC-Payload-Digest": f"sha1:{warc_files.payload_digest(payload)}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(**original),
            "WARC-Refers-To-Target-URI": _target_uri(**original),
            "WARC-Refers-To-Date": captured_at,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    return warc_files.format_record(
        headers, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if original else payload)
    )


def _iter_numbered_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield presorted pages with duplicates numbered in `copy`. Only revisits keep `original`."""
    previous, duplicate_index = None, 0
    for batch in batches:
        for page in batch.to_pylist():
            page_key = {"page_id": page["page_id"], "url": page["url"]}
            duplicate_index = (
                duplicate_index + 1 if previous == (page_key, page["content"]) else 0
            )
            previous = page_key, page["content"]
            yield page | {"copy": duplicate_index} | (
                {"original": None} if page["original"] == page_key else {}
            )


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    captured_at: str,
    compression: CompressionConfig,
) -> Iterator[pa.RecordBatch]:
    """Write one partition's files and yield their manifest rows.

    Writes are idempotent: every attempt produces the same bytes, and a file is renamed into place
    only once complete, so failed or repeated tasks leave no corrupt or duplicate archives.
    """
    task = TaskContext.get()
    filesystem, directory = _resolve_filesystem(folder)
    records = (
        _record(page, folder, captured_at) for page in _iter_numbered_pages(batches)
    )
    for file_index in count():
        file_records = _take_until_bytes(records, compression.file_bytes)
        if not (
            samples := list(_take_until_bytes(file_records, compression.training_bytes))
        ):
            return
        dictionary = warc_files.train_dictionary(
            samples, compression.dictionary_bytes, compression.level
        )
        name = f"part-{task.partitionId():05}-{file_index:03}.warc.zst"
        temp_path = f"{directory}/.{name}.{task.taskAttemptId()}.open"
        filesystem.create_dir(directory)
        n_frames = n_bytes = 0
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            for frame in warc_files.compress_frames(
                chain(samples, file_records), dictionary, compression.level
            ):
                n_frames, n_bytes = n_frames + 1, n_bytes + file.write(frame)
        filesystem.move(temp_path, f"{directory}/{name}")
        yield pa.record_batch(
            {
                "path": [f"{folder}/{name}"],
                "n_records": [n_frames - 1],
                "n_bytes": [n_bytes],
            }
        )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression: CompressionConfig = CompressionConfig(),
) -> DataFrame:
    """Write one record per row of `page_id`, `url` and `html` to a new folder; return its manifest.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the largest (id, URL) becomes the response
    record and the others become revisit records. Null ids sort lowest, and exact duplicates of the
    response row are also written as responses. A page without a URL gets `urn:page:<id>`;
    whitespace and non-ASCII characters in URLs are percent-encoded. The manifest lists the files
    and is written last, as `manifest.parquet`. Empty input produces no archive files.
    """
    spark = pages.sparkSession
    if storage.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    folder = storage.qualified_path(spark, folder)
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "make_valid_utf8(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    ).selectExpr("*", "unhex(sha2(payload, 256)) AS content")
    duplicates = aggregate(
        payloads.where(f"octet_length(payload) >= {min_revisit_bytes}"),
        ["content"],
        original="max(struct(page_id, url))",
        n_rows="count(*)",
    ).where("n_rows > 1")
    with_originals = skew_join(
        payloads, materialize(duplicates), "content", "page_id, url", "left"
    )
    write = partial(
        _write_partition,
        folder=folder,
        captured_at=f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        compression=compression,
    )
    sorted_pages = with_originals.sortWithinPartitions("page_id", "url", "content")
    return store(
        sorted_pages.mapInArrow(write, MANIFEST_SCHEMA), f"{folder}/manifest.parquet"
    )


def _parse_record(headers: dict[str, str], block: bytes) -> dict:
    """Parse a response or revisit record into a row, validating a response's SHA-1 digest."""
    http_headers, _, payload = block.partition(b"\r\n\r\n")
    algorithm, _, expected_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )
    if headers["warc-type"] == "revisit":
        length = (
            http_headers.lower()
            .partition(b"\r\ncontent-length:")[2]
            .partition(b"\r\n")[0]
        )
        payload = None
        n_bytes = int(length) if length else None
        digest = expected_digest if algorithm == "sha1" else None
    else:
        n_bytes = len(payload)
        digest = warc_files.payload_digest(payload)
        if algorithm == "sha1" and digest != expected_digest:
            raise ValueError(
                f"record {headers['warc-record-id']} does not match its digest"
            )
    page_id = headers.get("warc-page-id")
    refers_to = headers.get("warc-refers-to-page-id")
    return {
        "page_id": page_id and int(page_id),
        "url": headers.get("warc-target-uri"),
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "refers_to": refers_to and int(refers_to),
        "payload": payload,
        "payload_bytes": n_bytes,
        "payload_digest": digest,
    }


def _read_partition(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        filesystem, file_path = _resolve_filesystem(path)
        with filesystem.open_input_file(file_path) as file:
            for headers, block in warc_files.read_records(file):
                if headers["warc-type"] in ("response", "revisit"):
                    rows.append(_parse_record(headers, block))
                    n_bytes += len(block) + sum(map(len, headers.values()))
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(files: DataFrame) -> DataFrame:
    """Read response and revisit records from the file URIs in `path`, using `RECORDS_SCHEMA`.

    `files` is a manifest or a listing from Spark's `binaryFile` source. A revisit record has a null
    `payload`, the original payload's size and digest, and the response's page id in `refers_to`.
    Corrupt files raise an error.
    """
    schema = StructType.fromDDL(RECORDS_SCHEMA)
    paths = files.select("path").repartition(shuffle_partitions(files))
    return paths.mapInArrow(
        partial(_read_partition, schema=to_arrow_schema(schema)), schema
    )
