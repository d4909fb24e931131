"""The `.warc.zst` format: a dictionary in a leading skippable frame, then one frame per record."""

import base64
import hashlib
import io
import struct
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

import zstandard

# Magic number of the skippable frame that Zstandard WARC files reserve for their dictionary.
DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)

_MIN_SAMPLES = 16


def payload_digest(payload: bytes) -> str:
    """Return the payload's base32 SHA-1 digest, as it appears after `sha1:` in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a WARC 1.1 record, omitting headers whose value is None."""
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{fields}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def train_dictionary(
    records: list[bytes], size: int, level: int
) -> zstandard.ZstdCompressionDict:
    """Train a dictionary of at most `size` bytes, reducing the size for small training sets."""
    size = min(size, max(sum(map(len, records)) // 20, 1_024))
    # Training fails with too few samples, so repeat the records to reach the minimum.
    samples = records * -(-_MIN_SAMPLES // len(records))
    return zstandard.train_dictionary(size, samples, k=256, d=8, level=level)


def compress_frames(
    records: Iterable[bytes], dictionary: zstandard.ZstdCompressionDict, level: int
) -> Iterator[bytes]:
    """Yield the dictionary frame, then one independently decompressible frame per record."""
    compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    yield DICTIONARY_MAGIC + struct.pack("<I", len(compressed_dict)) + compressed_dict
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    yield from map(compressor.compress, records)


def read_dictionary(file: BinaryIO) -> zstandard.ZstdCompressionDict | None:
    """Read the leading dictionary, if any, leaving the file positioned at its first record."""
    if file.read(4) != DICTIONARY_MAGIC:
        file.seek(0)
        return None
    content = file.read(struct.unpack("<I", file.read(4))[0])
    if content.startswith(zstandard.FRAME_HEADER):
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    return zstandard.ZstdCompressionDict(content)


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Stream records as (headers, content block) pairs, with header names lowercased."""
    decompressor = zstandard.ZstdDecompressor(read_dictionary(file))
    stream = io.BufferedReader(
        decompressor.stream_reader(file, read_across_frames=True), 1 << 18
    )
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip(" \t")
        block = stream.read(int(headers.get("content-length", 0)))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {headers.get('warc-record-id')} is cut short")
        yield headers, block
