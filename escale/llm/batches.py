"""Vectorised Arrow batch utilities for computing columns and splitting texts into words."""

import ctypes
import pickle
import sys
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from escale.llm.corpus import SEPARATORS, with_struct_fields

# Byte translation tables that map word separators to spaces.
WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWER_ALPHANUMERIC = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS)).lower()

TEXT_BYTES = "binary(coalesce(text, ''))"
VALID_TEXT_BYTES = "binary(make_valid_utf8(coalesce(text, '')))"

MAX_BATCH_BYTES = 2 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# An odd constant with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class _Pickled:
    content: bytes

    def __reduce__(self):
        return pickle.loads, (self.content,)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definitions, so executors don't need the package."""
    return spark.sparkContext.broadcast(_Pickled(cloudpickle.dumps(value)))


def _iter_slices(values: pa.Array, slice_size: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `slice_size` bytes or list items, keeping values intact."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy()
    split_points = (
        np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // slice_size)) + 1
    )
    for start, end in zip([0, *split_points], [*split_points, len(values)]):
        yield values[start:end]


def release_memory() -> None:
    """Release unused memory to the OS so a reused worker doesn't hold it through later stages."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def with_arrow_columns(
    rows: DataFrame,
    source: str,
    compute: Callable[[pa.Array], Mapping],
    schema: str,
    slice_size: int = 1 << 20,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to slices of the SQL expression `source`.

    Slicing keeps the memory usage of `compute` independent of Spark's batch size. Executors hold
    several off-heap copies of each batch, so the session's batch byte limit defaults to
    `MAX_BATCH_BYTES` if unset. The setting is not restored, as Spark reads it only at execution time.
    """
    if rows.sparkSession.conf.get(_BATCH_BYTES_CONF, None) is None:
        rows.sparkSession.conf.set(_BATCH_BYTES_CONF, MAX_BATCH_BYTES)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in _iter_slices(batch, slice_size):
                columns = compute(values)
                arrays = [pa.array(columns[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    def run_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        yield from process_batches(batches)
        release_memory()

    return with_struct_fields(rows, arrow_udf(run_udf, result_type)(expr(source)))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def unpack_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets into that buffer."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from `data` and `offsets` without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit hashes so they don't cancel out when summed."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _HASH_MULTIPLIER
    return hashes ^ (hashes >> np.uint64(29))


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as flat arrays.

    `ids` are indices into `vocabulary`, and text `i` spans words `bounds[i]` to `bounds[i + 1]`.
    `owners` holds each word's text index; `starts` and `ends` hold its byte offsets in the batch.
    """

    ids: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation: bytes = LOWER_ALPHANUMERIC) -> "Words":
        """Apply a byte translation table and split on spaces. Texts must be non-null."""
        data, offsets = unpack_texts(texts)
        data = np.frombuffer(data.tobytes().translate(translation), np.uint8)
        in_word = data != ord(" ")
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        encoded = pack_texts(
            data[in_word], sizes_to_offsets(ends - starts)
        ).dictionary_encode()
        bounds = np.searchsorted(starts, offsets)
        text_indices = np.repeat(np.arange(len(texts)), np.diff(bounds))
        return cls(
            encoded.indices.to_numpy(),
            encoded.dictionary,
            bounds,
            text_indices,
            starts,
            ends,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def n_left(self) -> np.ndarray:
        """The number of words remaining in the text at each position, including the current word."""
        return self.bounds[1:][self.owners] - np.arange(len(self.ids))

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(sizes_to_offsets(word_values)[self.bounds])

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word id and count of each text's distinct words, in text order."""
        n_ids = max(len(self.vocabulary), 1)
        pairs, occurrences = np.unique(
            self.owners * n_ids + self.ids, return_counts=True
        )
        return *np.divmod(pairs, n_ids), occurrences

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        vocab_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_words), np.uint64)[
            self.ids
        ]

    def window_hashes(self, width: int) -> np.ndarray:
        """Return a 64-bit hash of each sliding window of `width` words, truncated at its text's end."""
        padded = np.concatenate([self.hashes(), np.zeros(width, np.uint64)])
        n_left = self.n_left
        hashes = np.zeros(len(n_left), np.uint64)
        for shift in range(width):
            hashes *= _HASH_MULTIPLIER
            hashes += padded[shift : shift + len(hashes)] * (n_left > shift)
        return mix_hashes(hashes)

    def covered(self, is_window_start: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of words covered by a `width`-word window starting at a flagged position."""
        mask = is_window_start.copy()
        for shift in range(1, width):
            mask[shift:] |= is_window_start[:-shift]
        return mask

    def in_repeated_window(self, width: int) -> np.ndarray:
        """Return a mask of words covered by a `width`-word window that repeats in the same text."""
        is_full = self.n_left >= width
        keys = (self.window_hashes(width) + self.owners.astype(np.uint64))[is_full]
        sorted_keys = np.sort(keys)
        duplicates = pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
        is_window_start = np.zeros(len(is_full), bool)
        is_window_start[is_full] = pc.is_in(pa.array(keys), duplicates).to_numpy(
            zero_copy_only=False
        )
        return self.covered(is_window_start, width)


def count_bytes(texts: pa.Array, target_bytes: bytes) -> np.ndarray:
    """Count the bytes in each text that appear in `target_bytes`."""
    data, offsets = unpack_texts(texts)
    lookup = np.zeros(256, bool)
    lookup[list(target_bytes)] = True
    positions = np.flatnonzero(
        np.frombuffer(data.tobytes().translate(lookup.tobytes()), bool)
    )
    return np.diff(np.searchsorted(positions, offsets))
