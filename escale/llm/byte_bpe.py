"""Byte-level BPE encoding with the tokenizers library, and decoding with its byte lookup table."""

import base64
import json
import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models, pre_tokenizers

from escale.llm.batches import (
    VALID_TEXT_BYTES,
    to_list_array,
    broadcast,
    sizes_to_offsets,
    pack_texts,
    release_memory,
    unpack_texts,
    with_arrow_columns,
)
from escale.operators.frames import with_columns

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Encoding a slice uses more than 20 times its size in memory.
_SLICE_BYTES = 1 << 19
# Per-task cache capacity, in bytes of distinct chunks. Chunks that don't fit are encoded per slice.
REMEMBERED_BYTES = 1 << 20
_CHUNKS_PER_SEQUENCE = 1_000
_IDS_SCHEMA = "ids array<int>"
_OFFSETS_SCHEMA = "starts array<int>, ends array<int>"
_DECODED_SCHEMA = "decoded_bytes binary"

# UTF-8 lead bytes that always start a non-whitespace character.
_IS_VISIBLE_LEAD_BYTE = np.zeros(256, bool)
_IS_VISIBLE_LEAD_BYTE[np.r_[0x21:0x7F, 0xC3:0xE1, 0xE4:0xF5]] = True


def byte_characters() -> list[str]:
    """Map each byte to a character: itself if printable, otherwise the next unused from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_codes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(fallback_codes)) for byte in range(256)
    ]


def _build_tokenizer_from_ranks(lines: list[bytes]) -> Tokenizer:
    """Build a tokenizer from `<base64 token> <rank>` lines, ordering merges by merged token rank."""
    byte_to_char = dict(enumerate(byte_characters()))
    ranks = {
        base64.b64decode(token).decode("latin-1").translate(byte_to_char): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }
    merges = [
        (token[:split_point], token[split_point:])
        for token in sorted(ranks, key=ranks.get)
        for split_point in range(1, len(token))
        if token[:split_point] in ranks and token[split_point:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


class _ChunkCache:
    """Caches token ids for a task's first distinct chunks, which tend to include the most frequent."""

    def __init__(self):
        self._chunks = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __len__(self) -> int:
        return len(self._chunks)

    def ids_of(
        self, chunks: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids of each chunk, calling `encode` only on distinct cache misses."""
        # Dictionary encoding preserves first-occurrence order, so cached chunks keep their indices.
        dict_encoded = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        distinct = dict_encoded.dictionary
        indices = dict_encoded.indices[len(self) :]
        ids = pa.concat_arrays([self._ids, encode(distinct[len(self) :])])
        n_cached = (
            np.searchsorted(unpack_texts(distinct)[1], REMEMBERED_BYTES, side="right")
            - 1
        )
        self._chunks, self._ids = distinct[:n_cached], ids[:n_cached]
        return ids.take(indices)


class _Codec:
    """Encodes and decodes Arrow arrays inside a task."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(byte_characters())
        }
        tokens = {token_id: token for token, token_id in tokenizer.get_vocab().items()}
        token_bytes = [
            (
                tokens[token_id].translate(char_to_byte).encode("latin-1")
                if token_id in tokens
                else None
            )
            for token_id in range(max(tokens) + 2)
        ]
        # Vocabulary gaps and the trailing sentinel entry represent unknown ids.
        self._bytes = pa.array(token_bytes, pa.large_binary()).fill_null("�".encode())
        self._sizes = np.diff(unpack_texts(self._bytes)[1])

    def _encode_distinct(self, chunks: pa.Array) -> pa.Array:
        texts = chunks.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        encodings = (
            self._tokenizer.encode_batch_fast(
                [texts[start : start + _CHUNKS_PER_SEQUENCE]],
                is_pretokenized=True,
                add_special_tokens=False,
            )[0]
            for start in range(0, len(texts), _CHUNKS_PER_SEQUENCE)
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return to_list_array(
            ids,
            np.searchsorted(
                sizes_to_offsets(self._sizes[ids]), unpack_texts(chunks)[1]
            ),
        )

    def encode(self, texts: pa.Array, known: _ChunkCache) -> pa.Array:
        """Return the token ids of each text.

        The pre-tokenizer always splits before a space followed by a visible character. Splitting
        texts at those positions yields chunks that mostly repeat and are encoded only once.
        """
        data, offsets = unpack_texts(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & _IS_VISIBLE_LEAD_BYTE[data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids = known.ids_of(pack_texts(data, boundaries), self._encode_distinct)
        return to_list_array(
            ids.flatten(), ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        )

    def offsets(self, texts: pa.Array, ids: pa.Array) -> dict:
        """Return the start and end character offsets of each token within its text."""
        data, text_offsets = unpack_texts(texts)
        bounds = ids.offsets.to_numpy()
        char_offsets = sizes_to_offsets(data & 0xC0 != 0x80)
        text_starts = np.repeat(char_offsets[text_offsets[:-1]], np.diff(bounds))
        token_offsets = sizes_to_offsets(self._sizes[ids.flatten().to_numpy()])
        return {
            "starts": to_list_array(
                char_offsets[token_offsets[:-1] + 1] - 1 - text_starts, bounds
            ),
            "ends": to_list_array(
                char_offsets[token_offsets[1:]] - text_starts, bounds
            ),
        }

    def decode(self, ids: pa.Array) -> pa.Array:
        """Concatenate the token bytes for each list of ids, without decoding them as UTF-8."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._bytes) - 1
        in_range = (flat_ids >= 0) & (flat_ids < unknown_id)
        data, offsets = unpack_texts(
            self._bytes.take(np.where(in_range, flat_ids, unknown_id))
        )
        return pack_texts(
            data, offsets[sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())]
        )


class ByteBpe:
    """A byte-level BPE tokenizer with the GPT-2 split pattern and no special tokens.

    `path` is a `.tiktoken` rank file or a tokenizers `.json` file; a bare filename is resolved
    against `TOKENIZER_DIR`. The file is read once and broadcast, so executors need no local copy.
    """

    def __init__(self, path: str = DEFAULT_VOCABULARY):
        file = Path(
            path
            if os.path.dirname(path)
            else Path(os.getenv("TOKENIZER_DIR", ""), path)
        )
        if file.suffix == ".json":
            overrides = {"added_tokens": [], "truncation": None, "padding": None}
            config = json.loads(file.read_bytes()) | overrides
            pre_tokenizer = config["pre_tokenizer"] or {}
            if (
                config["normalizer"]
                or pre_tokenizer.get("type") != "ByteLevel"
                or pre_tokenizer["add_prefix_space"]
                or not pre_tokenizer.get("use_regex", True)
            ):
                raise ValueError(f"{file} is not a plain byte-level tokenizer")
            tokenizer = Tokenizer.from_str(json.dumps(config))
        else:
            tokenizer = _build_tokenizer_from_ranks(file.read_bytes().splitlines())
        self._codec = _Codec(tokenizer)

    def encode(
        self, docs: DataFrame, offsets: bool = True, round_trip: bool = False
    ) -> DataFrame:
        """Add each text's token `ids`, without truncation. Null or empty texts get an empty list.

        With `offsets`, add each token's code point offsets as `starts` and `ends`; a character split
        across tokens is included in each token's range. With `round_trip`, also decode the ids into
        `decoded_bytes` in the same pass. Invalid UTF-8 bytes are encoded as U+FFFD.
        """
        codec_bc = broadcast(docs.sparkSession, self._codec)
        cache = _ChunkCache()

        def encode_batch(texts: pa.Array) -> dict:
            codec = codec_bc.value
            if not cache:
                # Loading the vocabulary peaks at four times its steady-state memory usage.
                release_memory()
            columns = {"ids": codec.encode(texts, cache)}
            if offsets:
                columns |= codec.offsets(texts, columns["ids"])
            if round_trip:
                columns["decoded_bytes"] = codec.decode(columns["ids"])
            return columns

        schema = ", ".join(
            [_IDS_SCHEMA, *[_OFFSETS_SCHEMA] * offsets, *[_DECODED_SCHEMA] * round_trip]
        )
        return with_arrow_columns(
            docs, VALID_TEXT_BYTES, encode_batch, schema, _SLICE_BYTES
        )

    def decode(self, rows: DataFrame, ids: str = "ids") -> DataFrame:
        """Decode each list of token ids into raw `decoded_bytes` and UTF-8 `decoded_text`.

        Characters split across tokens are reassembled. A truncated character becomes U+FFFD in the
        text; a null or unknown id becomes U+FFFD in both columns. A null list is treated as empty.
        """
        codec_bc = broadcast(rows.sparkSession, self._codec)
        decoded = with_arrow_columns(
            rows,
            ids,
            lambda batch: {"decoded_bytes": codec_bc.value.decode(batch)},
            _DECODED_SCHEMA,
        )
        return with_columns(
            decoded, decoded_text="make_valid_utf8(string(decoded_bytes))"
        )
