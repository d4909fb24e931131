"""Tests that compare byte-level BPE with tiktoken ids and the tokenizers library's offsets."""

import base64
import os
import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from escale.llm import byte_bpe, jobs
from escale.llm.byte_bpe import DEFAULT_VOCABULARY, ByteBpe
from tests.llm.support import (
    documents,
    edge_case_documents,
    sort_rows,
    table,
    collect_sorted_tuples,
)
from tests.support import read_stored_records

# The GPT-2 pre-tokenization pattern.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXT_FRAGMENTS = [
    *" " * 6,
    *"\n\t\r\x1c\x85\xa0  　'sté1٣.—漢🙂́",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def bpe() -> ByteBpe:
    return ByteBpe()


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def edge_case_rows() -> list[tuple]:
    rng = random.Random(0)
    return [
        (n, "".join(rng.choices(TEXT_FRAGMENTS, k=n % 30))) for n in range(1_500)
    ] + edge_case_documents()


def test_ids_match_tiktoken_and_round_trip(spark, bpe, expected_ids):
    rows = edge_case_rows()
    decoded_df = bpe.decode(bpe.encode(documents(spark, rows)))
    expected = sort_rows(
        (doc_id, expected_ids(text), text or "") for doc_id, text in rows
    )
    assert (
        collect_sorted_tuples(decoded_df, "doc_id", "ids", "decoded_text") == expected
    )


def test_json_vocabulary_ids_and_offsets_match_full_text_encoding(spark):
    path = str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = edge_case_rows()
    reference = Tokenizer.from_file(path)
    reference.encode_special_tokens, reference.post_processor = True, None
    encodings = reference.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    actual = collect_sorted_tuples(
        ByteBpe(path).encode(documents(spark, rows)), "ids", "starts", "ends"
    )
    assert sort_rows(
        (ids, list(zip(starts, ends))) for ids, starts, ends in actual
    ) == sort_rows((encoding.ids, encoding.offsets) for encoding in encodings)


def test_truncated_utf8_and_unknown_ids_decode_to_replacement_characters(
    spark, bpe, expected_ids
):
    emoji_ids = expected_ids("a🙂")
    rows = [
        (1, emoji_ids),
        (2, emoji_ids[:-1]),
        (3, [emoji_ids[0], None, -1, 10**6]),
        (4, None),
        (5, []),
    ]
    decoded_df = bpe.decode(table(spark, rows, "n int, ids array<int>"))
    assert collect_sorted_tuples(decoded_df, "n", "decoded_text") == list(
        enumerate(["a🙂", "a�", "a���", "", ""], 1)
    )


def test_tokenize_documents_hashes_ids_and_bytes(spark, small_dir, expected_ids):
    def hash_text(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    expected = [
        (
            row["doc_id"],
            len(ids),
            hash_text(" ".join(map(str, ids))),
            hash_text(row["text"]),
        )
        for row in read_stored_records(small_dir, "documents")
        for ids in [expected_ids(row["text"])]
    ]
    report_df = jobs.tokenize_documents(spark, small_dir)
    assert collect_sorted_tuples(report_df, *report_df.columns) == sort_rows(expected)


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe("word_bpe_49k.json")


@pytest.mark.parametrize("remembered", [0, 200, 1 << 20])
def test_ids_are_independent_of_chunk_cache_size(
    bpe, expected_ids, monkeypatch, remembered
):
    monkeypatch.setattr(byte_bpe, "REMEMBERED_BYTES", remembered)
    texts = [text or "" for _, text in edge_case_rows()]
    chunk_cache = byte_bpe._ChunkCache()
    for batch in ([""], texts[:500], texts[:500], texts[300:], [""]):
        actual = bpe._codec.encode(pa.array(batch, pa.binary()), chunk_cache)
        assert actual.to_pylist() == [expected_ids(text) for text in batch]
        assert len(chunk_cache) <= remembered
