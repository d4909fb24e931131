"""Benchmark decontamination: detect and remove benchmark passages from training documents."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from escale.functions.literals import record
from escale.llm.batches import (
    TEXT_BYTES,
    Words,
    broadcast,
    unpack_texts,
    with_arrow_columns,
)
from escale.llm.corpus import unique_column_name, let, with_struct_fields
from escale.llm.joins import materialize
from escale.llm.suffix_automaton import SuffixAutomaton
from escale.operators.frames import with_columns

# Offsets are zero-based and end-exclusive. Byte offsets refer to the original UTF-8 text.
_SPANS_TYPE = (
    "array<struct<first_word: int, end_word: int, first_byte: int, end_byte: int>>"
)
_OVERLAPS_SCHEMA = (
    f"n_words bigint, longest_match int, item_ids array<string>, spans {_SPANS_TYPE}"
)


@dataclass
class _TextMatches:
    """Accumulates the benchmark matches found in a single text."""

    longest_match: int = 0
    items: set[int] = field(default_factory=set)
    spans: list[tuple[int, int]] = field(default_factory=list)

    def add(self, start: int, end: int, match_length: int, items: set[int]) -> None:
        self.longest_match = max(self.longest_match, match_length)
        self.items |= items
        while self.spans and self.spans[-1][1] >= start:
            start = min(start, self.spans.pop()[0])
        self.spans.append((start, end))


class _OverlapScanner:
    """Scans texts for overlaps using a suffix automaton built from benchmark items."""

    def __init__(self, items: pa.Table, min_length: int, min_coverage: float):
        words = Words.of(items["text"].combine_chunks())
        coverage = Fraction(min_coverage).limit_denominator(10_000)
        widths = [
            min(min_length, math.ceil(coverage * n)) for n in words.counts.tolist()
        ]
        sequences = [ids.tolist() for ids in np.split(words.ids, words.bounds[1:-1])]
        self._automaton = SuffixAutomaton(sequences, widths)
        self._vocabulary = words.vocabulary
        self._item_ids = items["item_id"].to_pylist()
        self._narrowest = min(filter(None, widths), default=1)

    def _stretches(self, words: Words) -> Iterator[tuple[int, list[int]]]:
        """Yield the start index and ids of each run of in-vocabulary words long enough to match.

        An out-of-vocabulary word resets the automaton, so matches can only occur within these runs.
        """
        ids = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[words.ids]
        )
        in_vocab = ids >= 0
        continues_run = np.zeros(len(ids) + 1, bool)
        continues_run[1:-1] = in_vocab[1:] & in_vocab[:-1]
        continues_run[words.bounds] = False
        starts = np.flatnonzero(in_vocab & ~continues_run[:-1])
        ends = np.flatnonzero(in_vocab & ~continues_run[1:]) + 1
        is_candidate = ends - starts >= self._narrowest
        for start, end in zip(
            starts[is_candidate].tolist(), ends[is_candidate].tolist()
        ):
            yield start, ids[start:end].tolist()

    def scan(self, texts: pa.Array) -> dict:
        words, (_, offsets) = Words.of(texts), unpack_texts(texts)
        results = [_TextMatches() for _ in range(len(texts))]
        for start, ids in self._stretches(words):
            for end, width, match_length, items in self._automaton.windows_in(ids):
                results[words.owners[start]].add(
                    start + end - width, start + end, match_length, items
                )
        return {
            "n_words": words.counts,
            "longest_match": [matches.longest_match for matches in results],
            "item_ids": [
                sorted({self._item_ids[item] for item in matches.items} - {None})
                for matches in results
            ],
            "spans": [
                [
                    (
                        first - word_base,
                        end - word_base,
                        words.starts[first] - byte_base,
                        words.ends[end - 1] - byte_base,
                    )
                    for first, end in matches.spans
                ]
                for matches, word_base, byte_base in zip(results, words.bounds, offsets)
            ],
        }


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> Iterator[pa.Table]:
    """Yield distinct items in shards of at most `shard_bytes`; an oversized item gets its own shard."""
    schema = pa.schema({"item_id": pa.string(), "text": pa.binary()})
    items = benchmark.selectExpr(
        "string(item_id) AS item_id", f"{TEXT_BYTES} AS text"
    ).distinct()
    shard, size = [], 0
    for item in materialize(items).toLocalIterator():
        if shard and size + len(item.text) > shard_bytes:
            yield pa.Table.from_pylist(shard, schema)
            shard, size = [], 0
        if item.text:
            shard.append(item.asDict())
            size += len(item.text)
    yield pa.Table.from_pylist(shard, schema)


def _scan_first_shard(docs: DataFrame, scanner: _OverlapScanner) -> DataFrame:
    scanner_bc = broadcast(docs.sparkSession, scanner)
    return with_arrow_columns(
        docs, TEXT_BYTES, lambda texts: scanner_bc.value.scan(texts), _OVERLAPS_SCHEMA
    )


def _scan_next_shard(overlaps: DataFrame, scanner: _OverlapScanner) -> DataFrame:
    """Scan against another benchmark shard and merge its matches into the existing results."""
    prev_col = unique_column_name(overlaps, "_so_far")
    previous = with_columns(
        materialize(overlaps), **{prev_col: "struct(longest_match, item_ids, spans)"}
    )
    extended_span = record(
        first_word="done[0].first_word",
        end_word="greatest(done[0].end_word, s.end_word)",
        first_byte="done[0].first_byte",
        end_byte="greatest(done[0].end_byte, s.end_byte)",
    )
    merged_spans = f"""aggregate(
        sort_array(concat(spans, {prev_col}.spans)),
        CAST(array() AS {_SPANS_TYPE}),
        (done, s) -> if(
            get(done, 0).end_word >= s.first_word,
            array_prepend(slice(done, 2, size(done)), {extended_span}),
            array_prepend(done, s)),
        done -> reverse(done))"""
    return with_columns(
        _scan_first_shard(previous, scanner),
        longest_match=f"greatest(longest_match, {prev_col}.longest_match)",
        item_ids=f"sort_array(array_union(item_ids, {prev_col}.item_ids))",
        spans=merged_spans,
    ).drop(prev_col)


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    min_length: int = 10,
    min_coverage: float = 1.0,
    shard_bytes: int = 1 << 20,
) -> DataFrame:
    """Annotate each document with its overlaps against a benchmark of `item_id` and `text` rows.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A match must
    have at least `min_length` words or cover `min_coverage` of its item. `spans` holds the merged
    matches, which cover `n_hit` of the document's `n_words` words. `longest_match` is the longest
    match length in words, and `item_ids` lists the distinct matched item ids as sorted strings.

    Texts without words never match. Items with a null id can match but are omitted from `item_ids`.
    Each automaton holds `shard_bytes` of items; larger benchmarks take multiple passes, with
    identical results.
    """
    if min_length < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_length must be positive, and min_coverage above 0 and at most 1"
        )
    scanners = (
        _OverlapScanner(shard, min_length, min_coverage)
        for shard in _shard_benchmark(benchmark, shard_bytes)
    )
    overlaps = _scan_first_shard(docs, next(scanners))
    for scanner in scanners:
        overlaps = _scan_next_shard(overlaps, scanner)
    return with_columns(
        overlaps, n_hit="aggregate(spans, 0L, (n, s) -> n + s.end_word - s.first_word)"
    )


def remove_overlaps(overlaps: DataFrame, max_overlap_ratio: float = 0.5) -> DataFrame:
    """Remove the spans detected by `find_overlaps` from `text`, leaving the rest unchanged.

    `kept` is false when the fraction of words removed exceeds `max_overlap_ratio`, since the
    remainder of such a document is likely to be the rest of a test item.
    """
    starts = "array_prepend(spans.end_byte, 0)"
    ends = "array_append(spans.first_byte, octet_length(text))"
    segments = (
        f"zip_with({starts}, {ends}, (a, b) -> string(substring(bytes, a + 1, b - a)))"
    )
    cleaned_text = let("bytes", "binary(text)", f"array_join({segments}, '')")
    result = record(
        text=f"if(n_hit = 0, text, {cleaned_text})",
        kept=f"n_hit <= {max_overlap_ratio} * n_words",
    )
    return with_struct_fields(overlaps, expr(result))
