"""Quality rules that remove per-host boilerplate lines and reject low-content documents."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from escale.functions.literals import first_match
from escale.llm.batches import (
    WHITESPACE_TO_SPACE,
    LOWER_ALPHANUMERIC,
    TEXT_BYTES,
    Words,
    to_list_array,
    count_bytes,
    mix_hashes,
    unpack_texts,
    with_arrow_columns,
)
from escale.llm.corpus import join_document_results, remove_lines_sql
from escale.llm.joins import skew_join, prepare_join_side, materialize
from escale.operators.frames import aggregate, with_columns

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

# Normalise case, punctuation, spacing and digits before comparing lines.
_NORMALISATION_TABLE = LOWER_ALPHANUMERIC.translate(
    bytes.maketrans(b"123456789", b"000000000")
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_LINES_SCHEMA = (
    "lines array<struct<line_number: int, line_hash: bigint, line_words: bigint>>"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for removing boilerplate lines and rejecting documents.

    A line is removed if it appears in more than `max_line_documents` of a host's documents and in
    more than `max_line_share` of them. A document is rejected as `depleted` if less than
    `min_kept_share` of its words remain. Before line removal, it must have at least `min_words`
    words, with at most `max_repeat_percent` percent of them in repeated 5-grams.
    """

    max_line_documents: int = 5
    max_line_share: float = 0.01
    min_kept_share: float = 0.25
    min_words: int = 10
    max_repeat_percent: int = 20


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _hash_lines(texts: pa.Array) -> pa.Array:
    """Return the line number, hash and word count of each non-empty normalised line, per text."""
    data, offsets = unpack_texts(texts)
    words = Words.of(texts, _NORMALISATION_TABLE)
    newlines = np.flatnonzero(data == ord("\n"))
    bounds = np.union1d(np.searchsorted(words.starts, newlines), words.bounds)
    line_starts = bounds[:-1]
    word_counts = np.diff(bounds)
    doc_indices = words.owners[line_starts]
    line_numbers = (
        np.searchsorted(newlines, words.starts[line_starts])
        - np.searchsorted(newlines, offsets)[doc_indices]
    )
    positions = (
        np.arange(len(words.ids)) - np.repeat(line_starts, word_counts)
    ).astype(np.uint64)
    hashes = np.add.reduceat(
        mix_hashes(words.hashes() + mix_hashes(positions)), line_starts
    ).view(np.int64)
    lines = pa.StructArray.from_arrays(
        [line_numbers.astype(np.int32), hashes, word_counts],
        ["line_number", "line_hash", "line_words"],
    )
    return to_list_array(lines, np.searchsorted(doc_indices, np.arange(len(texts) + 1)))


def _compute_measures(texts: pa.Array) -> dict:
    words = Words.of(texts, WHITESPACE_TO_SPACE)
    word_bytes = words.totals(words.ends - words.starts)
    return {
        "n_words": words.counts,
        "word_chars": word_bytes - count_bytes(texts, _CONTINUATION_BYTES),
        "n_symbols": count_bytes(texts, SYMBOLS),
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts.to_pylist()],
        "n_repeat_words": words.totals(words.in_repeated_window(REPEAT_WINDOW)),
        "lines": _hash_lines(texts),
    }


def _frequent_lines(
    doc_metrics: DataFrame, lines: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Return the lines that exceed both document frequency thresholds, keyed by `host_line`."""
    # Distinct counts also shuffle by document, which spreads a hot line or host across all tasks.
    host_counts = aggregate(
        doc_metrics, ["doc.host AS host"], n_rows="count(DISTINCT doc)"
    )
    line_counts = aggregate(lines, ["host_line"], n_documents="count(DISTINCT doc)")
    candidates = line_counts.filter(f"n_documents > {limits.max_line_documents}")
    large_hosts = materialize(
        host_counts.filter(f"n_rows > {limits.max_line_documents}")
    )
    return materialize(
        skew_join(
            with_columns(candidates, host="host_line.host"),
            large_hosts,
            "host",
            "host_line",
        )
        .filter(f"n_documents > {limits.max_line_share} * n_rows")
        .selectExpr("host_line", "n_documents AS n_rows")
    )


def apply_rules(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove per-host boilerplate lines and add quality metrics and rule results to every row.

    Metrics describe the original text: `n_words` counts words split on ASCII whitespace,
    `word_chars` their code points, `n_symbols` the `SYMBOLS`, `n_dup_lines` the non-blank lines
    that duplicate an earlier one and `n_repeat_words` the words in repeated n-grams. `base_failed`
    flags text that is too short or too repetitive. `removed_lines` holds zero-based line numbers.
    `rejection` is `short`, `repetitive`, `depleted` or null, and `kept` is true when it is null.

    Null or empty text is rejected as `short`. Null hosts are grouped as one host. A line is counted
    once per document, and rows with the same id, host and text count as one document. A count
    exactly at a threshold passes.
    """
    doc_key = f"struct(doc_id, xxhash64(text) AS text_hash, xxhash64({host}) AS host)"
    schema = ", ".join([*(f"{name} bigint" for name in MEASURES), _LINES_SCHEMA])
    keyed_docs = docs.selectExpr(f"{doc_key} AS doc", "text")
    doc_metrics = materialize(
        with_arrow_columns(keyed_docs, TEXT_BYTES, _compute_measures, schema).drop(
            "text"
        )
    )

    total_words = (
        "aggregate(lines.line_words, 0L, (total, n) -> total + n) AS total_words"
    )
    lines = with_columns(
        doc_metrics.selectExpr("doc", "lines", total_words).selectExpr(
            "*", "inline(lines)"
        ),
        host_line="struct(doc.host, line_hash)",
    ).drop("lines")
    boilerplate = skew_join(
        lines, _frequent_lines(doc_metrics, lines, limits), "host_line", "doc"
    )
    removals = aggregate(
        boilerplate.select(
            "doc", "line_number", "line_words", "total_words"
        ).distinct(),
        ["doc"],
        numbers="sort_array(collect_list(line_number))",
        depleted=f"max(total_words) - sum(line_words) < {limits.min_kept_share} * max(total_words)",
    )

    is_short = f"n_words < {limits.min_words}"
    is_repetitive = f"100 * n_repeat_words > {limits.max_repeat_percent} * n_words"
    rule_results = doc_metrics.join(removals, "doc", "left").selectExpr(
        "doc",
        *MEASURES,
        "numbers",
        f"{is_short} OR {is_repetitive} AS base_failed",
        first_match(
            {"short": is_short, "repetitive": is_repetitive, "depleted": "depleted"}
        )
        + " AS rejection",
    )
    return join_document_results(
        docs,
        prepare_join_side(rule_results.dropDuplicates(["doc"])),
        doc_key,
        text=remove_lines_sql("{result}.numbers"),
        **{
            name: "{result}." + name for name in (*MEASURES, "base_failed", "rejection")
        },
        kept="{result}.rejection IS NULL",
        removed_lines="coalesce({result}.numbers, array())",
    )
