"""Tests for decontamination, checked against a brute-force n-gram search."""

import math
import random
from hashlib import sha256

import pytest

from escale.llm import decontamination, jobs
from escale.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    documents,
    edge_case_documents,
    sort_rows,
    random_text,
    table,
    collect_sorted_tuples,
    tokenize,
)
from tests.support import read_stored_records

ITEM_SCHEMA = "item_id bigint, text string"


def brute_force(rows, items, min_length=10, min_coverage=1.0) -> list[tuple]:
    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        width = min(min_length, math.ceil(min_coverage * len(words)))
        for start in range(len(words) - width + 1 if words else 0):
            ngram_index.setdefault(tuple(words[start : start + width]), set()).add(
                item_id
            )
    widths, results = set(map(len, ngram_index)), []
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + width])):
                    matched_positions.update(range(start, start + width))
                    matched_ids |= item_ids
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return sort_rows(results)


def test_automaton_reports_every_matching_window_and_longest_match():
    rng = random.Random(0)
    for _ in range(300):
        items = [rng.choices(range(3), k=rng.randint(1, 8)) for _ in range(4)]
        widths = [rng.randint(1, len(item)) for item in items]
        tokens = rng.choices(range(4), k=30)

        def find_matching_items(start: int, end: int) -> set[int]:
            return {
                n
                for n, item in enumerate(items)
                if bytes(tokens[start:end]) in bytes(item)
            }

        expected = [
            (
                end,
                width,
                max(
                    end - start
                    for start in range(end)
                    if find_matching_items(start, end)
                ),
                item_ids,
            )
            for end in range(1, len(tokens) + 1)
            for width in range(1, end + 1)
            if (
                item_ids := {
                    n
                    for n in find_matching_items(end - width, end)
                    if widths[n] == width
                }
            )
        ]
        assert sorted(SuffixAutomaton(items, widths).windows_in(tokens)) == expected


def test_job_matches_brute_force(spark, medium_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_records(medium_dir, "documents")
    ]
    items = [
        (row["item_id"], row["text"])
        for row in read_stored_records(medium_dir, "benchmark")
    ]
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in brute_force(rows, items)
    ]
    report_df = jobs.find_contamination(spark, medium_dir)
    assert collect_sorted_tuples(report_df, *report_df.columns[:6]) == sort_rows(
        expected
    )
    assert any(row[-1] for row in expected)


@pytest.mark.parametrize("shard_bytes", [1 << 20, 90])
def test_handles_short_duplicate_and_edge_case_items_with_one_or_more_shards(
    spark, shard_bytes
):
    rng = random.Random(1)

    def make_text(n_words: int) -> str:
        return " ".join(rng.choices(["a", "B", "é", "É", "d,"], k=n_words))

    items = [(n, make_text(n)) for n in range(3, 14)]
    items += [
        items[4],
        (100, items[5][1]),
        (None, "漢字"),
        (20, None),
        (21, "..."),
        (22, "X"),
    ]
    rows = [(n, make_text(n * 3)) for n in range(40)] + edge_case_documents()
    overlaps_df = decontamination.find_overlaps(
        documents(spark, rows), table(spark, items, ITEM_SCHEMA), 5, 0.75, shard_bytes
    )
    expected = brute_force(rows, items, 5, 0.75)
    assert (
        collect_sorted_tuples(overlaps_df, "doc_id", "n_words", "n_hit", "item_ids")
        == expected
    )


def test_removes_matched_spans_and_rejects_heavily_contaminated_documents(spark):
    item = random_text(1, 12)
    clean_text = random_text(2, 30)
    short_prefix = " ".join(item.split()[:9])
    rows = [
        (1, f"Été: {item.upper()}. {clean_text}\n{item}"),
        (2, f"{item} too"),
        (3, short_prefix),
        (4, None),
    ]
    overlaps_df = decontamination.find_overlaps(
        documents(spark, rows), table(spark, [(7, item)], ITEM_SCHEMA)
    )
    cleaned_df = decontamination.remove_overlaps(overlaps_df)
    assert collect_sorted_tuples(
        cleaned_df, "doc_id", "text", "longest_match", "kept"
    ) == [
        (1, f"Été: . {clean_text}\n", 12, True),
        (2, " too", 12, False),
        (3, short_prefix, 0, True),
        (4, None, 0, True),
    ]


def test_empty_benchmark_yields_no_overlaps(spark):
    overlaps_df = decontamination.find_overlaps(
        documents(spark, [(1, "a b")]), table(spark, [], ITEM_SCHEMA)
    )
    assert collect_sorted_tuples(overlaps_df, "n_words", "n_hit", "spans") == [
        (2, 0, [])
    ]
