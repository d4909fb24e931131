"""Tests for the quality rules, using a pure-Python reference and threshold boundary cases."""

import re
from collections import Counter, defaultdict

from escale.llm import quality_rules
from escale.llm.quality_rules import MEASURES, QualityThresholds
from tests.llm.support import (
    documents,
    edge_case_documents,
    sort_rows,
    random_text,
    collect_sorted_tuples,
    tokenize,
)
from tests.support import read_stored_records


def compute_quality_metrics(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def brute_force(rows: list[tuple]) -> list[tuple]:
    def normalize_lines(text: str | None) -> list[tuple]:
        return [
            tuple(tokenize(line))
            for line in re.sub("[0-9]", "0", text or "").split("\n")
        ]

    docs_by_host_line = defaultdict(set)
    host_doc_counts = Counter(host for *_, host in set(rows))
    for row in rows:
        for line in filter(None, normalize_lines(row[1])):
            docs_by_host_line[row[2], line].add(row)
    results = []
    for doc_id, text, host in rows:
        lines, metrics = normalize_lines(text), compute_quality_metrics(text or "")
        max_doc_frequency = max(5, host_doc_counts[host] / 100)
        removed_lines = [
            n
            for n, line in enumerate(lines)
            if len(docs_by_host_line[host, line]) > max_doc_frequency
        ]
        is_mostly_boilerplate = 4 * sum(len(lines[n]) for n in removed_lines) > 3 * sum(
            map(len, lines)
        )
        base_failed = metrics[0] < 10 or 100 * metrics[4] > 20 * metrics[0]
        results.append(
            (
                doc_id,
                *metrics,
                base_failed,
                not (base_failed or is_mostly_boilerplate),
                removed_lines,
            )
        )
    return sort_rows(results)


def test_matches_brute_force_with_skewed_host_and_edge_cases(
    spark, medium_dir, nothing_is_small
):
    rows = [
        (row["doc_id"], row["text"], row["source"] if row["doc_id"] % 3 == 0 else "hot")
        for row in read_stored_records(medium_dir, "documents")
    ]
    rows += [(*row, None) for row in edge_case_documents()]
    result_df = quality_rules.apply_rules(documents(spark, rows))
    actual = collect_sorted_tuples(
        result_df, "doc_id", *MEASURES, "base_failed", "kept", "removed_lines"
    )
    assert actual == brute_force(rows)
    assert any(row[-1] for row in actual)


def test_line_frequency_counts_distinct_documents_per_host(spark):
    footer = f"Page 12 of {random_text(0, 12)}"
    bodies = [random_text(n, 12) for n in range(1, 5)]
    rows = [
        (1, f"{bodies[0]}\n{footer}", "a"),
        (
            2,
            f"{footer.upper().replace('12', '34')}!\n\nfive words are just enough",
            "a",
        ),
        (3, f"{footer}\nfour words are not", "a"),
        (4, f"{bodies[1]}\n{footer}", "b"),
        *[(5, f"{bodies[2]}\n{footer}", "b")] * 2,
    ]
    result_df = quality_rules.apply_rules(
        documents(spark, rows), limits=QualityThresholds(max_line_documents=2)
    )
    assert collect_sorted_tuples(result_df, "doc_id", "text", "rejection") == [
        (1, bodies[0], None),
        (2, "\nfive words are just enough", None),
        (3, "four words are not", "depleted"),
        *((doc_id, text, None) for doc_id, text, _ in rows[3:]),
    ]
