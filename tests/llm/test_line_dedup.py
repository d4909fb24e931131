"""Tests for line deduplication, checked against a brute-force pairwise comparison."""

import random
from fractions import Fraction

import pytest

from escale.llm import line_dedup
from escale.llm.corpus import word_hashes_sql
from tests.llm.support import (
    documents,
    replace_random_words,
    edge_case_documents,
    sort_rows,
    random_text,
    collect_sorted_tuples,
    tokenize,
)


def brute_force(rows: list[tuple], threshold: Fraction) -> list[tuple]:
    seen_word_sets, results = [], {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: -1 if row[0] is None else row[0]
    ):
        lines, removed_lines = (text or "").split("\n"), []
        for line_index, line in enumerate(lines):
            if words := set(tokenize(line.lower())):
                if any(
                    len(words & other) >= threshold * len(words | other)
                    for other in seen_word_sets
                ):
                    removed_lines.append(line_index)
                seen_word_sets.append(words)
        deduped_text = "\n".join(
            line
            for line_index, line in enumerate(lines)
            if line_index not in removed_lines
        )
        results[doc_id, text] = doc_id, text and deduped_text, removed_lines
    return sort_rows(results[row] for row in rows)


def run_line_dedup(spark, rows: list[tuple], threshold: float = 0.8) -> list[tuple]:
    deduped_df = line_dedup.remove_near_duplicate_lines(
        documents(spark, rows), threshold
    )
    return collect_sorted_tuples(deduped_df, "doc_id", "text", "removed_lines")


def random_corpus() -> list[tuple]:
    """Build documents from short, small-vocabulary lines and line variants that span size bands."""
    rng = random.Random(1)
    vocabulary = random_text(0, 14).split()
    base_lines = [
        random_text(size, size) for size in (4, 5, 15, 17, 40, 62, 70, 250, 270)
    ]

    def make_line() -> str:
        if rng.random() < 0.5:
            return " ".join(rng.choices(vocabulary, k=rng.randint(0, 12)))
        words = rng.choice(base_lines).split()
        suffix = " ".join(words[rng.randint(0, len(words) // 5) :])
        return replace_random_words(
            suffix, rng.getrandbits(30), rng.randint(0, len(words) // 7)
        )

    return [
        (doc_id, "\n".join(make_line() for _ in range(5)))
        for doc_id in rng.sample(range(900), 130)
    ]


def test_removes_later_duplicates_with_inclusive_threshold(spark):
    rows = [
        (2, "A, b; c d\nb c d e f\n\n---\nq r s"),
        (1, "a b c d e\n\n---"),
        (3, "q r s t\nb c d e f g\nS R Q"),
    ]
    assert run_line_dedup(spark, rows) == [
        (1, "a b c d e\n\n---", []),
        (2, "b c d e f\n\n---\nq r s", [0]),
        (3, "q r s t", [1, 2]),
    ]


def test_matches_brute_force_with_edge_cases(spark):
    long_variant = (9_500, replace_random_words(random_text(-1, 30_000), 0, 300))
    rows = [*random_corpus(), *edge_case_documents(), long_variant]
    assert run_line_dedup(spark, rows) == brute_force(rows, Fraction(4, 5))


def test_finds_all_matches_with_skewed_buckets_and_large_groups(
    spark, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(line_dedup, "BLOCK_LINES", 8)
    monkeypatch.setattr(line_dedup, "LEADING_LINES", 2)
    rows = random_corpus()
    assert run_line_dedup(spark, rows, 0.7) == brute_force(rows, Fraction(7, 10))


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        run_line_dedup(spark, [], 0)


def test_prefix_words_are_shuffled_once_and_never_joined_on_bucket_alone(
    spark, monkeypatch
):
    plans = []
    original_materialize = line_dedup.materialize

    def spy_materialize(df, **kwargs):
        if "n_left" in df.columns:
            df.collect()
            plan = df._jdf.queryExecution().executedPlan().toString()
            plans.append(plan.partition("== Initial Plan ==")[0])
        return original_materialize(df, **kwargs)

    monkeypatch.setattr(line_dedup, "materialize", spy_materialize)
    line_dedup.find_near_duplicate_lines(documents(spark, random_corpus()))
    [plan] = plans
    assert plan.count("- Exchange ") == 1
    assert all("parity" in node for node in plan.splitlines() if "Join" in node)


def test_late_prefix_word_lookup_adds_no_extra_sort(spark, monkeypatch, capsys):
    original_materialize = line_dedup.materialize

    def explain_and_materialize(df, **kwargs):
        if "n_left" in df.columns:
            df.explain()
        return original_materialize(df, **kwargs)

    monkeypatch.setattr(line_dedup, "materialize", explain_and_materialize)
    line_dedup.find_near_duplicate_lines(documents(spark, [(1, "a b c d e\na b c d")]))
    assert capsys.readouterr().out.count("- Sort ") == 2


def test_word_hashes_contain_one_hash_per_distinct_word(spark):
    texts = ["", " --", "A a, b_B", "\x00é É\x7f🙂x 🙂X", "x\xa0y x"]
    rows = [(text, list(dict.fromkeys(tokenize(text.lower())))) for text in texts]
    comparison_df = spark.createDataFrame(
        rows, "text string, words array<string>"
    ).selectExpr(
        f"{word_hashes_sql('text')} = transform(words, word -> xxhash64(word)) AS equal"
    )
    assert [row.equal for row in comparison_df.collect()] == [True] * len(texts)
