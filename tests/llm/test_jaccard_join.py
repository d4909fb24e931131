"""Tests for the LSH forest join, checked against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from escale.llm import components, jaccard_join, jobs
from escale.llm.minhash import Forest
from tests.llm.support import (
    documents,
    replace_random_words,
    edge_case_documents,
    sort_rows,
    random_text,
    table,
    collect_sorted_tuples,
    tokenize,
)
from tests.support import read_stored_records

COLUMNS = ("doc_id", "class_id", "n_links", "class_size")


def brute_force(rows: list[tuple]) -> list[tuple]:
    rows = sorted(rows, key=lambda row: -1 if row[0] is None else row[0])
    shingle_sets = [
        {" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {""}
        for words in (tokenize(text) for _, text in rows)
    ]
    n_links, classes = [0] * len(rows), list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if 4 * max(len(left), len(right)) <= 5 * min(len(left), len(right)) and left:
            if 9 * len(left & right) >= 4 * (len(left) + len(right)):
                n_links[i] += 1
                n_links[j] += 1
                low, high = sorted((classes[i], classes[j]))
                classes = [low if label == high else label for label in classes]
    class_sizes = Counter(classes)
    return sort_rows(
        (row[0], rows[c][0], n, class_sizes[c])
        for row, c, n in zip(rows, classes, n_links)
    )


def near_duplicate_corpus() -> list[tuple]:
    """Build a corpus of duplicates and near-duplicates.

    Includes a large cluster near the threshold, many exact duplicates, a chain of
    successive edits, and a pair with a Jaccard similarity of exactly 0.8.
    """
    base_text = random_text(1, 150)
    edit_chain = [random_text(2, 100)]
    boundary_words = random_text(3, 54).split()
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 2))
    texts = [
        *(replace_random_words(base_text, seed, seed % 5) for seed in range(80)),
        *[random_text(4, 20)] * 40,
        *edit_chain,
        *(" ".join(boundary_words[:n]) for n in (54, 44, 35)),
        "Two words",
        "two, WORDS!",
    ]
    return list(zip(random.Random(0).sample(range(1_000), len(texts)), texts))


def test_job_matches_brute_force(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_records(small_dir, "documents")
    ]
    assert collect_sorted_tuples(
        jobs.link_near_duplicates(spark, small_dir), *COLUMNS
    ) == brute_force(rows)


def test_split_groups_count_each_link_once_with_edge_cases(
    spark, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 10)
    rows = near_duplicate_corpus() + edge_case_documents()
    classes_df = jaccard_join.similarity_classes(
        documents(spark, rows), target_recall=0.999999
    )
    assert collect_sorted_tuples(classes_df, *COLUMNS) == brute_force(rows)


def test_prefix_depth_decreases_only_when_needed_for_target_recall(spark):
    def estimate_depth(bands: dict) -> int:
        bands_df = spark.createDataFrame([(bands,)], "bands map<int, bigint>")
        return jaccard_join._estimate_depth_for_recall(
            bands_df, Forest(), 0.8, 0.9999, depth=8
        )

    assert [
        estimate_depth({97: 1_000}),
        estimate_depth({83: 1_000}),
        estimate_depth({}),
    ] == [8, 7, 6]


def test_rejects_unreachable_target_recall(spark):
    with pytest.raises(ValueError, match="too few trees"):
        jaccard_join.similarity_classes(documents(spark, []), forest=Forest(n_trees=2))


def test_randomly_ordered_path_forms_one_connected_component(spark):
    path = random.Random(0).sample(range(20), 20)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [(51, 50)]
    roots_df = components.find_component_roots(
        table(spark, edges, "node bigint, parent bigint")
    )
    assert collect_sorted_tuples(roots_df, "node", "root") == sort_rows(
        [(51, 50), *((n, 0) for n in range(1, 20))]
    )
