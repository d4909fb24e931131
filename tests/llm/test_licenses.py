"""Tests for license detection, checked against a brute-force comparison of blocks and templates."""

import random
from fractions import Fraction

import pytest

from escale.llm import licenses
from tests.llm.support import (
    documents,
    edge_case_documents,
    sort_rows,
    collect_sorted_tuples,
    tokenize,
)
from tests.support import read_stored_records

NOTICES = [
    (label, text) for label, texts in licenses.TEMPLATES.items() for text in texts
]


@pytest.mark.parametrize("threshold", [Fraction(3, 5), Fraction(9, 10)])
def test_join_returns_exactly_the_blocks_meeting_containment_threshold(
    spark, threshold
):
    rng = random.Random(0)

    def make_block() -> str:
        words = (
            rng.choice(NOTICES)[1] + " " + rng.choice(NOTICES)[1][:20] + " filler"
        ).split()
        return " ".join(rng.sample(words, max(len(words) - rng.randint(0, 6), 0)))

    rows = [
        (n, "\n".join(make_block() for _ in range(3))) for n in range(150)
    ] + edge_case_documents()
    expected = [
        (doc_id, block_index, label, notice, float(containment))
        for doc_id, text in rows
        for block_index, line in enumerate((text or "").split("\n"))
        for block_words in [set(tokenize(line))]
        for label, notice in NOTICES
        for notice_words in [set(tokenize(notice))]
        if (containment := Fraction(len(notice_words & block_words), len(notice_words)))
        >= threshold
    ]
    matches_df = licenses.find_matching_blocks(
        documents(spark, rows), threshold=float(threshold)
    )
    assert collect_sorted_tuples(matches_df, *matches_df.columns) == sort_rows(expected)


def test_finds_phrases_regardless_of_position_or_separators(spark, medium_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_records(medium_dir, "documents")
    ]
    rows += [
        (-1, "MIT\nlicense; submit license, GENERAL public-license"),
        *edge_case_documents(),
    ]
    expected = []
    for doc_id, text in rows:
        words = tokenize(text)
        labels_by_offset = {
            start: label
            for phrase, label in licenses.PHRASES.items()
            for phrase_words in [phrase.split()]
            for start, word in enumerate(words)
            if word == phrase_words[0]
            and words[start : start + len(phrase_words)] == phrase_words
        }
        offset_bounds = min(labels_by_offset, default=None), max(
            labels_by_offset, default=None
        )
        labels = ",".join(sorted(set(labels_by_offset.values())))
        expected.append(
            (doc_id, len(words), len(labels_by_offset), *offset_bounds, labels)
        )
    result_df = licenses.scan(documents(spark, rows))
    assert collect_sorted_tuples(result_df, *result_df.columns[:6]) == sort_rows(
        expected
    )


def test_most_specific_notice_determines_label(spark):
    rows = [
        (1, "Licensed under CC BY-NC 4.0."),
        (
            2,
            "Licensed under CC BY-NC 4.0.\nplain\nLicensed under CC BY 4.0. All rights reserved.",
        ),
        (3, "It is under the GNU Lesser General Public License."),
        (4, "the rights of the public"),
    ]
    result_df = licenses.scan(documents(spark, rows))
    assert collect_sorted_tuples(
        result_df, "doc_id", "base_labels", "labels", "score", "matched_blocks"
    ) == [
        (1, "", "cc-by-nc", 1.0, [0]),
        (2, "", "all-rights-reserved,cc-by,cc-by-nc", 1.0, [0, 2]),
        (3, "gpl", "gpl,lgpl", 1.0, [0]),
        (4, "", "", 0.0, []),
    ]
