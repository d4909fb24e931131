"""Tests for the discriminant analysis classifier, using the textbook formula and held-out data."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import expr

from escale.llm import jobs, quality_classifier
from tests.llm.support import (
    documents,
    edge_case_documents,
    table,
    collect_sorted_tuples,
)
from tests.support import collect_by_key, read_stored_records


def test_scores_match_gaussian_posterior_with_covariance_shrinkage(spark):
    rng = np.random.default_rng(0)
    n_features = len(quality_classifier.STATISTICS)
    class_samples = [
        rng.normal(0.3, 1.3, (40, n_features)),
        rng.normal(0, 1, (90, n_features)),
    ]
    points = np.concatenate(class_samples)
    covariances = [np.cov(samples.T, bias=True) for samples in class_samples]
    pooled_cov = np.average(covariances, axis=0, weights=[40, 90])
    densities = []
    for samples, covariance in zip(class_samples, covariances):
        blended_cov = 0.7 * covariance + 0.3 * pooled_cov
        scale = np.mean(np.diag(blended_cov) / np.diag(pooled_cov))
        shrunk_cov = 0.8 * blended_cov + 0.2 * scale * np.diag(np.diag(pooled_cov))
        centered = points - samples.mean(0)
        squared_distances = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(shrunk_cov), centered
        )
        densities.append(
            (len(samples) + 1)
            * np.exp(-squared_distances / 2)
            / np.sqrt(np.linalg.det(shrunk_cov))
        )

    rows = [(n, point.tolist(), int(n >= 40)) for n, point in enumerate(points)]
    unlabelled_rows = [(-1, [9.0] * n_features, None), (-2, [9.0] * n_features, 7)]
    examples_df = table(
        spark, rows + unlabelled_rows, "n int, statistics array<double>, quality int"
    )
    model = quality_classifier.fit(examples_df, pooling=0.3, ridge=0.2)
    scores = dict(collect_sorted_tuples(model.with_score(examples_df), "n", "score"))
    assert [scores[n] for n in range(130)] == pytest.approx(
        densities[1] / sum(densities)
    )


def test_held_out_recall_is_high_for_both_classes(spark, medium_dir):
    scored_by_id = collect_by_key(jobs.score_quality(spark, medium_dir), "doc_id")
    for doc_id, row in scored_by_id.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert row["predicted"] == (row["score"] >= 0.7)
    held_out = [
        row
        for row in read_stored_records(medium_dir, "labels")
        if scored_by_id[row["doc_id"]]["held_out"]
    ]
    for label in (0, 1):
        predictions = [
            scored_by_id[r["doc_id"]]["predicted"]
            for r in held_out
            if r["quality"] == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions)


@pytest.mark.parametrize(
    ("label", "expected"), [("NULL", 0.5), ("1", 13 / 14), ("int(doc_id = 9000)", None)]
)
def test_scores_are_valid_with_edge_cases_and_missing_classes(spark, label, expected):
    features_df = quality_classifier.with_statistics(
        documents(spark, edge_case_documents())
    )
    model = quality_classifier.fit(features_df.withColumn("quality", expr(label)))
    scores = [
        score
        for (score,) in collect_sorted_tuples(model.with_score(features_df), "score")
    ]
    assert len(scores) == 12 and all(0 <= score <= 1 for score in scores)
    assert expected is None or scores == pytest.approx([expected] * 12)
