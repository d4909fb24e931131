"""Test clustering, silhouette scores and PCA against pairwise and dense reference computations."""

import json
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans

from escale.learning import components
from escale.learning.kmeans import fit_segmentations
from escale.learning.space import FeatureSpace
from escale.plans.history import trip_features
from escale.plans.segments import (
    segment_map,
    segment_silhouette_approx,
    segment_trips,
    trip_principal_components,
)
from escale.sources.workspace import checkpoint
from tests import brute_force
from tests.support import (
    add_files,
    collect_by_key,
    get_single_path,
    run_reference_sql,
    read_stored_records,
    trip,
)


@pytest.fixture(scope="module")
def copied_dir(small_dir, tmp_path_factory) -> str:
    """Write trips with unique IDs, where a third are otherwise identical and one has a unique client type."""
    rows = [
        *read_stored_records(small_dir, "trips"),
        *[trip(0)] * 750,
        trip(0, client_type="ermite"),
    ]
    rows_with_ids = [row | {"trip_id": index} for index, row in enumerate(rows)]
    return add_files(tmp_path_factory.mktemp("copied"), trips=rows_with_ids)


@pytest.fixture(scope="module")
def trips(copied_dir) -> pd.DataFrame:
    return (
        run_reference_sql(copied_dir, "pre_trip_training_set")
        .sort_by("trip_id")
        .to_pandas()
    )


@pytest.fixture(scope="module")
def points(trips) -> np.ndarray:
    return brute_force.encode_features(trips, trips, replace_outliers=False).to_numpy()


def test_segments_converge_and_match_reported_silhouette(
    spark, copied_dir, points, tmp_path
):
    rows = sorted(segment_trips(spark, copied_dir, str(tmp_path)).collect())
    [(k, silhouette)] = {(row.k_retenu, row.silhouette) for row in rows}
    segments = np.array([row.segment_client for row in rows])
    assert set(segments) == set(range(k))
    assert silhouette == pytest.approx(
        brute_force.silhouettes(points, segments).mean(), abs=0.01
    )
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(k)]
    )
    nearest = np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)
    assert np.mean(nearest == segments) >= 0.995

    summary = json.loads(get_single_path(tmp_path.glob("*/segments.json")).read_text())
    assert [trial["k"] for trial in summary["silhouettes"]] == [2, 3, 4, 5, 6]
    assert max(trial["silhouette"] for trial in summary["silhouettes"]) == silhouette
    sizes = {
        profile["segment_client"]: profile["nb_sejours"]
        for profile in summary["profiles"]
    }
    assert sizes == Counter(segments)
    assert len(summary["examples"]) == np.minimum(np.bincount(segments), 3).sum()


def test_approximate_silhouettes_are_accurate_and_deterministic(
    spark, copied_dir, trips, points
):
    segments = trips.client_type.fillna(trips.client_type.mode()[0]).to_numpy()
    exact = brute_force.silhouettes(points, segments)
    estimates = collect_by_key(
        segment_silhouette_approx(spark, copied_dir), "segment_client"
    )
    assert {name: row["nb_sejours"] for name, row in estimates.items()} == Counter(
        segments
    )
    for name, row in estimates.items():
        assert row["silhouette"] == pytest.approx(
            exact[segments == name].mean(), abs=0.01
        )
    assert estimates["ermite"]["silhouette"] == 0
    assert (
        collect_by_key(segment_silhouette_approx(spark, copied_dir), "segment_client")
        == estimates
    )


def test_all_segments_are_scored_when_multiple_passes_are_needed(
    spark, small_dir, tmp_path
):
    extra_trips = [
        trip(0, client_type=f"type {n % 1200}", prix_vol=str(n)) for n in range(1500)
    ]
    data_dir = add_files(
        tmp_path, trips=read_stored_records(small_dir, "trips") + extra_trips
    )
    trips_pdf = run_reference_sql(data_dir, "pre_trip_training_set").to_pandas()
    segments = trips_pdf.client_type.fillna(trips_pdf.client_type.mode()[0]).to_numpy()
    features = brute_force.encode_features(
        trips_pdf, trips_pdf, replace_outliers=False
    ).to_numpy()
    exact = (
        pd.Series(brute_force.silhouettes(features, segments)).groupby(segments).mean()
    )
    estimates = {
        name: value
        for name, _, value in segment_silhouette_approx(spark, data_dir).collect()
    }
    assert len(estimates) > 1200 and estimates == pytest.approx(
        exact.to_dict(), abs=0.02
    )


def test_segment_map_projects_rows_with_duplicate_ids_independently(spark, tmp_path):
    variants = [trip(1, saison="hiver"), trip(1, saison=None), trip(1)]
    rows = segment_map(spark, add_files(tmp_path, trips=[*variants, trip(1)])).collect()
    by_season = {
        row.saison: (row.segment_client, row.k_retenu, abs(row.axe_1)) for row in rows
    }
    # The two distinct points are sqrt(2) apart, and three of the four trips share one of them.
    winter_segment = by_season["hiver"][0]
    assert len(rows) == 4 and by_season["hiver"] == pytest.approx(
        (winter_segment, 2, 0.75 * 2**0.5)
    )
    assert (
        by_season[None]
        == by_season["été"]
        == pytest.approx((1 - winter_segment, 2, 0.25 * 2**0.5))
    )


def test_three_distinct_trips_produce_three_segments(spark, tmp_path):
    distinct_trips = [
        trip(1),
        trip(2, duree_jours="30", saison="hiver"),
        trip(3, prix_vol="2900"),
    ]
    data_dir = add_files(tmp_path, trips=distinct_trips * 5)
    segmented = segment_trips(spark, data_dir).distinct().collect()
    assert sorted(row.segment_client for row in segmented) == [0, 1, 2]
    assert segmented[0].silhouette == pytest.approx(1, abs=0.001)
    assert segment_silhouette_approx(spark, data_dir).collect() == [
        ("famille", 15, None)
    ]


@pytest.mark.parametrize("max_dense_width", [1000, 10], ids=["covariance", "iteration"])
def test_principal_components_match_dense_svd(
    spark, copied_dir, points, monkeypatch, max_dense_width
):
    monkeypatch.setattr(components, "MAX_DENSE_WIDTH", max_dense_width)
    centred = points - points.mean(axis=0)
    axes = np.linalg.svd(centred, full_matrices=False).Vh[:2]
    oriented_axes = [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes]
    actual = sorted(trip_principal_components(spark, copied_dir).collect())
    np.testing.assert_allclose(
        [row[1:] for row in actual], centred @ np.transpose(oriented_axes), atol=1e-8
    )


def test_kmeans_input_is_not_cached(spark, tmp_path, monkeypatch):
    storage_levels, original_fit = [], KMeans.fit
    monkeypatch.setattr(
        KMeans,
        "fit",
        lambda estimator, df: storage_levels.append(df.storageLevel)
        or original_fit(estimator, df),
    )
    data_dir = add_files(tmp_path, trips=[trip(1), trip(2, saison="hiver")])
    assert list(
        fit_segmentations(FeatureSpace(trip_features(spark, data_dir)), [2], n_starts=2)
    ) == [2]
    assert storage_levels == [StorageLevel.NONE] * 2
