"""Test the validation, explainability and tracking jobs for the selected model."""

import json
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from escale.learning.importance import permute_factors
from escale.operators.features import REVIEW_FEATURES
from escale.operators.frames import with_columns
from escale.plans.history import clean_trips
from escale.plans.splits import post_trip_split
from tests.support import add_files, collect_records, trip


def test_permutation_changes_only_selected_feature(spark):
    df = spark.range(12).selectExpr(
        "id AS draw", "double(id) AS x", "string(nullif(id, 3)) AS y"
    )
    permuted_rows = permute_factors(df, ["x", "y"], n_shuffles=4).collect()
    for feature, other_feature in ("xy", "yx"):
        feature_rows = [row for row in permuted_rows if row.factor == feature]
        original_rows = {row.draw: row for row in df.collect()}
        assert all(
            row[other_feature] == original_rows[row.draw][other_feature]
            for row in feature_rows
        )
        assert (
            sum(
                row[feature] != original_rows[row.draw][feature] for row in feature_rows
            )
            > 24
        )
        expected = Counter(
            (n, row[feature]) for n in range(4) for row in original_rows.values()
        )
        assert Counter((row.shuffle, row[feature]) for row in feature_rows) == expected


def test_review_features_do_not_change_the_split(spark, tmp_path):
    rows = [trip(n % 40, retour_client="oh " * (n % 3)) for n in range(130)]
    clean_df = clean_trips(spark, add_files(tmp_path, trips=rows))
    enriched_df = with_columns(
        clean_df, **dict.fromkeys(REVIEW_FEATURES, "length(retour_client)")
    )
    base_split, enriched_split = (
        post_trip_split(df).select("draw", "jeu") for df in (clean_df, enriched_df)
    )
    assert sorted(base_split.collect()) == sorted(enriched_split.collect())
