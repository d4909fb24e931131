"""Tests for fitted preprocessing and model scoring."""

import numpy as np
import pandas as pd
import pytest

from escale.learning.classifiers import LogisticLearner, MajorityBaseline
from escale.learning.forests import RandomForest
from escale.learning.models import TrainedModel
from escale.learning.preparation import Preparation
from escale.operators import lookups
from escale.operators.features import POST_TRIP, PRE_TRIP, FeatureSet
from escale.operators.scoring import ServedModel
from escale.plans.evaluation import score_trip_history
from escale.plans.history import pre_trip_training_set, trip_features
from escale.sources.tables import read_table
from escale.sources.workspace import checkpoint
from tests.support import assert_same_rows, run_reference_sql


@pytest.fixture(params=[5_000, 3], ids=["inlined", "joined"])
def either_lookup(request, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_INLINED_ROWS", request.param)


def test_preprocessing_handles_ties_constants_and_all_null_features(spark, tmp_path):
    features = FeatureSet(("constant", "never"), ("flag",), ("colour", "blank"))
    train_df = spark.range(2).selectExpr(
        "0.1D AS constant",
        "double(NULL) AS never",
        "double(id) AS flag",
        "if(id = 0, 'é', 'z') AS colour",
        "string(NULL) AS blank",
    )
    Preparation.fit(train_df, features).save(str(tmp_path))
    prepared = Preparation.load(spark, str(tmp_path)).apply(spark.range(1)).first()
    assert prepared.asDict() == {
        **{"id": 0, "constant": 0.0, "never": None, "flag": 0.0},
        **{"colour": "z", "blank": None, "colour_slot": 0},
    }


def test_restricted_preprocessing_matches_fit_on_feature_subset(spark, small_dir):
    trips_df = checkpoint(trip_features(spark, small_dir).drop("retour_client"))
    full_prep = Preparation.fit(trips_df, POST_TRIP)
    subset_prep = Preparation.fit(trips_df, PRE_TRIP)
    assert_same_rows(
        full_prep.restricted_to(PRE_TRIP).apply(trips_df),
        subset_prep.apply(trips_df).toArrow(),
    )
    with pytest.raises(ValueError, match="not prepared"):
        subset_prep.restricted_to(POST_TRIP)


@pytest.mark.parametrize(
    "learner", [MajorityBaseline(), LogisticLearner(), RandomForest(5, max_depth=2)]
)
def test_model_scores_are_unchanged_after_save_and_load(spark, tmp_path, learner):
    train_df = spark.range(60).selectExpr(
        "id AS trip_id",
        "int(id % 3) AS classe",
        "id % 3 + id / 99 AS size",
        "string(id % 2) AS kind",
    )
    model = TrainedModel.fit(train_df, FeatureSet(("size",), (), ("kind",)), learner)
    model.save(spark, str(tmp_path))
    test_df = train_df.selectExpr("size", "if(trip_id < 5, 'unseen', kind) AS kind")
    assert_same_rows(
        TrainedModel.load(spark, str(tmp_path)).score(test_df),
        model.score(test_df).toArrow(),
    )


def test_model_too_large_to_inline_matches_reference_scores(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_INLINED_ROWS", 3)
    assert_same_rows(
        score_trip_history(spark, awkward_dir),
        run_reference_sql(awkward_dir, "score_trip_history"),
    )
