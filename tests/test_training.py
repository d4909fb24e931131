"""Test the holdout accuracy and output files of the training, release and experiment jobs."""

import json
import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from escale.learning.trials import Holdout
from escale.operators.features import FeatureSet
from escale.plans.history import clean_trips
from escale.plans.reports import drift_report
from escale.schema import METRICS
from tests import brute_force
from tests.support import collect_records


def assert_metrics_match_confusion(rows) -> None:
    for row in rows:
        assert sum(row["confusion"]) == row["test_rows"]
        assert {name: row[name] for name in METRICS} == pytest.approx(
            brute_force.metrics(row["confusion"])
        )


def test_holdout_rows_do_not_leak_into_preprocessing(spark):
    df = spark.range(10).selectExpr(
        "if(id < 8, 'train', 'test') AS jeu",
        "if(id < 8, 1D, 99D) AS size",
        "if(id < 8, 'a', 'b') AS kind",
    )
    preprocessor = Holdout.of(df, FeatureSet(("size",), (), ("kind",))).preparation
    assert (preprocessor.scalers["size"]["n_replaced"], preprocessor.n_categories) == (
        0,
        {"kind": 1},
    )
