"""Tests for fitting a classifier together with its preprocessing."""

from pyspark.sql.functions import col, lit, udf

from escale.learning.classifiers import MajorityBaseline
from escale.learning.models import TrainedModel
from escale.learning.preparation import Preparation
from escale.operators.features import FeatureSet


def test_trips_are_materialised_once_before_preprocessing(spark, monkeypatch):
    udf_calls = spark.sparkContext.accumulator(0)
    calls_before_fit = []
    original_fit = Preparation.fit
    size_udf = udf(lambda row_id: udf_calls.add(1) or float(row_id), "double")
    trips_df = spark.range(0, 6, numPartitions=1).select(
        col("id").alias("trip_id"), lit(0).alias("classe"), size_udf("id").alias("size")
    )
    monkeypatch.setattr(
        Preparation,
        "fit",
        lambda *args: calls_before_fit.append(udf_calls.value) or original_fit(*args),
    )
    TrainedModel.fit(trips_df, FeatureSet(("size",), (), ()), MajorityBaseline())
    assert calls_before_fit == [udf_calls.value] == [6]
