"""Distributions, profiles and correlations of the cleaned trips.

Set `train_only` to restrict a job to the training set of the standard split.
"""

from pyspark.sql import DataFrame, SparkSession

from escale.operators import correlation, distributions, profiles
from escale.operators.features import PRE_TRIP
from escale.plans.history import clean_trips, pre_trip_training_set
from escale.plans.splits import pre_trip_split
from escale.schema import TEXT_INPUTS

__all__ = [
    "class_distribution",
    "class_imbalance",
    "satisfaction_rates",
    "numeric_reference_profile",
    "categorical_reference_profile",
    "numeric_profile_approx",
    "spearman_with_satisfaction",
    "spearman_matrix",
]


def _training_rows(spark: SparkSession, data_dir: str, train_only: bool) -> DataFrame:
    if train_only:
        return pre_trip_split(clean_trips(spark, data_dir)).filter("jeu = 'train'")
    return pre_trip_training_set(spark, data_dir)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of cleaned trips by rating (five) and satisfaction class (three)."""
    return distributions.class_distribution(clean_trips(spark, data_dir))


def class_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the majority and minority satisfaction classes and the imbalance between them."""
    return distributions.measure_class_imbalance(
        class_distribution(spark, data_dir).filter("cible = '3_classes'")
    )


def satisfaction_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute satisfaction and dissatisfaction rates, overall and by trip category and incident."""
    return distributions.satisfaction_rates(
        clean_trips(spark, data_dir), [*TEXT_INPUTS, "imprevus"]
    )


def numeric_reference_profile(
    spark: SparkSession, data_dir: str, train_only: bool = False
) -> DataFrame:
    """Compute exact numeric feature statistics as a baseline for drift detection."""
    return profiles.numeric_profile(
        _training_rows(spark, data_dir, train_only), PRE_TRIP.numeric
    )


def categorical_reference_profile(
    spark: SparkSession, data_dir: str, train_only: bool = False
) -> DataFrame:
    """Compute each categorical feature's distribution as a baseline for drift detection."""
    return profiles.categorical_profile(
        _training_rows(spark, data_dir, train_only), PRE_TRIP.text
    )


def numeric_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the continuous features, overall and per destination."""
    training_df = pre_trip_training_set(spark, data_dir)
    return profiles.approximate_numeric_profile(
        training_df, PRE_TRIP.continuous, by="destination"
    )


def spearman_with_satisfaction(
    spark: SparkSession, data_dir: str, train_only: bool = False
) -> DataFrame:
    """Rank numeric features by their Spearman correlation with the satisfaction class."""
    return correlation.spearman_with_class(
        _training_rows(spark, data_dir, train_only), PRE_TRIP.numeric
    )


def spearman_matrix(
    spark: SparkSession, data_dir: str, train_only: bool = False
) -> DataFrame:
    """Compute pairwise Spearman correlations of the numeric features and satisfaction class."""
    training_df = _training_rows(spark, data_dir, train_only)
    return correlation.spearman_matrix(training_df, [*PRE_TRIP.numeric, "classe"])
