"""Pipeline stages that transform the raw trip history into a labelled training set."""

from pyspark.sql import DataFrame, SparkSession

from escale.operators import cleaning, features
from escale.sources.tables import read_for_parsing

__all__ = [
    "normalize_trips",
    "clean_trips",
    "trip_features",
    "pre_trip_training_set",
    "cleaning_report",
    "incoherence_report",
    "feature_roles",
]


def normalize_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all trips, normalising text columns and parsing numeric columns."""
    return cleaning.normalize(read_for_parsing(spark, data_dir, "trips"))


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with a valid rating and no business rule violations."""
    return cleaning.clean(normalize_trips(spark, data_dir))


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add budget ratios and pre-trip and incident indicators to the cleaned trips."""
    return features.with_features(clean_trips(spark, data_dir))


def pre_trip_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned trip's satisfaction class with only features known before departure."""
    return features.build_training_set(trip_features(spark, data_dir))


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many trips each cleaning rule removes and how many remain."""
    return cleaning.cleaning_funnel(normalize_trips(spark, data_dir))


def incoherence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incident and replanning inconsistencies and which ones cleaning removes."""
    return cleaning.summarize_inconsistencies(normalize_trips(spark, data_dir))


def feature_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's type (categorical, binary or continuous) and pre-trip availability."""
    return features.infer_feature_types(trip_features(spark, data_dir))
