"""Train/test splits, cross-validation folds and class rebalancing of the training set."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from escale.operators import distributions, sampling
from escale.operators.features import (
    PRE_TRIP_COLUMNS,
    REVIEW_FEATURES,
    with_class,
    with_features,
    with_pre_trip_features,
)
from escale.plans.history import clean_trips
from escale.schema import INPUTS, SEED
from escale.sources.workspace import run_folder

__all__ = [
    "stratified_split",
    "split_class_balance",
    "stratified_folds",
    "oversample_minority_classes",
]


def trips_with_random_keys(
    clean_df: DataFrame, columns: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Return the requested columns of clean trips, plus `classe` and the random key `draw`.

    The key is derived from all columns except the review, regardless of which are selected, so all
    jobs get the same split.
    """
    labelled_df = with_class(clean_df.drop("retour_client"))
    review_columns = [name for name in REVIEW_FEATURES if name in columns]
    return sampling.with_random_keys(
        labelled_df, seed, ["classe", *columns], derived=review_columns
    )


def pre_trip_split(clean_df: DataFrame, test_share: float = 0.2) -> DataFrame:
    """Return pre-trip features and ratings of clean trips, marked 'train' or 'test' in `jeu`."""
    keyed_df = trips_with_random_keys(clean_df, [*INPUTS, "satisfaction_client"])
    return with_pre_trip_features(sampling.with_stratified_split(keyed_df, test_share))


def post_trip_split(clean_df: DataFrame) -> DataFrame:
    """Return all features of clean trips, marked 'train' or 'test' in `jeu`."""
    columns = [
        name for name in clean_df.columns if name not in ("trip_id", "retour_client")
    ]
    return with_features(
        sampling.with_stratified_split(trips_with_random_keys(clean_df, columns))
    )


def stratified_split(
    spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Create a reproducible train/test split with exact class proportions."""
    keyed_df = trips_with_random_keys(clean_trips(spark, data_dir), ["trip_id"], seed)
    return sampling.with_stratified_split(keyed_df, test_share).select(
        "trip_id", "classe", "jeu"
    )


def split_class_balance(
    spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Return the class distribution of the training set, the test set and the full dataset."""
    return distributions.split_balance(
        stratified_split(spark, data_dir, test_share, seed)
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, n_folds: int = 3, seed: int = SEED
) -> DataFrame:
    """Assign each row to a reproducible cross-validation fold, stratified by class."""
    keyed_df = trips_with_random_keys(clean_trips(spark, data_dir), ["trip_id"], seed)
    return sampling.with_stratified_folds(keyed_df, n_folds).select(
        "trip_id", "classe", "fold"
    )


def oversample_minority_classes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Return each row's class weight and copy count; write the resampled rows to `oversampled`."""
    keyed_df = trips_with_random_keys(
        clean_trips(spark, data_dir), ["trip_id", *INPUTS], seed
    )
    rebalanced_df = sampling.with_rebalancing(keyed_df)
    oversampled_df = with_pre_trip_features(sampling.oversample(rebalanced_df))
    folder = run_folder(spark, "oversampling", output_dir)
    training_df = oversampled_df.select("trip_id", *PRE_TRIP_COLUMNS, "classe")
    training_df.write.parquet(f"{folder}/oversampled")
    return rebalanced_df.select("trip_id", "classe", "class_weight", "copies")
