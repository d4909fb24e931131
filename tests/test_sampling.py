"""Tests for train/test splits, cross-validation folds and oversampling."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from escale.operators import sampling
from escale.operators.features import PRE_TRIP
from escale.operators.sampling import allocate_test_counts
from escale.plans.splits import (
    oversample_minority_classes,
    stratified_folds,
    stratified_split,
)
from tests.support import (
    add_files,
    get_single_path,
    run_reference_sql,
    read_stored_records,
)


def class_counts(data_dir: str) -> Counter:
    return Counter(
        run_reference_sql(data_dir, "pre_trip_training_set")["classe"].to_pylist()
    )


def test_allocates_test_counts_by_largest_remainder():
    assert allocate_test_counts({0: 655, 1: 337, 2: 407}, 0.2) == {0: 131, 1: 67, 2: 82}
    assert allocate_test_counts({0: 2, 1: 2, 2: 2}, 0.2) == {0: 1, 1: 1, 2: 0}
    assert allocate_test_counts({0: 3 * 10**12, 1: 10**12 + 1}, 0.2) == {
        0: 6 * 10**11 + 1,
        1: 2 * 10**11,
    }
    assert allocate_test_counts({0: 100}, 0.07) == {0: 7}


def test_split_meets_class_quotas_and_spreads_duplicates_across_train_and_test(
    spark, awkward_dir
):
    split = stratified_split(spark, awkward_dir, test_share=0.3).collect()
    class_sizes = class_counts(awkward_dir)
    assert Counter(row.classe for row in split) == class_sizes
    assert Counter(
        row.classe for row in split if row.jeu == "test"
    ) == allocate_test_counts(class_sizes, 0.3)
    test_mask = [
        row.jeu == "test" for row in sorted(split, key=lambda row: row.trip_id)
    ]
    for chunk in (test_mask[:800], test_mask[800:1500], test_mask[1500:]):
        assert sum(chunk) / len(chunk) == pytest.approx(0.3, abs=0.06)


def test_split_depends_on_seed_but_not_file_layout(spark, small_dir, tmp_path):
    reversed_trips = read_stored_records(small_dir, "trips")[::-1]
    add_files(tmp_path, trips=reversed_trips[:100])
    reordered_dir = add_files(tmp_path, trips=reversed_trips[100:])
    split = sorted(stratified_split(spark, small_dir).collect())
    assert sorted(stratified_split(spark, reordered_dir).collect()) == split
    assert sorted(stratified_split(spark, small_dir, seed=1).collect()) != split


@pytest.mark.parametrize("n_folds", [3, 7])
def test_fold_sizes_differ_by_at_most_one(spark, awkward_dir, n_folds):
    rows = stratified_folds(spark, awkward_dir, n_folds).collect()
    assert Counter(row.classe for row in rows) == class_counts(awkward_dir)
    for classes in ({0}, {1}, {2}, {0, 1, 2}):
        fold_sizes = Counter(row.fold for row in rows if row.classe in classes)
        assert set(fold_sizes) == set(range(n_folds))
        assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1


def test_single_row_classes_are_assigned_to_different_folds(spark):
    keyed_df = sampling.with_random_keys(spark.range(3).selectExpr("int(id) AS classe"))
    assert sorted(
        row.fold for row in sampling.with_stratified_folds(keyed_df).collect()
    ) == [0, 1, 2]
    assert [
        row.classe
        for row in sampling.with_stratified_split(keyed_df)
        .filter("jeu = 'test'")
        .collect()
    ] == [0]


def test_oversampling_balances_classes_to_majority_size(spark, awkward_dir, tmp_path):
    rows = oversample_minority_classes(spark, awkward_dir, str(tmp_path)).collect()
    class_sizes = class_counts(awkward_dir)
    majority_size = max(class_sizes.values())
    for label, size in class_sizes.items():
        class_rows = [row for row in rows if row.classe == label]
        assert len(class_rows) == size
        assert {row.copies - majority_size // size for row in class_rows} <= {0, 1}
        assert sum(row.copies for row in class_rows) == majority_size
        assert sum(row.class_weight for row in class_rows) == pytest.approx(
            len(rows) / 3
        )
    output_table = pq.read_table(get_single_path(tmp_path.glob("*/oversampled")))
    assert Counter(output_table["classe"].to_pylist()) == dict.fromkeys(
        class_sizes, majority_size
    )
    assert set(PRE_TRIP.names) < set(output_table.column_names)


def test_column_pruning_applies_after_adding_random_keys(spark, capsys):
    keyed_df = sampling.with_random_keys(
        spark.range(6).selectExpr("int(id % 2) AS classe", "'a' AS place")
    )
    keyed_df.select("classe").explain()
    [schema] = re.findall(r"ReadSchema: (\S+)", capsys.readouterr().out)
    assert "classe" in schema and "place" not in schema
    assert sampling.class_sizes(keyed_df.distinct()) == {0: 3, 1: 3}
