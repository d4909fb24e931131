"""Tests for audit and profiling jobs whose results are approximate or contain free text."""

import math

import pyarrow.parquet as pq
import pytest

from escale.operators import features
from escale.operators.features import LeakageError
from escale.plans.audit import (
    audit_case_examples,
    audit_raw_trips,
    column_cardinality_approx,
    column_profile,
)
from escale.plans.exploration import (
    categorical_reference_profile,
    class_imbalance,
    numeric_profile_approx,
    numeric_reference_profile,
    spearman_matrix,
    spearman_with_satisfaction,
)
from escale.plans.history import incoherence_report, trip_features
from escale.plans.splits import stratified_split
from escale.sources.columns import MissingColumnsError
from tests.support import (
    add_files,
    arrow_table,
    collect_by_key,
    run_reference_sql,
    read_stored_records,
    trip,
)


@pytest.fixture
def contradictions(tmp_path):
    return add_files(
        tmp_path,
        trips=[
            trip(1),
            trip(1, satisfaction_client="6", reorganisation_necessaire="1"),
            trip(2, satisfaction_client=None, prix_vol="3001"),
            trip(3, prix_vol="4000", respect_budget=None, imprevus="bagages"),
            trip(4, imprevus=" AUCUN ", reorganisation_necessaire="1"),
            trip(5, imprevus=None, reorganisation_necessaire="1"),
            trip(6, imprevus="météo"),
        ],
    )


def test_audit_checks_count_all_violating_rows(spark, contradictions):
    checks = collect_by_key(audit_raw_trips(spark, contradictions), "controle")
    assert all(check["impact"] for check in checks.values())
    assert {name: check["nb_lignes"] for name, check in checks.items()} == {
        "doublons_trip_id": 1,
        "cible_invalide": 2,
        "vol_superieur_budget": 2,
        "budget_contradictoire": 1,
        "reorganisation_sans_imprevu": 2,
        "imprevu_sans_reorganisation": 2,
    }


def test_incoherence_report_counts_only_trips_that_pass_earlier_rules(
    spark, contradictions
):
    actual = (
        incoherence_report(spark, contradictions).drop("controle", "raison").collect()
    )
    assert actual == [(1, 1, "supprimer"), (1, 0, "conserver et documenter")]


def test_error_lists_missing_columns(spark, tmp_path):
    incomplete_table = arrow_table("trips", [trip(1)]).drop_columns(
        ["saison", "prix_vol"]
    )
    pq.write_table(incomplete_table, tmp_path / "trips.parquet")
    with pytest.raises(MissingColumnsError, match="saison, prix_vol"):
        audit_raw_trips(spark, str(tmp_path))


def test_approx_cardinalities_are_within_tolerance(spark, medium_dir):
    raw = read_stored_records(medium_dir, "trips")
    normalized = run_reference_sql(medium_dir, "normalize_trips").to_pylist()
    estimates = collect_by_key(column_cardinality_approx(spark, medium_dir), "colonne")
    assert list(estimates) == list(raw[0])
    for column, estimate in estimates.items():
        assert estimate["n_rows"] == len(raw)
        for metric, rows in (
            ("distinct_raw", raw),
            ("distinct_normalised", normalized),
        ):
            exact_count = len({row[column] for row in rows} - {None})
            assert estimate[metric] == pytest.approx(exact_count, rel=0.03)


def test_approx_quartiles_are_within_rank_tolerance(spark, medium_dir):
    training_pdf = run_reference_sql(medium_dir, "pre_trip_training_set").to_pandas()
    groups = {"global": training_pdf} | {
        f"destination={name}": group_pdf
        for name, group_pdf in training_pdf.groupby("destination")
    }
    estimates = numeric_profile_approx(spark, medium_dir).collect()
    assert {estimate.groupe for estimate in estimates} == set(groups)
    for estimate in estimates:
        values = sorted(groups[estimate.groupe][estimate.feature].dropna())
        last_index = len(values) - 1
        assert estimate.n_values == len(values)
        assert (estimate.min_value, estimate.max_value) == (values[0], values[-1])
        for quantile, actual in (
            (0.25, estimate.p25),
            (0.5, estimate.median),
            (0.75, estimate.p75),
        ):
            assert values[math.floor((quantile - 0.005) * last_index)] <= actual
            assert actual <= values[math.ceil((quantile + 0.005) * last_index)]


def test_profiles_and_correlations_can_be_restricted_to_train_split(spark, tmp_path):
    rated_trips = [
        trip(n, prix_vol=str(n % 5), satisfaction_client=str(1 + n % 5))
        for n in range(50)
    ]
    data_dir = add_files(tmp_path, trips=rated_trips)
    for job in (numeric_reference_profile, categorical_reference_profile):
        assert {
            row.n_values for row in job(spark, data_dir, train_only=True).collect()
        } == {40}
    for job in (spearman_with_satisfaction, spearman_matrix):
        assert {
            row.n_pairs for row in job(spark, data_dir, train_only=True).collect()
        } == {40}


def test_empty_history_still_reports_every_column_and_rule(spark, tmp_path):
    data_dir = add_files(tmp_path, trips=[])
    assert [
        row.nb_valeurs_uniques for row in column_profile(spark, data_dir).collect()
    ] == [0] * 15
    assert [row[1:] for row in audit_case_examples(spark, data_dir).collect()] == [
        (0, 0, [])
    ] * 10
    assert (
        class_imbalance(spark, data_dir).isEmpty()
        and stratified_split(spark, data_dir).isEmpty()
    )


def test_feature_type_inference_skips_nested_columns(spark):
    df = spark.range(3).selectExpr(
        "id AS stray",
        "id % 2 AS flag",
        "double(NULL) AS unknown",
        "array(id) AS tokens",
        "struct(id) AS s",
    )
    feature_roles = {
        row.feature: row.feature_role
        for row in features.infer_feature_types(df).collect()
    }
    assert feature_roles == {
        "stray": "continuous",
        "flag": "binary",
        "unknown": "continuous",
    }


@pytest.mark.parametrize(
    "leak", ["trip_id", "satisfaction_client", "imprevus", "imprevu_meteo"]
)
def test_pre_trip_training_set_rejects_leaky_features(spark, contradictions, leak):
    with pytest.raises(LeakageError, match=leak):
        features.build_training_set(
            trip_features(spark, contradictions), ("saison", leak)
        )
