"""Test jobs on small synthetic datasets against hand-computed results."""

import json
import math
from datetime import date

import pyarrow.parquet as pq
import pytest

from escale.cli import discover_jobs
from tests.support import (
    MONDAY,
    add_files,
    call,
    get_single_path,
    report,
    request,
    trip,
)


def term(name: str, *weights: float, **scaling: float) -> dict:
    defaults = {
        "fill_value": 0.0,
        "lower_bound": 0.0,
        "upper_bound": 1.0,
        "center": 0.0,
        "spread": 1.0,
    }
    return (
        {"term": name}
        | defaults
        | scaling
        | {f"weight_{k}": w for k, w in enumerate(weights)}
    )


# Predicts class 0 when rain is forecast and class 2 otherwise.
RAIN_MODEL = [term("intercept", 0, 0, 1), term("meteo_prevue=pluie", 3, 0, 0)]
BUDGET_PROFILE = [
    {"feature": "budget_total", "n_values": 2, "mean": 3000.0, "std": 100.0}
]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a job on the given tables and returns sorted rows of the selected columns."""

    def run_job(job: str, columns: str, **tables: list[dict]) -> list[tuple]:
        df = discover_jobs()[job](spark, add_files(tmp_path, **tables)).select(
            *columns.split()
        )
        return [
            tuple(
                pytest.approx(value) if isinstance(value, float) else value
                for value in row
            )
            for row in sorted(df.collect())
        ]

    return run_job


def test_duplicates_are_numbered_with_nulls_first(run):
    trips = [trip(1), trip(1), trip(1, saison=None), trip(1, saison="Été"), trip(2)]
    actual = run(
        "duplicate_trips", "occurrence saison n_same_id n_same_row surplus", trips=trips
    )
    assert actual == [
        (1, None, 4, 1, False),
        (2, "Été", 4, 1, True),
        (3, "été", 4, 2, True),
        (4, "été", 4, 2, True),
    ]


def test_segment_profiles_use_smallest_mode_and_treat_median_duration_as_long(run):
    hotel = {"type_hebergement": "hôtel"}
    trips = [
        trip(1, destination="a", client_type="solo", duree_jours="4"),
        trip(2, destination="a", client_type="business", duree_jours="20"),
        trip(3, destination="b", duree_jours="10", saison=None, **hotel),
        trip(4, destination="c", duree_jours="9", **hotel),
        trip(5, destination=None, duree_jours="11"),
    ]
    columns = "segment_client part_lignes_pct duree_moyenne saison_majoritaire libelle_segment_metier"
    assert run("segment_profiles", columns, trips=trips) == [
        ("a", 40, 12, "été", "profil_business"),
        ("b", 20, 10, "non_disponible", "profil_sejour_long"),
        ("c", 20, 9, "été", "profil_standard"),
        ("valeur_manquante", 20, 11, "été", "profil_premium_loisir"),
    ]


def test_scenario_score_ties_resolve_to_first_lodging_type(run):
    tables = {
        "scoring_requests": [request(1), request(2, budget_total="0")],
        "served_model": [term("hebergement_luxe", 0, 0, math.log(2))],
    }
    assert run(
        "scenario_scores", "type_hebergement proba_2 requested best", **tables
    ) == [
        ("appartement", 0.333, False, False),
        ("hôtel", 0.333, False, False),
        ("resort", 0.5, False, True),
        ("villa", 0.5, True, False),
    ]


def test_subgroups_require_twenty_rows_and_average_over_all_actual_classes(run):
    trips = [trip(1, saison=None)] * 20 + [
        trip(2, saison="hiver", satisfaction_client="1")
    ] * 19
    columns = "valeur support accuracy balanced_accuracy macro_f1"
    actual = run("subgroup_performance", columns, trips=trips, served_model=RAIN_MODEL)
    overall_metrics = (39, 20 / 39, 0.5, 20 / 59)
    assert actual == [
        *((name, *overall_metrics) for name in ("famille", "nuageux", "plage")),
        ("valeur_manquante", 20, 1, 1, 0.5),
        *((name, *overall_metrics) for name in ("valmirande", "villa")),
    ]


def test_budget_on_quartile_boundary_falls_in_lower_band(run):
    trips = [
        trip(1, budget_total="1000", meteo_prevue="pluie"),
        *(trip(n, budget_total=f"{n}000") for n in (2, 3, 4)),
        trip(5, budget_total="5000", satisfaction_client="3"),
        trip(6, budget_total=None),
    ]
    columns = "band support max_budget underrated_rate overrated_rate"
    assert run("budget_band_errors", columns, trips=trips, served_model=RAIN_MODEL) == [
        (0, 1, None, 0, 0),
        (1, 2, 2000, 0.5, 0),
        (2, 1, 3000, 0, 0),
        (3, 1, 4000, 0, 0),
        (4, 1, 5000, 0, 1),
    ]


def test_prediction_is_labelled_with_latest_valid_outcome(run):
    tables = {
        "prediction_log": [call(1), call(1), call(2, model_name=None), call(3)],
        "trip_outcomes": [
            *(
                report(1, day, rating)
                for day, rating in [(1, 5), (2, 1), (2, 3), (3, 9)]
            ),
            report(2, -1, 4),
            report(3, 1, None),
            report(4, 1, 4),
        ],
    }
    actual = run(
        "labelled_predictions",
        "request_id model_name satisfaction_client correct",
        **tables,
    )
    assert actual == [(1, "linear", 3, False), (2, "inconnu", 4, True)]


def test_live_models_are_ranked_against_the_majority_baseline(run):
    log = [
        call(n, model_name="abc"[n // 20], classe_predite=2 * (n < 20 or n >= 25))
        for n in range(59)
    ]
    outcomes = [report(n, 1, 1 if n % 20 < 5 else 5) for n in range(59)]
    columns = "rang model_name accuracy macro_f1 gain_vs_baseline"
    actual = run(
        "live_model_ranking", columns, prediction_log=log, trip_outcomes=outcomes
    )
    assert actual == [(1, "b", 1, 1, 4 / 7), (2, "a", 0.75, 3 / 7, 0)]


def test_tied_scores_produce_single_roc_point(run):
    log = [
        call(n, probabilities=[{"classe": 2, "probabilite": p}])
        for n, p in enumerate([0.9, 0.5, 0.5, None])
    ]
    outcomes = [report(n, 1, rating) for n, rating in enumerate([5, 4, 1, 5])]
    actual = run(
        "live_roc_points",
        "classe threshold tpr fpr",
        prediction_log=log,
        trip_outcomes=outcomes,
    )
    assert actual == [(2, 0.5, 1, 1), (2, 0.9, 0.5, 0)]


def test_weekly_alerts_are_evaluated_independently_with_inclusive_thresholds(run):
    drifted = {"budget_total": 3200.0}
    log = [
        *[call(1, -1e-6, drifted)] * 19,
        *[call(2, 0, drifted)] * 20,
        *[call(3, 7)] * 20,
    ]
    columns = "week_start nb_predictions decision"
    assert run(
        "weekly_alert_decisions",
        columns,
        prediction_log=log,
        served_profile=BUDGET_PROFILE,
    ) == [
        (date(2026, 2, 23), 19, "monitor_and_review"),
        (date(2026, 3, 2), 20, "review_and_prepare_retraining"),
        (date(2026, 3, 9), 20, "no_action"),
    ]


def test_keywords_aggregate_distinct_reviews_per_trip(run):
    reviews = [(1, "Mer mer"), (1, "Mer mer"), (1, "le sable"), (2, "sable"), (3, "le")]
    tables = {
        "trips": [trip(n, retour_client=text) for n, text in reviews],
        "review_lexicon": [
            {"word": "le", "lemma": "le", "pos": "DET", "is_stop": True, "polarity": 0}
        ],
    }
    assert run("review_keywords", "trip_id rang word tf df score", **tables) == [
        (1, 1, "mer", 2, 1, 2 * math.log(2)),
        (1, 2, "sable", 1, 2, 0),
        (2, 1, "sable", 1, 2, 0),
    ]


def test_low_confidence_predictions_are_ranked_by_ascending_confidence(run):
    log = [
        call(n, confidence=c, low_confidence=True)
        for n, c in enumerate([None, 0.4, 0.4, 0.3])
    ]
    log += [log[1], call(9, confidence=0.1, low_confidence=None)]
    actual = run("low_confidence_review_list", "rang request_id", prediction_log=log)
    assert actual == [(1, 3), (2, 1), (3, 2), (4, 0)]


def test_unknown_keys_of_any_type_are_ignored_in_log_lines(run):
    values = ["3", '"x"', "null", "[1]", '{"_end": 1}', "true", "1.5"]
    texts = [
        *(f'{{"_end": {value}, "confidence": 0.5}}' for value in values),
        '{}, {"_end": 1}',
    ]
    lines = [{"line_id": n, "line_text": text} for n, text in enumerate(texts)]
    actual = run(
        "load_prediction_log", "malformed confidence", prediction_log_lines=lines
    )
    assert actual == [(False, 0.5)] * len(values) + [(True, None)]


def test_risky_requests_list_contributing_features(spark, tmp_path):
    rainy = {"meteo_prevue": " Pluie"}
    requests = [
        request(1, **rainy),
        *[request(2, duree_jours="14", **rainy)] * 2,
        request(3),
    ]
    model = [
        *RAIN_MODEL,
        term("duree_jours", 1, 0, -1, upper_bound=365, center=10, spread=8),
        term("sejour_long", 1, 0, 0),
        term("saison=été", 0.5, 9, 0.5, center=1),
    ]
    data_dir = add_files(tmp_path, scoring_requests=requests, served_model=model)
    reasons = ["meteo_prevue", "duree_jours", "sejour_long"]
    assert sorted(
        discover_jobs()["flag_risky_requests"](spark, data_dir).collect()
    ) == [
        (1, MONDAY.date(), 2, 0.8438, False, reasons[:1], [3]),
        (2, MONDAY.date(), 1, 0.9714, False, reasons, [3, 1, 1]),
    ]


def test_quarterly_review_proposes_retraining_only_with_drift_and_usable_labels(
    spark, tmp_path
):
    drifted = {"budget_total": 9000.0}
    log = [
        *[call(1, 0, drifted | {"meteo_prevue": "pluie"})] * 20,
        call(2, 0, {"prix_vol": 3000.5}),
        call(3, 0, input=None),
        call(4, 0, {"prix_vol": None}),
        *[call(5, 30, drifted)] * 20,
        call(6, 125),
    ]
    data_dir = add_files(
        tmp_path,
        prediction_log=log,
        trip_outcomes=[report(n, 200, 1) for n in (1, 2, 3, 4)],
        served_model=RAIN_MODEL,
        served_profile=BUDGET_PROFILE,
    )
    review_df = discover_jobs()["quarterly_retraining_review"](
        spark, data_dir, str(tmp_path / "out")
    )
    assert sorted(review_df.drop("alerts", "drift_features").collect()) == [
        (date(2026, 1, 1), 23, 4, 2, [1, 0, 1, *[0] * 6], 1 / 3, "propose_retraining"),
        (date(2026, 4, 1), 20, 0, 0, [0] * 9, None, "collect_labels"),
        (date(2026, 7, 1), 1, 0, 0, [0] * 9, None, "keep_model"),
    ]
    for name, ids in (("labelled", {1, 4}), ("set_aside", {2, 3})):
        assert (
            set(
                pq.read_table(get_single_path(tmp_path.glob(f"out/*/{name}")))[
                    "request_id"
                ].to_pylist()
            )
            == ids
        )


def make_rated_trips(*ratings: int, **overrides) -> list[dict]:
    return [
        trip(n, satisfaction_client=str(rating), **overrides)
        for n, rating in enumerate(ratings)
    ]


# RAIN_MODEL correctly classifies two of the three dissatisfied trips and one of the two satisfied trips.
EVALUATION_TRIPS = make_rated_trips(1, 2, 5, meteo_prevue="pluie") + make_rated_trips(
    1, 4
)
DESTINATION_PROFILE = [
    {
        "feature": "destination",
        "n_values": 4,
        "distribution": [
            {"category": "a", "share": 0.75},
            {"category": "b", "share": 0.25},
        ],
    }
]
DESTINATION_CALLS = [
    call(n, day=n, inputs={"destination": name})
    for n, name in enumerate(["a", "a", "", "Z", None])
]


def test_confusion_matrix_includes_class_with_zero_support(run):
    columns = "classe predit_0 predit_1 predit_2"
    actual = run(
        "confusion_counts", columns, trips=EVALUATION_TRIPS, served_model=RAIN_MODEL
    )
    assert actual == [(0, 2, 0, 1), (1, 0, 0, 0), (2, 1, 0, 1)]


def test_class_with_zero_support_counts_as_zero_in_macro_average(run):
    columns = "libelle precision_value recall_value f1_value support"
    assert run(
        "class_precision_recall",
        columns,
        trips=EVALUATION_TRIPS,
        served_model=RAIN_MODEL,
    ) == [
        ("accuracy", 0.6, 0.6, 0.6, 5),
        ("insatisfait_1_2", 2 / 3, 2 / 3, 2 / 3, 3),
        ("macro avg", 7 / 18, 7 / 18, 7 / 18, 5),
        ("neutre_3", 0, 0, 0, 0),
        ("satisfait_4_5", 0.5, 0.5, 0.5, 2),
        ("weighted avg", 0.6, 0.6, 0.6, 5),
    ]


def test_tied_pairs_count_as_half_in_roc_auc(run):
    columns = "metrique valeur support"
    auc = (2 + 3 / 2) / 6
    assert run(
        "roc_auc_by_class", columns, trips=EVALUATION_TRIPS, served_model=RAIN_MODEL
    ) == [
        ("roc_auc_insatisfait_1_2", auc, 3),
        ("roc_auc_neutre_3", None, 0),
        ("roc_auc_ovr_macro", auc, 5),
        ("roc_auc_ovr_weighted", auc, 5),
        ("roc_auc_satisfait_4_5", auc, 2),
    ]


def test_class_distribution_excludes_invalid_ratings(run):
    assert run(
        "class_distribution",
        "cible classe nombre pourcentage",
        trips=make_rated_trips(1, 2, 5, 9),
    ) == [
        ("3_classes", 0, 2, 66.67),
        ("3_classes", 2, 1, 33.33),
        ("5_classes", 1, 1, 33.33),
        ("5_classes", 2, 1, 33.33),
        ("5_classes", 5, 1, 33.33),
    ]


def test_satisfaction_rates_group_null_category_separately(run):
    columns = "sous_groupe valeur nb_sejours taux_satisfaction taux_insatisfaction"
    actual = run(
        "satisfaction_rates",
        columns,
        trips=make_rated_trips(4, 3, 5) + make_rated_trips(2, saison=None),
    )
    assert len(actual) == 9
    assert ("global", "global", 4, 50, 25) in actual
    assert ("saison", "été", 3, 66.67, 0) in actual
    assert ("saison", "valeur_manquante", 1, 0, 100) in actual


def test_satisfaction_rates_are_empty_without_valid_trips(run):
    assert run("satisfaction_rates", "valeur", trips=make_rated_trips(0)) == []


def test_categorical_drift_counts_empty_strings_and_ignores_nulls(run):
    tables = {
        "prediction_log": DESTINATION_CALLS,
        "served_profile": DESTINATION_PROFILE,
    }
    columns = "feature total_variation_distance level unknown_categories"
    assert run("categorical_drift", columns, **tables) == [
        ("destination", 0.5, "critical", ["", "Z"])
    ]


def test_category_shift_reports_new_missing_and_shared_categories(run):
    tables = {
        "prediction_log": DESTINATION_CALLS,
        "served_profile": DESTINATION_PROFILE,
    }
    assert run(
        "category_shift_details", "category n_current share_change presence", **tables
    ) == [
        ("", 1, 0.25, "new"),
        ("Z", 1, 0.25, "new"),
        ("a", 2, -0.25, "both"),
        ("b", 0, -0.25, "gone"),
    ]


def test_monthly_drift_is_measured_in_historical_standard_deviations(run):
    trips = [trip(1, budget_total="2900"), trip(2, budget_total="3100")]
    log = [
        call(1, 29.99, {"budget_total": 3100.0}),
        call(2, 30, {"budget_total": 2800.0}),
    ]
    columns = "feature month_start score level"
    actual = run(
        "monthly_drift_against_history", columns, trips=trips, prediction_log=log
    )
    assert ("budget_total", date(2026, 3, 1), 1, "warning") in actual
    assert ("budget_total", date(2026, 4, 1), 2, "critical") in actual
    assert ("prix_vol", date(2026, 4, 1), 0, "ok") in actual


def test_equal_flight_budget_overruns_share_a_rank(run):
    trips = [
        trip(1, prix_vol="3500"),
        trip(2, prix_vol="3500", respect_budget=None),
        trip(3, prix_vol="3000.25", respect_budget="0"),
        trip(4, prix_vol="3000"),
    ]
    actual = run(
        "flight_over_budget_cases",
        "trip_id ecart_vol_budget contradiction rang",
        trips=trips,
    )
    assert actual == [(1, 500, True, 1), (2, 500, False, 1), (3, 0.25, False, 3)]


def test_null_markers_blanks_and_unparseable_numbers_count_as_missing(run):
    trips = [
        trip(1, saison="N/A", prix_vol="7d"),
        trip(2, saison=" ", destination=None),
        trip(3),
    ]
    columns = "rang colonne nb_valeurs_manquantes pourcentage total_manquantes"
    assert run("missing_values", columns, trips=trips) == [
        (1, "saison", 2, 66.67, 4),
        (2, "destination", 1, 33.33, 4),
        (3, "prix_vol", 1, 33.33, 4),
    ]


def test_zero_and_unparseable_numbers_do_not_count_as_negative(run):
    trips = [
        trip(1, budget_total="-5", duree_jours="0", prix_vol="-7d"),
        trip(2, prix_vol=None),
    ]
    actual = run(
        "negative_value_report",
        "colonne nb_valeurs_negatives minimum_observe",
        trips=trips,
    )
    assert actual == [
        ("budget_total", 1, -5),
        ("duree_jours", 0, 0),
        ("prix_vol", 0, None),
    ]


def test_train_test_split_is_stratified_by_class(run):
    trips = make_rated_trips(*[1] * 5, *[4] * 15)
    assert run("split_class_balance", "jeu classe nombre pourcentage", trips=trips) == [
        ("global", 0, 5, 25),
        ("global", 2, 15, 75),
        ("test", 0, 1, 25),
        ("test", 2, 3, 75),
        ("train", 0, 4, 25),
        ("train", 2, 12, 75),
    ]


def make_sentiment_result(
    trip_id: int, raw_label: str | None, score: float | None = 0.5
) -> dict:
    return {
        "trip_id": trip_id,
        "analyser": "stars",
        "raw_label": raw_label,
        "score": score,
    }


def test_sentiment_labels_ignore_case_and_padding_but_not_accents(run):
    outputs = [
        make_sentiment_result(1, "\u00a0LABEL_2 ", 0.125),
        make_sentiment_result(2, "1 Star"),
        make_sentiment_result(3, "négatif"),
        make_sentiment_result(4, "positive", None),
        make_sentiment_result(5, None),
    ]
    columns = "trip_id score_avis sentiment_avis"
    actual = run("harmonize_sentiment_labels", columns, sentiment_outputs=outputs)
    assert actual == [(1, 0.12, 2), (2, -0.5, 0), (3, 0, 1), (4, 0, 2), (5, 0, 1)]


def test_duplicates_do_not_affect_sentiment_agreement(run):
    outputs = [make_sentiment_result(n, "5 stars") for n in (0, 0, 1, 9)] + [
        make_sentiment_result(2, "negative")
    ]
    tables = {"trips": make_rated_trips(4, 5, 5) * 2, "sentiment_outputs": outputs}
    columns = "classe sentiment_avis nb_sejours share agrees"
    actual = run("sentiment_versus_satisfaction", columns, **tables)
    assert actual == [(2, 0, 1, 1 / 3, False), (2, 2, 2, 2 / 3, True)]


LEXICON = [
    {"word": word, "lemma": lemma, "pos": "NOUN", "is_stop": False, "polarity": 0}
    for word, lemma in {
        "plage": "plage",
        "plages": "plage",
        "piscine": "piscine",
    }.items()
]
REVIEWED_TRIPS = [
    trip(n, retour_client=text)
    for n, text in enumerate(["Piscine", " piscine", "plage plages", "rien", None])
]


def test_lemma_is_counted_once_per_review(run):
    tables = {"trips": REVIEWED_TRIPS, "review_lexicon": LEXICON}
    actual = run(
        "top_review_words_by_class", "classe rang lemma n_reviews share", **tables
    )
    assert actual == [(2, 1, "piscine", 2, 0.5), (2, 2, "plage", 1, 0.25)]


def test_reviews_are_deduplicated_ignoring_case_and_padding(run):
    tables = {"trips": REVIEWED_TRIPS, "review_lexicon": LEXICON}
    actual = run(
        "distinct_review_sentiments", "rang retour_client nb_sejours", **tables
    )
    assert actual == [
        (1, "", 1),
        (2, "piscine", 2),
        (3, "plage plages", 1),
        (4, "rien", 1),
    ]


def test_upload_references_first_upload_with_identical_bytes(run):
    uploads = [
        {"upload_id": n, "csv_text": text}
        for n, text in enumerate(["é", "\ufeffé", "", "é"])
    ]
    actual = run(
        "upload_file_digests",
        "upload_id size_bytes first_upload_id",
        csv_uploads=uploads,
    )
    assert actual == [(0, 2, 0), (1, 5, 1), (2, 0, 2), (3, 2, 0)]


def test_flight_and_budget_are_compared_only_when_all_inputs_are_valid(run):
    requests = [
        request(1, duree_jours="7.00", saison=" "),
        request(2, prix_vol="3001"),
        request(3, prix_vol="3001", duree_jours="366", client_type=""),
    ]
    actual = run(
        "validate_requests",
        "request_id errors duree_jours saison",
        scoring_requests=requests,
    )
    assert actual == [
        (1, [], 7, ""),
        (2, ["budget_coherence"], None, None),
        (3, ["client_type", "duree_jours"], None, None),
    ]
