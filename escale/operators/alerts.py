"""Alerts and retraining recommendations based on prediction volume, confidence and drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from escale.functions.literals import all_matches, first_match, nested_literal
from escale.functions.numbers import level
from escale.operators.activity import LOW_CONFIDENCE_RATE
from escale.operators.frames import aggregate, union_all, with_columns

MIN_SAMPLE_SIZE = 20

# The percentage of low-confidence predictions that triggers each severity level.
LOW_CONFIDENCE_THRESHOLDS = {"warning": 40.0, "critical": 60.0}

# The recommended action for each alert and decision.
ALERT_RECOMMENDATIONS = {
    "sample_size:warning": "Trop peu d'appels pour conclure : attendre que le journal grossisse.",
    "confidence:critical": "La plupart des réponses sont incertaines : les faire toutes relire.",
    "confidence:warning": "Beaucoup de réponses sont incertaines : en relire un échantillon.",
    "drift:critical": "Les voyages demandés ont nettement changé : en chercher la cause métier.",
    "drift:warning": "Contrôler le profil d'entraînement et suivre ce qui s'en écarte.",
    "collect_predictions": "Le journal est vide : revenir après les premières prédictions.",
    "review_and_prepare_retraining": "Réunir des séjours notés récents et proposer un candidat.",
    "monitor_and_review": "Garder le modèle en service et refaire le point à la prochaine revue.",
    "no_action": "Rien à signaler.",
}


def with_drift_status(
    volumes: DataFrame, scores: DataFrame, has_profile: bool, by: Sequence[str] = ()
) -> DataFrame:
    """Add `drift_status` and the drifted features at each severity to each period's volumes."""
    status = first_match(
        {
            "no_predictions": "max(nb_predictions) = 0",
            "no_reference_profile": str(not has_profile),
        },
        otherwise="ok",
    )
    return aggregate(
        union_all([volumes, scores.select(*by, "feature", "level")]),
        by,
        **{name: f"max({name})" for name in volumes.columns if name not in by},
        drift_status=status,
        warning_features="sort_array(collect_list(if(level = 'warning', feature, NULL)))",
        critical_features="sort_array(collect_list(if(level = 'critical', feature, NULL)))",
    )


def with_decision(drift_results: DataFrame) -> DataFrame:
    """Add alerts and a decision to drift results. The decision is advisory and triggers nothing.

    A small sample raises its own alert, suppresses feature drift alerts and never leads to a
    retraining recommendation.
    """
    with_severity = with_columns(
        drift_results,
        _enough=f"nb_predictions >= {MIN_SAMPLE_SIZE}",
        _confidence=level(
            f"bround({LOW_CONFIDENCE_RATE}, 2)", **LOW_CONFIDENCE_THRESHOLDS
        ),
    )
    with_severity = with_columns(
        with_severity,
        _drift="""CASE WHEN drift_status = 'no_reference_profile' THEN 'warning'
            WHEN _enough AND size(critical_features) > 0 THEN 'critical'
            WHEN _enough AND size(warning_features) > 0 THEN 'warning' ELSE 'ok' END""",
    )
    alert_conditions = {"sample_size:warning": "nb_predictions > 0 AND NOT _enough"} | {
        f"{metric}:{severity}": f"_{metric} = '{severity}'"
        for metric in ("confidence", "drift")
        for severity in ("critical", "warning")
    }
    with_alerts = with_columns(
        with_severity,
        status="if(nb_predictions = 0, 'no_data', 'ok')",
        alerts=all_matches(alert_conditions),
        drift_features="""CASE _drift WHEN 'critical' THEN critical_features
            WHEN 'warning' THEN warning_features ELSE array() END""",
        retraining_recommended="_enough AND 'critical' IN (_confidence, _drift)",
    )
    decision = first_match(
        {
            "collect_predictions": "nb_predictions = 0",
            "review_and_prepare_retraining": "retraining_recommended",
            "monitor_and_review": "size(alerts) > 0",
        },
        otherwise="no_action",
    )
    recommendation_map = nested_literal(ALERT_RECOMMENDATIONS, "map<string, string>")
    return with_columns(
        with_alerts.drop("_enough", "_confidence", "_drift"),
        decision=decision,
        requires_human_review="size(alerts) > 0",
        recommendations=f"transform(array_append(alerts, {decision}), topic -> {recommendation_map}[topic])",
    )
