"""Normalise raw trip data and filter out trips that are not valid for training."""

from pyspark.sql import DataFrame

from escale.functions.literals import array, first_match, literal, record
from escale.functions.numbers import parse_number
from escale.functions.text import normalize_text
from escale.operators.frames import aggregate, with_columns_evaluated_once, with_columns
from escale.schema import NUMERIC_INPUTS, NUMERIC_OUTCOMES, TRIP_CELLS

VALID_RATING = "satisfaction_client >= 1 AND satisfaction_client <= 5"
FLIGHT_OVER_BUDGET = "prix_vol > budget_total"
REPLANNED_WITHOUT_INCIDENT = "imprevus = 'aucun' AND reorganisation_necessaire = 1"
INCIDENT_WITHOUT_REPLANNING = "imprevus != 'aucun' AND reorganisation_necessaire = 0"

# Validation rules, in evaluation order. Consistency checks pass when either column is null,
# so the rating is the only column where a null causes a trip to be dropped.
RULES = {
    "cible_satisfaction_client_valide": VALID_RATING,
    "coherence_initiale_prix_vol_budget_total": f"({FLIGHT_OVER_BUDGET}) IS NOT TRUE",
    "reorganisation_sans_imprevu_declare": f"({REPLANNED_WITHOUT_INCIDENT}) IS NOT TRUE",
}
RULE_COLUMNS = (
    "budget_total",
    "prix_vol",
    "satisfaction_client",
    "imprevus",
    "reorganisation_necessaire",
)
FIRST_FAILED_RULE = first_match(
    {name: f"({rule}) IS NOT TRUE" for name, rule in RULES.items()}
)

NORMALIZED_CELLS = {
    name: (
        parse_number(name)
        if name in NUMERIC_INPUTS + NUMERIC_OUTCOMES
        else normalize_text(name)
    )
    for name in TRIP_CELLS
}


def _passes_first_n_rules(n_rules: int) -> str:
    return " AND ".join(list(RULES.values())[:n_rules]) or "true"


def normalize(raw_df: DataFrame) -> DataFrame:
    """Normalise text columns and parse numeric columns; unparseable values become null."""
    return with_columns(raw_df, **NORMALIZED_CELLS)


def clean(normalized_df: DataFrame) -> DataFrame:
    """Keep the trips that satisfy all rules, then fill null incidents and reviews with defaults."""
    valid_df = with_columns_evaluated_once(normalized_df, *RULE_COLUMNS).filter(
        _passes_first_n_rules(len(RULES))
    )
    return with_columns(
        valid_df,
        satisfaction_client="int(satisfaction_client)",
        imprevus="coalesce(imprevus, 'aucun')",
        retour_client="coalesce(retour_client, '')",
    )


def cleaning_funnel(normalized_df: DataFrame) -> DataFrame:
    """Count the trips removed by each rule and those remaining after it, in one pass."""
    steps = ["dataset_brut", *RULES]
    remaining_counts_df = aggregate(
        normalized_df,
        **{
            f"left_{n}": f"count_if({_passes_first_n_rules(n)})"
            for n in range(len(steps))
        },
    )
    report_expr = array(
        record(
            rang=str(n),
            etape=literal(step),
            nb_lignes=f"left_{n}",
            lignes_supprimees=f"left_{max(n - 1, 0)} - left_{n}",
        )
        for n, step in enumerate(steps)
    )
    return remaining_counts_df.selectExpr(f"inline({report_expr})")


def summarize_inconsistencies(normalized_df: DataFrame) -> DataFrame:
    """Report both incident inconsistencies and their handling, for trips reaching the last rule."""
    counts_df = aggregate(
        normalized_df,
        unexplained=f"count_if({_passes_first_n_rules(2)} AND {REPLANNED_WITHOUT_INCIDENT})",
        absorbed=f"count_if({_passes_first_n_rules(2)} AND {INCIDENT_WITHOUT_REPLANNING})",
    )
    removed_summary = record(
        controle="'aucun imprevu mais reorganisation necessaire'",
        nb_lignes_detectees="unexplained",
        nb_lignes_supprimees="unexplained",
        decision="'supprimer'",
        raison="'Un séjour replanifié sans cause connue est probablement mal saisi.'",
    )
    retained_summary = record(
        controle="'imprevu declare sans reorganisation'",
        nb_lignes_detectees="absorbed",
        nb_lignes_supprimees="0L",
        decision="'conserver et documenter'",
        raison="'Un petit incident peut laisser le programme intact.'",
    )
    return counts_df.selectExpr(f"inline({array([removed_summary, retained_summary])})")
