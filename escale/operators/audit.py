"""Data-quality checks of the trip history, before any trip is removed."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from escale.functions.literals import all_matches, array, first_match, literal, record
from escale.functions.numbers import percent
from escale.operators.cleaning import (
    FIRST_FAILED_RULE,
    FLIGHT_OVER_BUDGET,
    INCIDENT_WITHOUT_REPLANNING,
    NORMALIZED_CELLS,
    REPLANNED_WITHOUT_INCIDENT,
    VALID_RATING,
)
from escale.operators.frames import (
    aggregate,
    with_columns_evaluated_once,
    top_n_per_group,
    join_key_aggregate,
    repeat_rows,
    union_all,
    unpivot,
    with_columns,
)
from escale.operators.ordering import Ordered
from escale.schema import NUMERIC_INPUTS
from escale.sources.tables import literal_table
from escale.sources.workspace import checkpoint

INVALID_RATING = f"({VALID_RATING}) IS NOT TRUE"

# Check name -> (SQL count of affected rows, impact on the model).
QUALITY_CHECKS = {
    "doublons_trip_id": (
        "count(*) - count(DISTINCT trip_id)",
        "un séjour pèse plusieurs fois",
    ),
    "cible_invalide": (
        f"count_if({INVALID_RATING})",
        "aucune note exploitable à apprendre",
    ),
    "vol_superieur_budget": (
        f"count_if({FLIGHT_OVER_BUDGET})",
        "les ratios de budget sont faussés",
    ),
    "budget_contradictoire": (
        f"count_if({FLIGHT_OVER_BUDGET} AND respect_budget = 1)",
        "le budget est dit tenu alors que le vol seul le dépasse",
    ),
    "reorganisation_sans_imprevu": (
        f"count_if({REPLANNED_WITHOUT_INCIDENT})",
        "saisie douteuse, écartée au nettoyage",
    ),
    "imprevu_sans_reorganisation": (
        f"count_if({INCIDENT_WITHOUT_REPLANNING})",
        "situation plausible, gardée telle quelle",
    ),
}


class BusinessRule(NamedTuple):
    """A SQL condition that flags trips for review, and the decision on how to handle them."""

    condition: str
    decision: str


_REMOVE = "supprimer"
_CORRECT = "à supprimer ou corriger"
_KEEP = "conserver et documenter"

BUSINESS_RULES = {
    "cible_invalide": BusinessRule(INVALID_RATING, _REMOVE),
    **{
        f"{name}_negatif": BusinessRule(f"{name} < 0", _CORRECT)
        for name in NUMERIC_INPUTS
    },
    "business_autre_activite": BusinessRule(
        "client_type = 'business' AND activite_principale != 'business'", _KEEP
    ),
    "activite_business_autre_client": BusinessRule(
        "activite_principale = 'business' AND client_type != 'business'", _KEEP
    ),
    "randonnee_meteo_risque": BusinessRule(
        "activite_principale IN ('randonnée', 'randonnee') "
        "AND meteo_prevue IN ('pluie', 'variable')",
        _KEEP,
    ),
    "reorganisation_sans_imprevu": BusinessRule(REPLANNED_WITHOUT_INCIDENT, _REMOVE),
    "imprevu_sans_reorganisation": BusinessRule(INCIDENT_WITHOUT_REPLANNING, _KEEP),
    "imprevu_satisfaction_faible": BusinessRule(
        "imprevus != 'aucun' AND satisfaction_client <= 2", _KEEP
    ),
}


def run_quality_checks(normalized_df: DataFrame) -> DataFrame:
    """Count the rows flagged by each data-quality check."""

    def run_checks(check_names: list[str]) -> DataFrame:
        report_expr = array(
            record(controle=literal(name), nb_lignes=count_expr, impact=literal(impact))
            for name, (count_expr, impact) in QUALITY_CHECKS.items()
            if name in check_names
        )
        return aggregate(normalized_df, lines=report_expr).selectExpr("inline(lines)")

    # Only the duplicate check needs a shuffle; running it separately shuffles just the trip ids.
    duplicate_check, *row_checks = QUALITY_CHECKS
    return run_checks([duplicate_check]).unionByName(run_checks(row_checks))


def match_business_rules(normalized_df: DataFrame) -> DataFrame:
    """Return one row per trip and matching business rule, with the rule name in `regle`."""
    matched_rules = all_matches(
        {name: rule.condition for name, rule in BUSINESS_RULES.items()}
    )
    return normalized_df.selectExpr(f"explode({matched_rules}) AS regle", "*")


def _complete_rule_summary(summary_df: DataFrame) -> DataFrame:
    """Add decisions to a summary keyed by `regle`, with zero counts for unmatched rules."""
    rules = (
        {"regle": name, "decision": rule.decision}
        for name, rule in BUSINESS_RULES.items()
    )
    rules_df = literal_table(
        summary_df.sparkSession, rules, "regle string, decision string"
    )
    return rules_df.join(summary_df, "regle", "left").fillna(0)


def rule_examples(normalized_df: DataFrame, n_examples: int = 10) -> DataFrame:
    """Return each rule's row and distinct trip counts, with the lowest trip ids as examples."""
    trip_counts_df = checkpoint(
        aggregate(
            match_business_rules(normalized_df), ["regle", "trip_id"], n="count(*)"
        )
    )
    totals_df = aggregate(
        trip_counts_df, ["regle"], nb_cas="sum(n)", nb_sejours="count(*)"
    )
    examples_df = aggregate(
        top_n_per_group(trip_counts_df, ["regle"], "trip_id", n_examples),
        ["regle"],
        exemples="sort_array(collect_list(trip_id))",
    )
    return _complete_rule_summary(totals_df.join(examples_df, "regle")).selectExpr(
        "regle", "nb_cas", "nb_sejours", "coalesce(exemples, array()) AS exemples"
    )


def rule_treatments(normalized_df: DataFrame) -> DataFrame:
    """Return each rule's decision and its matching row counts before and after cleaning."""
    matches_df = match_business_rules(
        with_columns(normalized_df, kept=f"{FIRST_FAILED_RULE} IS NULL")
    )
    return _complete_rule_summary(
        aggregate(
            matches_df, ["regle"], nb_cas="count(*)", nb_cas_conserves="count_if(kept)"
        )
    )


def count_negative_values(normalized_df: DataFrame) -> DataFrame:
    """Count the negative budgets, durations and flight prices."""
    report_expr = array(
        record(
            colonne=literal(name),
            nb_valeurs_negatives=f"count_if({name} < 0)",
            minimum_observe=f"min({name})",
            decision=first_match(
                {_CORRECT: f"min({name}) < 0"}, "aucune action nécessaire"
            ),
        )
        for name in NUMERIC_INPUTS
    )
    return aggregate(normalized_df, lines=report_expr).selectExpr("inline(lines)")


def flights_over_budget(normalized_df: DataFrame) -> DataFrame:
    """Rank trips whose flight price exceeds the budget by the excess; ties share a rank."""
    over_budget_df = checkpoint(
        with_columns_evaluated_once(normalized_df, "budget_total", "prix_vol")
        .filter(FLIGHT_OVER_BUDGET)
        .selectExpr(
            "trip_id",
            "client_type",
            "destination",
            "budget_total",
            "prix_vol",
            "bround(prix_vol - budget_total, 2) AS ecart_vol_budget",
            "respect_budget <=> 1 AS contradiction",
        )
    )
    ordered_counts = Ordered(
        aggregate(over_budget_df, ["ecart_vol_budget"], n="count(*)"),
        [desc("ecart_vol_budget")],
    )
    ranks_df = ordered_counts.with_running_totals("n").selectExpr(
        "ecart_vol_budget", "n_before + 1 AS rang"
    )
    return join_key_aggregate(over_budget_df, ranks_df, "ecart_vol_budget").select(
        *over_budget_df.columns, "rang"
    )


def missing_values(df: DataFrame) -> DataFrame:
    """Report the columns that contain nulls, ranked by descending null count."""
    non_null_counts = array(
        record(n_known=f"count({name})", colonne=literal(name)) for name in df.columns
    )
    totals_df = aggregate(
        df,
        n_rows="count(*)",
        worst_first=f"sort_array({non_null_counts})",
        total_manquantes=" + ".join(
            f"(count(*) - count({name}))" for name in df.columns
        ),
    )
    return (
        totals_df.selectExpr("*", "posexplode(worst_first) AS (place, counted)")
        .filter("counted.n_known < n_rows")
        .selectExpr(
            "counted.colonne",
            "n_rows - counted.n_known AS nb_valeurs_manquantes",
            f"{percent('n_rows - counted.n_known', 'n_rows', 2)} AS pourcentage",
            "place + 1 AS rang",
            "total_manquantes",
        )
    )


def column_profile(df: DataFrame, n_examples: int = 10) -> DataFrame:
    """Return each column's exact distinct and null counts, first sorted values and cardinality type."""
    unpivoted_df = unpivot(
        df, {name: f"string({name})" for name in df.columns}, ("colonne", "value")
    )
    value_counts_df = checkpoint(
        aggregate(unpivoted_df, ["colonne", "value"], n="count(*)")
    )
    # Add zero counts so that every column is reported even if the input is empty.
    zero_counts_df = literal_table(
        df.sparkSession,
        ({"colonne": name, "n": 0} for name in df.columns),
        "colonne string, n bigint",
    )
    totals_df = aggregate(
        union_all([value_counts_df, zero_counts_df]),
        ["colonne"],
        n_rows="sum(n)",
        nb_valeurs_uniques="count(value)",
        nb_valeurs_manquantes="sum(if(value IS NULL, n, 0))",
    )
    examples_df = aggregate(
        top_n_per_group(value_counts_df, ["colonne"], "value NULLS LAST", n_examples),
        ["colonne"],
        exemples_valeurs="sort_array(collect_list(value))",
    )
    cardinality_type = first_match(
        {
            "identifiant ou texte tres specifique": "nb_valeurs_uniques = n_rows",
            "variable binaire ou quasi binaire": "nb_valeurs_uniques <= 2",
            "variable categorielle a faible cardinalite": "nb_valeurs_uniques <= 20",
        },
        otherwise="variable numerique continue ou forte cardinalite",
    )
    return totals_df.join(examples_df, "colonne", "left").selectExpr(
        "colonne",
        "nb_valeurs_uniques",
        "nb_valeurs_manquantes",
        f"{percent('nb_valeurs_uniques', 'n_rows', 2)} AS taux_unicite",
        "coalesce(exemples_valeurs, array()) AS exemples_valeurs",
        f"{cardinality_type} AS interpretation",
    )


def approximate_cardinalities(raw_df: DataFrame) -> DataFrame:
    """Estimate each column's distinct count, raw and normalised, in one pass without a shuffle.

    HyperLogLog sketches with 2^14 registers have a standard error below 1%.
    """

    def approx_distinct(expr: str) -> str:
        # Hash the values first: HLL sketches do not support doubles and ignore empty strings.
        hashed = f"if({expr} IS NULL, NULL, xxhash64({expr}))"
        return f"hll_sketch_estimate(hll_sketch_agg({hashed}, 14))"

    combined_df = with_columns(
        raw_df,
        **{
            f"{name}_normalised": NORMALIZED_CELLS.get(name, name)
            for name in raw_df.columns
        },
    )
    report_expr = array(
        record(
            colonne=literal(name),
            n_rows="count(*)",
            distinct_raw=approx_distinct(name),
            distinct_normalised=approx_distinct(f"{name}_normalised"),
        )
        for name in raw_df.columns
    )
    return aggregate(combined_df, lines=report_expr).selectExpr("inline(lines)")


def find_duplicates(df: DataFrame, key: str = "trip_id") -> DataFrame:
    """Return rows with duplicate keys, numbered per key, flagging all but the first as `surplus`.

    Identical rows are aggregated before the shuffle and expanded at the end, and the numbering is
    distributed, so neither heavily duplicated rows nor hot keys overload a single task.
    """
    duplicate_keys_df = aggregate(df, [key], n="count(*)").filter("n > 1").select(key)
    duplicates_df = join_key_aggregate(df, duplicate_keys_df, key, "left_semi")
    row_counts_df = aggregate(duplicates_df, df.columns, n="count(*)")
    non_key_columns = [name for name in df.columns if name != key]
    numbered_df = Ordered(
        row_counts_df, order=non_key_columns, within=[key]
    ).with_running_totals("n")
    return repeat_rows(numbered_df, times="n", number="copy").selectExpr(
        *df.columns,
        "n_total AS n_same_id",
        "n AS n_same_row",
        "n_before + copy + 1 AS occurrence",
        "n_before + copy > 0 AS surplus",
    )
