"""Profile the customer segments (`segment_client`) produced by any trip segmentation."""

from pyspark.sql import DataFrame

from escale.functions.literals import first_match, literal
from escale.functions.numbers import percent
from escale.operators.frames import aggregate, top_n_per_group
from escale.operators.profiles import category_counts
from escale.operators.quantiles import exact_quantiles
from escale.session import run_concurrently
from escale.sources.workspace import checkpoint

MEAN_COLUMNS = {
    "budget_moyen": "budget_total",
    "duree_moyenne": "duree_jours",
    "prix_vol_moyen": "prix_vol",
    "part_vol_budget_moyenne": "part_vol_budget",
    "satisfaction_moyenne": "satisfaction_client",
    "taux_budget_respecte": "respect_budget",
    "taux_reorganisation": "reorganisation_necessaire",
}
MODE_COLUMNS = {
    "client_type_majoritaire": "client_type",
    "destination_majoritaire": "destination",
    "saison_majoritaire": "saison",
    "hebergement_majoritaire": "type_hebergement",
    "activite_majoritaire": "activite_principale",
}
EXAMPLE_COLUMNS = (
    "budget_total",
    "trip_id",
    "client_type",
    "saison",
    "duree_jours",
    "type_hebergement",
    "prix_vol",
    "activite_principale",
)


def describe_segments(segmented_df: DataFrame) -> DataFrame:
    """Compute each segment's size, means and modes, and derive a business label from them."""
    trips_df = checkpoint(
        segmented_df.select(
            "segment_client", *MEAN_COLUMNS.values(), *MODE_COLUMNS.values()
        )
    )
    profiles_df, n_trips, [median_days] = run_concurrently(
        trips_df.sparkSession,
        lambda: checkpoint(
            _compute_segment_means(trips_df).join(
                _compute_segment_modes(trips_df), "segment_client", "left"
            )
        ),
        trips_df.count,
        lambda: exact_quantiles(trips_df, "duree_jours", [0.5]),
    )
    label_expr = first_match(
        {
            "profil_business": "client_type_majoritaire = 'business'",
            "profil_premium_loisir": "hebergement_majoritaire IN ('resort', 'villa')",
            "profil_sejour_long": f"duree_moyenne >= {literal(median_days)}",
        },
        otherwise="profil_standard",
    )
    return profiles_df.fillna("non_disponible", list(MODE_COLUMNS)).selectExpr(
        "segment_client",
        "nb_sejours",
        f"{percent('nb_sejours', str(n_trips), 2)} AS part_lignes_pct",
        *MEAN_COLUMNS,
        *MODE_COLUMNS,
        f"{label_expr} AS libelle_segment_metier",
    )


def _compute_segment_means(trips_df: DataFrame) -> DataFrame:
    mean_exprs = {name: f"avg({column})" for name, column in MEAN_COLUMNS.items()}
    return aggregate(trips_df, ["segment_client"], nb_sejours="count(*)", **mean_exprs)


def _compute_segment_modes(trips_df: DataFrame) -> DataFrame:
    counts_df = category_counts(
        trips_df, list(MODE_COLUMNS.values()), by=["segment_client"]
    )
    mode_exprs = {
        name: f"min(if(feature = '{column}', struct(-n_rows, category), NULL)).category"
        for name, column in MODE_COLUMNS.items()
    }
    return aggregate(counts_df, ["segment_client"], **mode_exprs)


def cheapest_trips(segmented_df: DataFrame, n_trips: int = 3) -> DataFrame:
    """Return the `n_trips` cheapest trips per segment, with null budgets sorted last."""
    order_by = ", ".join(f"{name} NULLS LAST" for name in EXAMPLE_COLUMNS)
    examples_df = top_n_per_group(segmented_df, ["segment_client"], order_by, n_trips)
    return examples_df.select("segment_client", "rang", *EXAMPLE_COLUMNS)
