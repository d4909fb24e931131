"""Derived features, the satisfaction class, and the feature sets that models may use."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType

from escale.functions.literals import array, first_match, literal, name_at_index, record
from escale.functions.numbers import finite_ratio
from escale.operators.frames import aggregate, with_columns
from escale.schema import CLASS_NAMES, INPUTS, NUMERIC_INPUTS, OUTCOMES, TEXT_INPUTS

RATIOS = {
    "budget_par_jour": finite_ratio("budget_total", "duree_jours"),
    "part_vol_budget": finite_ratio("prix_vol", "budget_total"),
}

# Indicators are 1 or 0, or null when the source column is null.
PRE_TRIP_FLAGS = {
    "sejour_long": "double(duree_jours >= 14)",
    "meteo_risque": "double(meteo_prevue IN ('pluie', 'variable'))",
    "client_business": "double(client_type = 'business')",
    "hebergement_luxe": "double(type_hebergement IN ('resort', 'villa'))",
}
INCIDENT_FLAGS = {
    "imprevu_present": "double(imprevus != 'aucun')",
    "imprevu_transport": "double(imprevus IN ('retard_vol', 'annulation', 'bagages'))",
    "imprevu_meteo": "double(imprevus IN ('météo', 'meteo'))",
}

PRE_TRIP_COLUMNS = (*INPUTS, *RATIOS, *PRE_TRIP_FLAGS)
REVIEW_FEATURES = ("score_avis", "sentiment_avis")
POST_TRIP_COLUMNS = (*OUTCOMES, *INCIDENT_FLAGS, *REVIEW_FEATURES)
NON_FEATURE_COLUMNS = (
    "trip_id",
    "satisfaction_client",
    "classe",
    "libelle",
    "retour_client",
)

SATISFACTION_CLASS = (
    "CASE WHEN satisfaction_client <= 2 THEN 0 WHEN satisfaction_client = 3 THEN 1 "
    "WHEN satisfaction_client >= 4 THEN 2 END"
)


@dataclass(frozen=True)
class FeatureSet:
    """A model's input columns, grouped by how they are preprocessed."""

    continuous: tuple[str, ...]
    flags: tuple[str, ...]
    text: tuple[str, ...]

    @property
    def numeric(self) -> tuple[str, ...]:
        return self.continuous + self.flags

    @property
    def names(self) -> tuple[str, ...]:
        return self.numeric + self.text


PRE_TRIP = FeatureSet((*NUMERIC_INPUTS, *RATIOS), tuple(PRE_TRIP_FLAGS), TEXT_INPUTS)
POST_TRIP = FeatureSet(
    PRE_TRIP.continuous,
    (*PRE_TRIP.flags, "reorganisation_necessaire", "respect_budget", *INCIDENT_FLAGS),
    (*PRE_TRIP.text, "imprevus"),
)
POST_TRIP_WITH_REVIEW = FeatureSet(
    POST_TRIP.continuous + REVIEW_FEATURES, POST_TRIP.flags, POST_TRIP.text
)


class LeakageError(ValueError):
    """Raised when a pre-trip feature list includes a column that is unusable before departure."""


def check_no_leakage(features: Iterable[str]) -> None:
    """Raise `LeakageError` if the features include the id, the label or a post-trip column."""
    leaked_features = [
        name for name in features if name in NON_FEATURE_COLUMNS + POST_TRIP_COLUMNS
    ]
    if leaked_features:
        raise LeakageError(f"not usable before the trip: {', '.join(leaked_features)}")


def with_pre_trip_features(df: DataFrame) -> DataFrame:
    """Derive the pre-trip features, treating missing input columns as null.

    Training, scoring and drift monitoring share this logic to avoid training-serving skew.
    """
    missing_columns = {
        name: "string(NULL)" if name in TEXT_INPUTS else "double(NULL)"
        for name in INPUTS
        if name not in df.columns
    }
    inputs_df = with_columns(df, **missing_columns) if missing_columns else df
    return with_columns(inputs_df, **RATIOS, **PRE_TRIP_FLAGS)


def with_features(clean_df: DataFrame) -> DataFrame:
    """Add the budget ratios and the pre-trip and incident indicators to clean trips."""
    return with_columns(clean_df, **RATIOS, **PRE_TRIP_FLAGS, **INCIDENT_FLAGS)


def with_class(rated_df: DataFrame) -> DataFrame:
    """Bucket integer ratings into `classe`: 0 for 1 and 2, 1 for 3, and 2 for 4 and 5."""
    return with_columns(rated_df, classe=SATISFACTION_CLASS)


def build_training_set(
    trips_df: DataFrame, features: tuple[str, ...] = PRE_TRIP_COLUMNS
) -> DataFrame:
    """Select the id, the given pre-trip features and the label; the features must already exist."""
    check_no_leakage(features)
    return with_class(trips_df).selectExpr(
        "trip_id",
        *features,
        "classe",
        f"{name_at_index('classe', CLASS_NAMES)} AS libelle",
    )


def infer_feature_types(
    trips_df: DataFrame, excluded: Collection[str] = NON_FEATURE_COLUMNS
) -> DataFrame:
    """Infer from the data whether each candidate feature is categorical, binary or continuous.

    Arrays, maps and structs cannot be encoded and are skipped.
    """

    def describe_feature(name: str, is_text: bool) -> str:
        numeric_role = first_match(
            {"binary": f"bool_and({name} IN (0, 1))"}, otherwise="continuous"
        )
        return record(
            feature=literal(name),
            feature_role="'categorical'" if is_text else numeric_role,
            n_values=f"count({name})",
            known_before_trip=str(name not in POST_TRIP_COLUMNS),
        )

    report_expr = array(
        describe_feature(field.name, isinstance(field.dataType, StringType))
        for field in trips_df.schema
        if field.name not in excluded
        and isinstance(field.dataType, StringType | NumericType)
    )
    return aggregate(trips_df, described=report_expr).selectExpr("inline(described)")


def infer_feature_set(
    df: DataFrame, excluded: Collection[str] = NON_FEATURE_COLUMNS
) -> FeatureSet:
    """Group numeric and string columns by role, in name order, skipping excluded or all-null ones."""
    feature_types = sorted(
        infer_feature_types(df, excluded).filter("n_values > 0").collect()
    )
    return FeatureSet(
        *(
            tuple(row.feature for row in feature_types if row.feature_role == role)
            for role in ("continuous", "binary", "categorical")
        )
    )
