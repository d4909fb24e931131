"""Column groups, class labels and the declared schema of every table.

Column names and category values are in French to match the source data.
"""

from collections.abc import Mapping

SEED = 42

# Pre-trip input columns and their data types after request validation.
INPUT_TYPES = {
    "client_type": "string",
    "budget_total": "double",
    "destination": "string",
    "saison": "string",
    "duree_jours": "int",
    "type_hebergement": "string",
    "prix_vol": "double",
    "meteo_prevue": "string",
    "activite_principale": "string",
}
INPUTS = tuple(INPUT_TYPES)
TEXT_INPUTS = tuple(name for name in INPUTS if INPUT_TYPES[name] == "string")
NUMERIC_INPUTS = tuple(name for name in INPUTS if name not in TEXT_INPUTS)

# Outcome columns, only available after the trip.
OUTCOMES = (
    "satisfaction_client",
    "imprevus",
    "reorganisation_necessaire",
    "respect_budget",
    "retour_client",
)
NUMERIC_OUTCOMES = (
    "satisfaction_client",
    "reorganisation_necessaire",
    "respect_budget",
)

TRIP_CELLS = INPUTS + OUTCOMES
TRIP_COLUMNS = ("trip_id", *TRIP_CELLS)

# Names of the three satisfaction classes (0 to 2) and of the five ratings (1 to 5).
CLASS_NAMES = ("insatisfait_1_2", "neutre_3", "satisfait_4_5")
RATING_NAMES = (
    "1_tres_insatisfait",
    "2_insatisfait",
    "3_neutre",
    "4_satisfait",
    "5_tres_satisfait",
)
CLASSES = range(len(CLASS_NAMES))

OBJECTIVE = "pre_voyage_satisfaction_3_classes"
METRICS = ("accuracy", "balanced_accuracy", "macro_f1")
MODEL_METRICS = (*METRICS, "test_size", "train_rows", "test_rows")


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a name-to-type mapping to a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def _columns_of_type(names: tuple[str, ...], data_type: str) -> dict[str, str]:
    return dict.fromkeys(names, data_type)


RAW_TRIP_SCHEMA = {"trip_id": "bigint", **_columns_of_type(TRIP_CELLS, "string")}

LOG_RECORD_SCHEMA = {
    "timestamp_utc": "timestamp",
    "objective": "string",
    "model_name": "string",
    "input": f"struct<{to_ddl(INPUT_TYPES)}>",
    "classe_predite": "int",
    "libelle_prediction": "string",
    "probabilities": "array<struct<classe int, libelle string, probabilite double>>",
    "confidence": "double",
    "low_confidence": "boolean",
    "model_metrics": f"struct<{to_ddl(_columns_of_type(MODEL_METRICS, 'double'))}>",
}

TABLE_SCHEMAS = {
    "trips": RAW_TRIP_SCHEMA,
    "trip_deliveries": {
        "delivery_id": "bigint",
        "received_at": "timestamp",
        **RAW_TRIP_SCHEMA,
    },
    "scoring_requests": {
        "request_id": "bigint",
        "received_at": "timestamp",
        **_columns_of_type(INPUTS, "string"),
    },
    "csv_uploads": {
        "upload_id": "bigint",
        "uploaded_at": "timestamp",
        "file_name": "string",
        "csv_text": "string",
    },
    "prediction_log": {"request_id": "bigint", **LOG_RECORD_SCHEMA},
    "prediction_log_lines": {"line_id": "bigint", "line_text": "string"},
    "trip_outcomes": {
        "request_id": "bigint",
        "reported_at": "timestamp",
        "satisfaction_client": "int",
    },
    "training_runs": {"run_id": "bigint", "metadata_json": "string"},
    "sentiment_outputs": {
        "trip_id": "bigint",
        "analyser": "string",
        "raw_label": "string",
        "score": "double",
    },
    "served_model": {
        "term": "string",
        **_columns_of_type(
            ("fill_value", "lower_bound", "upper_bound", "center", "spread"), "double"
        ),
        **_columns_of_type(("weight_0", "weight_1", "weight_2"), "double"),
    },
    "served_profile": {
        "feature": "string",
        "n_values": "bigint",
        **_columns_of_type(
            ("mean", "std", "min_value", "p25", "median", "p75", "max_value"), "double"
        ),
        "distribution": "array<struct<category string, share double>>",
    },
    "review_lexicon": {
        **_columns_of_type(("word", "lemma", "pos"), "string"),
        "is_stop": "boolean",
        "polarity": "int",
    },
}
