WITH parsed AS (
    SELECT line_id, try(json_type(line_text)) IS DISTINCT FROM 'OBJECT' AS malformed,
        from_json(if(malformed, '{}', line_text), '{
            "timestamp_utc": "VARCHAR", "objective": "VARCHAR", "model_name": "VARCHAR",
            "input": {"client_type": "VARCHAR", "budget_total": "DOUBLE", "destination": "VARCHAR",
                "saison": "VARCHAR", "duree_jours": "INTEGER", "type_hebergement": "VARCHAR",
                "prix_vol": "DOUBLE", "meteo_prevue": "VARCHAR", "activite_principale": "VARCHAR"},
            "classe_predite": "INTEGER", "libelle_prediction": "VARCHAR",
            "probabilities": [{"classe": "INTEGER", "libelle": "VARCHAR", "probabilite": "DOUBLE"}],
            "confidence": "DOUBLE", "low_confidence": "BOOLEAN",
            "model_metrics": {"accuracy": "DOUBLE", "balanced_accuracy": "DOUBLE",
                "macro_f1": "DOUBLE", "test_size": "DOUBLE", "train_rows": "DOUBLE",
                "test_rows": "DOUBLE"}}') AS fields
    FROM prediction_log_lines
    WHERE regexp_matches(line_text, '[^\t-\r\x85\p{Z}]')
)
SELECT line_id, malformed,
    try_cast(regexp_replace(fields.timestamp_utc, '(T[0-9:.]+)$', '\1Z') AS TIMESTAMPTZ)
        AS timestamp_utc,
    fields.* EXCLUDE timestamp_utc
FROM parsed
