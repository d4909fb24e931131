-- uses: run_documents
WITH parameters AS (
    SELECT run_id, document ->> 'objective' AS objectif, document ->> 'model_name' AS modele,
        document ->> 'target' AS target,
        array_to_string(try_cast(document -> 'feature_columns' AS VARCHAR[]), ', ') AS features,
        len(try_cast(document -> 'feature_columns' AS VARCHAR[]))::VARCHAR AS nb_features
    FROM run_documents
), metrics AS (
    SELECT run_id, document -> 'metrics' AS entries, unnest(json_keys(document, 'metrics')) AS name
    FROM run_documents
)
SELECT run_id, 'param' AS kind, name, text_value, NULL::DOUBLE AS number_value
FROM parameters UNPIVOT (text_value FOR name IN (COLUMNS(* EXCLUDE run_id)))
UNION ALL
SELECT run_id, 'metric', name, NULL, try_cast(json_extract_string(entries, name) AS DOUBLE)
FROM metrics
WHERE json_type(entries, name) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
