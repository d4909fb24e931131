-- uses: rating_classes
SELECT request_id, timestamp_utc, coalesce(model_name, 'inconnu') AS model_name, input.destination,
    classe_predite, confidence, reported_at, satisfaction_client, classe,
    classe = classe_predite AS correct
FROM (SELECT DISTINCT * FROM prediction_log) JOIN trip_outcomes USING (request_id)
    JOIN rating_classes USING (satisfaction_client)
QUALIFY row_number() OVER (
    PARTITION BY request_id ORDER BY reported_at DESC, satisfaction_client DESC) = 1
