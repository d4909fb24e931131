-- uses: rating_classes
SELECT DISTINCT request_id, reported_at, satisfaction_client, timestamp_utc, classe_predite, classe,
    classe = classe_predite AS correct
FROM (SELECT DISTINCT * FROM prediction_log) JOIN trip_outcomes USING (request_id)
    JOIN rating_classes USING (satisfaction_client)
WHERE epoch_us(reported_at) - epoch_us(timestamp_utc) BETWEEN 0 AND 60 * 86400e6
