-- uses: score_requests
SELECT request_id, received_at AS timestamp_utc, errors, classe_predite, libelle_prediction,
    confidence, low_confidence
FROM checked_inputs LEFT JOIN score_requests USING (request_id)
WHERE request_id IS NOT NULL
