SELECT request_id, date_trunc('week', make_timestamp(epoch_us(timestamp_utc)))::DATE AS week_start,
    row_number() OVER (
        PARTITION BY week_start ORDER BY confidence NULLS LAST, timestamp_utc, request_id) AS rang,
    timestamp_utc, model_name, classe_predite, confidence,
    input.client_type, input.destination, input.budget_total
FROM (SELECT DISTINCT * FROM prediction_log)
WHERE low_confidence
