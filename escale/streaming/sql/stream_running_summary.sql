SELECT coalesce(model_name, 'inconnu') AS model_name,
    coalesce(libelle_prediction, 'inconnu') AS libelle_prediction,
    count(*) AS nb_predictions, count(*) FILTER (low_confidence) AS low_confidence_count,
    100 * low_confidence_count / count(*) AS low_confidence_rate,
    avg(confidence) AS average_confidence,
    min(timestamp_utc) AS first_prediction_utc, max(timestamp_utc) AS last_prediction_utc
FROM prediction_log
GROUP BY 1, 2
