WITH latest AS (
    SELECT model_metrics.* FROM prediction_log
    WHERE coalesce(model_metrics.accuracy, model_metrics.balanced_accuracy, model_metrics.macro_f1,
        model_metrics.test_size, model_metrics.train_rows, model_metrics.test_rows) IS NOT NULL
    ORDER BY timestamp_utc DESC, request_id DESC LIMIT 1
)
SELECT count(*) AS nb_predictions,
    min(timestamp_utc) AS first_prediction_utc, max(timestamp_utc) AS last_prediction_utc,
    count(*) FILTER (low_confidence) AS low_confidence_count,
    round_even(100 * low_confidence_count / nullif(count(*), 0), 2) AS low_confidence_rate,
    round_even(avg(confidence), 4) AS average_confidence,
    (SELECT accuracy FROM latest) AS latest_accuracy,
    (SELECT balanced_accuracy FROM latest) AS latest_balanced_accuracy,
    (SELECT macro_f1 FROM latest) AS latest_macro_f1
FROM prediction_log
