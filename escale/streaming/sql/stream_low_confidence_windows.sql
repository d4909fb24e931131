WITH members AS (
    SELECT low_confidence, floor(epoch(timestamp_utc) / 86400) - unnest(range(7)) AS first_day
    FROM prediction_log
)
SELECT to_timestamp(first_day * 86400) AS window_start,
    to_timestamp((first_day + 7) * 86400) AS window_end,
    count(*) AS nb_predictions, count(*) FILTER (low_confidence) AS low_confidence_count,
    100 * low_confidence_count / count(*) AS low_confidence_rate,
    CASE WHEN count(*) < 20 THEN 'insufficient' WHEN low_confidence_rate >= 60 THEN 'critical'
        WHEN low_confidence_rate >= 40 THEN 'warning' ELSE 'ok' END AS level
FROM members
GROUP BY first_day
