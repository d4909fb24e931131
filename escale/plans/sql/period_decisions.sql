-- uses: drift_scores
WITH volumes AS (
    SELECT grain, period, count(*) AS n, count(*) FILTER (low_confidence) AS low,
        round_even(100 * low / n, 2) AS rate, EXISTS (FROM served_profile) AS has_profile
    FROM logged_periods GROUP BY grain, period
), facts AS (
    SELECT volumes.*,
        list(feature ORDER BY feature) FILTER (level = 'warning' AND n >= 20) AS warning,
        list(feature ORDER BY feature) FILTER (level = 'critical' AND n >= 20) AS critical
    FROM volumes LEFT JOIN drift_scores USING (grain, period) GROUP BY ALL
)
SELECT grain, period, n AS nb_predictions, low AS low_confidence_count,
    list_filter([
        CASE WHEN n < 20 THEN 'sample_size:warning' END,
        CASE WHEN rate >= 60 THEN 'confidence:critical'
            WHEN rate >= 40 THEN 'confidence:warning' END,
        CASE WHEN critical IS NOT NULL THEN 'drift:critical'
            WHEN warning IS NOT NULL OR NOT has_profile THEN 'drift:warning' END
    ], lambda alert: alert IS NOT NULL) AS alerts,
    coalesce(critical, warning, []) AS drift_features,
    CASE WHEN n >= 20 AND (rate >= 60 OR critical IS NOT NULL) THEN 'review_and_prepare_retraining'
        WHEN len(alerts) > 0 THEN 'monitor_and_review' ELSE 'no_action' END AS decision,
    decision = 'review_and_prepare_retraining' AS retraining_recommended
FROM facts
