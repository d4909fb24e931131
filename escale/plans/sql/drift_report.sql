-- uses: drift_scores
SELECT CASE WHEN NOT EXISTS (FROM prediction_log) THEN 'no_predictions'
        WHEN NOT EXISTS (FROM served_profile) THEN 'no_reference_profile' ELSE 'ok' END AS status,
    (SELECT count(*) FROM prediction_log) AS nb_predictions_analyzed,
    if(EXISTS (FROM prediction_log) AND EXISTS (FROM served_profile), COLUMNS(*), NULL)
FROM (
    SELECT (SELECT count(*) FROM prediction_log) < 20 AS sample_size_warning,
        (count(*) FILTER (level <> 'ok'))::INTEGER AS alerts_count,
        coalesce(list(feature ORDER BY feature) FILTER (level = 'warning'), []) AS warning_features,
        coalesce(list(feature ORDER BY feature) FILTER (level = 'critical'), [])
            AS critical_features
    FROM drift_scores
    WHERE grain = 'all')
