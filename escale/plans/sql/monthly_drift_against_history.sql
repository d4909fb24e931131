-- uses: logged_means logged_shares numeric_reference_profile categorical_reference_profile
SELECT period AS month_start, feature, logged_means.n_values,
    if(std > 0, abs(current_mean - mean) / std, 0) AS score,
    CASE WHEN score >= 2 THEN 'critical' WHEN score >= 1 THEN 'warning' ELSE 'ok' END AS level
FROM logged_means JOIN numeric_reference_profile USING (feature)
WHERE grain = 'month'
UNION ALL
-- Both mixes sum to 1, so their distance is what they do not have in common.
SELECT period, feature, sum(n)::BIGINT, 1 - sum(least(current_share, coalesce(share, 0))) AS score,
    CASE WHEN score >= 0.35 THEN 'critical' WHEN score >= 0.2 THEN 'warning' ELSE 'ok' END
FROM logged_shares LEFT JOIN categorical_reference_profile USING (feature, category)
WHERE grain = 'month' AND feature IN (SELECT feature FROM categorical_reference_profile)
GROUP BY period, feature
