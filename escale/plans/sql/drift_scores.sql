-- uses: logged_means share_changes
SELECT grain, period, feature, logged_means.n_values,
    if(std > 0, abs(current_mean - coalesce(mean, 0)) / std, 0) AS score,
    CASE WHEN score >= 2 THEN 'critical' WHEN score >= 1 THEN 'warning' ELSE 'ok' END AS level
FROM logged_means JOIN served_profile USING (feature)
UNION ALL
SELECT grain, period, feature, sum(n)::BIGINT, sum(abs(share_change)) / 2 AS score,
    CASE WHEN score >= 0.35 THEN 'critical' WHEN score >= 0.2 THEN 'warning' ELSE 'ok' END
FROM share_changes
GROUP BY grain, period, feature
