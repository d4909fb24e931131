-- uses: drift_scores
SELECT feature, round_even(score, 4) AS total_variation_distance, level,
    coalesce(list(category ORDER BY category) FILTER (share IS NULL), []) AS unknown_categories,
    (list({category: category, share: round_even(current_share, 4)} ORDER BY category)
        FILTER (n > 0))[:5] AS current_top_values
FROM share_changes JOIN drift_scores USING (grain, period, feature)
WHERE grain = 'all'
GROUP BY feature, score, level
