-- uses: drift_scores
SELECT feature, round_even(coalesce(mean, 0), 4) AS reference_mean,
    round_even(current_mean, 4) AS current_mean, round_even(coalesce(std, 0), 4) AS reference_std,
    round_even(score, 4) AS normalized_mean_shift, level
FROM logged_means JOIN drift_scores USING (grain, period, feature)
    JOIN served_profile USING (feature)
WHERE grain = 'all'
