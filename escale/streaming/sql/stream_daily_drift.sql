-- uses: period_decisions
SELECT period AS jour, feature, n_values, score, level, nb_predictions < 20 AS sample_size_warning
FROM drift_scores JOIN period_decisions USING (grain, period)
WHERE grain = 'day'
