-- uses: score_trip_history
SELECT unnest([0, 1, 2]) AS k, unnest([proba_0, proba_1, proba_2]) AS score,
    unnest([classe = 0, classe = 1, classe = 2]) AS positive
FROM score_trip_history
