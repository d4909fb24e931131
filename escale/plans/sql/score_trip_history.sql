-- uses: served_scores
SELECT trip_id, classe, classe_predite, proba_0, proba_1, proba_2
FROM served_scores
WHERE kind = 'history'
