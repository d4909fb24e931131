-- uses: served_scores
SELECT request_id, received_at AS timestamp_utc, classe_predite, libelle_prediction,
    [{classe: 0, libelle: 'insatisfait_1_2', probabilite: round_even(proba_0, 4)},
     {classe: 1, libelle: 'neutre_3', probabilite: round_even(proba_1, 4)},
     {classe: 2, libelle: 'satisfait_4_5', probabilite: round_even(proba_2, 4)}] AS probabilities,
    confidence, confidence < 0.5 AS low_confidence
FROM served_scores
WHERE kind = 'request'
