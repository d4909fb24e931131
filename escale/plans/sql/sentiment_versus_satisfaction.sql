-- uses: pre_trip_training_set harmonize_sentiment_labels
SELECT analyser, classe, sentiment_avis, count(DISTINCT trip_id) AS nb_sejours,
    nb_sejours / sum(nb_sejours) OVER (PARTITION BY analyser, classe) AS share,
    sentiment_avis = classe AS agrees
FROM (SELECT DISTINCT trip_id, classe FROM pre_trip_training_set)
    JOIN harmonize_sentiment_labels USING (trip_id)
GROUP BY analyser, classe, sentiment_avis
