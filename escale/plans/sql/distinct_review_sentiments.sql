-- uses: annotated_texts
SELECT retour_client, sentiment_avis_label, array_to_string(mots_cles, ', ') AS mots_cles,
    count(*) AS nb_sejours, row_number() OVER (ORDER BY sentiment_avis_label, retour_client) AS rang
FROM clean_trips JOIN annotated_texts USING (retour_client)
GROUP BY 1, 2, 3
