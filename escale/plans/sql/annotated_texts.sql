-- uses: review_words
SELECT retour_client,
    coalesce(list(word ORDER BY place) FILTER (word IS NOT NULL), []) AS tokens,
    coalesce(list(word ORDER BY place) FILTER (is_useful), []) AS mots_utiles,
    coalesce(string_agg(lemma, ' ' ORDER BY place), '') AS mots_propres,
    coalesce(list(word ORDER BY place) FILTER (is_key), []) AS mots_cles,
    coalesce(avg(polarity), 0) AS score_avis,
    CASE WHEN score_avis < 0 THEN 'negatif' WHEN score_avis > 0 THEN 'positif' ELSE 'neutre' END
        AS sentiment_avis_label,
    (sign(score_avis) + 1)::INTEGER AS sentiment_avis
FROM (SELECT DISTINCT retour_client FROM clean_trips) LEFT JOIN review_words USING (retour_client)
GROUP BY retour_client
