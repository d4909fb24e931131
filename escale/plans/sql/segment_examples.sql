-- uses: clean_trips
SELECT coalesce(destination, 'valeur_manquante') AS segment_client,
    (row_number() OVER (PARTITION BY segment_client ORDER BY budget_total, trip_id, client_type,
        saison, duree_jours, type_hebergement, prix_vol, activite_principale))::INTEGER AS rang,
    budget_total, trip_id, client_type, saison, duree_jours, type_hebergement, prix_vol,
    activite_principale
FROM clean_trips
QUALIFY rang <= 3
