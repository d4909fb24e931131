-- uses: served_scores
WITH readable AS (
    SELECT upload_id, ligne, errors FROM checked_inputs
    WHERE list_has_all(header, ['client_type', 'budget_total', 'destination', 'saison',
        'duree_jours',
                                'type_hebergement', 'prix_vol', 'meteo_prevue',
                                    'activite_principale'])
)
SELECT readable.*, classe_predite, libelle_prediction, confidence
FROM readable LEFT JOIN served_scores USING (upload_id, ligne)
WHERE ligne >= 0
UNION ALL
SELECT upload_id, -1, ['colonnes_manquantes'], NULL, NULL, NULL
FROM csv_uploads ANTI JOIN readable USING (upload_id)
