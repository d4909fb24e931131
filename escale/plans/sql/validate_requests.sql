-- uses: checked_inputs
SELECT request_id, accepted, errors, client_type, budget_total, destination, saison,
    duree_jours::INTEGER AS duree_jours, type_hebergement, prix_vol, meteo_prevue,
    activite_principale
FROM checked_inputs
WHERE request_id IS NOT NULL
