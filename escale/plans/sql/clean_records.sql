-- uses: normalized_records
SELECT * REPLACE (
    trunc(satisfaction_client)::INTEGER AS satisfaction_client,
    coalesce(imprevus, 'aucun') AS imprevus,
    coalesce(retour_client, '') AS retour_client)
FROM normalized_records AS r
WHERE r.satisfaction_client BETWEEN 1 AND 5
    AND NOT coalesce(r.prix_vol > r.budget_total, false)
    AND NOT coalesce(r.imprevus = 'aucun' AND r.reorganisation_necessaire = 1, false)
