-- uses: normalize_trips
WITH checks AS (
    SELECT t AS trip,
        NOT coalesce(satisfaction_client BETWEEN 1 AND 5, false) AS cible_invalide,
        budget_total < 0 AS budget_total_negatif,
        duree_jours < 0 AS duree_jours_negatif,
        prix_vol < 0 AS prix_vol_negatif,
        client_type = 'business' AND activite_principale <> 'business' AS business_autre_activite,
        activite_principale = 'business' AND client_type <> 'business'
            AS activite_business_autre_client,
        activite_principale IN ('randonnée', 'randonnee') AND meteo_prevue IN ('pluie', 'variable')
            AS randonnee_meteo_risque,
        imprevus = 'aucun' AND reorganisation_necessaire = 1 AS reorganisation_sans_imprevu,
        imprevus <> 'aucun' AND reorganisation_necessaire = 0 AS imprevu_sans_reorganisation,
        imprevus <> 'aucun' AND satisfaction_client <= 2 AS imprevu_satisfaction_faible
    FROM normalize_trips AS t
)
SELECT regle, hit, trip.*
FROM checks UNPIVOT INCLUDE NULLS (hit FOR regle IN (COLUMNS(* EXCLUDE trip)))
