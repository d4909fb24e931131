-- uses: trip_features
WITH segmented AS (
    SELECT *, coalesce(destination, 'valeur_manquante') AS segment_client FROM trip_features
), counts AS (
    SELECT segment_client, feature, category, count(category) AS n
    FROM segmented UNPIVOT INCLUDE NULLS (category FOR feature IN (
        client_type, destination, saison, type_hebergement, activite_principale))
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY segment_client, feature ORDER BY n DESC, category) = 1
), commonest AS (
    SELECT segment_client, map(list(feature), list(coalesce(category, 'non_disponible'))) AS top
    FROM counts GROUP BY 1
)
SELECT segment_client, count(*) AS nb_sejours,
    round_even(100 * count(*) / sum(count(*)) OVER (), 2) AS part_lignes_pct,
    avg(budget_total) AS budget_moyen, avg(duree_jours) AS duree_moyenne,
    avg(prix_vol) AS prix_vol_moyen, avg(part_vol_budget) AS part_vol_budget_moyenne,
    avg(satisfaction_client) AS satisfaction_moyenne, avg(respect_budget) AS taux_budget_respecte,
    avg(reorganisation_necessaire) AS taux_reorganisation,
    top['client_type'] AS client_type_majoritaire, top['destination'] AS destination_majoritaire,
    top['saison'] AS saison_majoritaire, top['type_hebergement'] AS hebergement_majoritaire,
    top['activite_principale'] AS activite_majoritaire,
    CASE WHEN client_type_majoritaire = 'business' THEN 'profil_business'
        WHEN hebergement_majoritaire IN ('resort', 'villa') THEN 'profil_premium_loisir'
        WHEN duree_moyenne >= (SELECT median(duree_jours) FROM segmented) THEN 'profil_sejour_long'
        ELSE 'profil_standard' END AS libelle_segment_metier
FROM segmented JOIN commonest USING (segment_client)
GROUP BY segment_client, top
