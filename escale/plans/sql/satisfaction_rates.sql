-- uses: clean_trips
SELECT sous_groupe, coalesce(value, 'valeur_manquante') AS valeur,
    count(*) AS nb_sejours,
    round_even(100 * count(*) FILTER (satisfaction_client > 3) / count(*), 2) AS taux_satisfaction,
    round_even(100 * count(*) FILTER (satisfaction_client < 3) / count(*), 2) AS taux_insatisfaction
FROM (SELECT *, 'global' AS global FROM clean_trips)
    UNPIVOT INCLUDE NULLS (value FOR sous_groupe IN (global, client_type, destination, saison,
        type_hebergement, meteo_prevue, activite_principale, imprevus))
GROUP BY 1, 2
