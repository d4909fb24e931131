-- uses: normalize_trips
SELECT colonne,
    count(*) FILTER (value < 0) AS nb_valeurs_negatives,
    min(value) AS minimum_observe,
    if(nb_valeurs_negatives > 0, 'à supprimer ou corriger', 'aucune action nécessaire') AS decision
FROM normalize_trips
    UNPIVOT INCLUDE NULLS (value FOR colonne IN (budget_total, duree_jours, prix_vol))
GROUP BY colonne
