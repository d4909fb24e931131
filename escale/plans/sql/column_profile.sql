WITH cells AS (SELECT COLUMNS(*)::VARCHAR FROM trips)
SELECT colonne,
    count(DISTINCT value) AS nb_valeurs_uniques,
    count(*) - count(value) AS nb_valeurs_manquantes,
    round_even(100 * nb_valeurs_uniques / count(*), 2) AS taux_unicite,
    list_sort(list_distinct(list(value)))[:10] AS exemples_valeurs,
    CASE WHEN nb_valeurs_uniques = count(*) THEN 'identifiant ou texte tres specifique'
        WHEN nb_valeurs_uniques <= 2 THEN 'variable binaire ou quasi binaire'
        WHEN nb_valeurs_uniques <= 20 THEN 'variable categorielle a faible cardinalite'
        ELSE 'variable numerique continue ou forte cardinalite' END AS interpretation
FROM cells UNPIVOT INCLUDE NULLS (value FOR colonne IN (COLUMNS(*)))
GROUP BY colonne
