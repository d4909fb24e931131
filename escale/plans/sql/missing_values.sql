-- uses: normalize_trips
WITH counts AS (SELECT count(*) - count(COLUMNS(*)) FROM normalize_trips)
SELECT colonne, n AS nb_valeurs_manquantes,
    round_even(100 * n / (SELECT count(*) FROM trips), 2) AS pourcentage,
    (row_number() OVER (ORDER BY n DESC, colonne))::INTEGER AS rang,
    (sum(n) OVER ())::BIGINT AS total_manquantes
FROM counts UNPIVOT (n FOR colonne IN (COLUMNS(*)))
WHERE n > 0
