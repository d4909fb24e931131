-- uses: clean_trips rating_classes
WITH rated AS (
    SELECT * FROM clean_trips JOIN rating_classes USING (satisfaction_client)
), counts(cible, classe, libelle, nombre) AS (
    SELECT '5_classes', satisfaction_client, rating_name, count(*) FROM rated GROUP BY ALL
    UNION ALL SELECT '3_classes', classe, libelle, count(*) FROM rated GROUP BY ALL
)
SELECT *, round_even(100 * nombre / sum(nombre) OVER (PARTITION BY cible), 2) AS pourcentage
FROM counts
