-- uses: pre_trip_training_set
WITH sizes AS (
    SELECT classe, libelle, count(*) AS global, sum(count(*)) OVER () AS n, (n + 4) // 5 AS places
    FROM pre_trip_training_set GROUP BY 1, 2
), quotas AS (
    SELECT classe, libelle, global,
        (global * places // n + (row_number() OVER (ORDER BY global * places % n DESC, classe)
            <= places - sum(global * places // n) OVER ())::INTEGER)::BIGINT AS test,
        global - test AS train
    FROM sizes
)
SELECT jeu, classe, libelle, nombre,
    round_even(100 * nombre / sum(nombre) OVER (PARTITION BY jeu), 2) AS pourcentage
FROM quotas UNPIVOT (nombre FOR jeu IN (global, train, test))
WHERE nombre > 0
