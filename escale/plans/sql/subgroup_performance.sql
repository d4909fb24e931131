-- uses: served_scores training_categories
WITH members AS (
    SELECT feature AS sous_groupe, coalesce(category, 'valeur_manquante') AS valeur, classe,
        classe_predite, unnest((SELECT list(DISTINCT classe) FROM training_rows)) AS k
    FROM training_categories JOIN served_scores USING (row_id)
), classes AS (
    SELECT sous_groupe, valeur, k, count(*) FILTER (classe = k) AS actual,
        count(*) FILTER (classe_predite = k) AS predicted,
        count(*) FILTER (classe = k AND classe_predite = k) AS correct
    FROM members GROUP BY ALL
)
SELECT sous_groupe, valeur, sum(actual)::BIGINT AS support, sum(correct) / sum(actual) AS accuracy,
    avg(correct / nullif(actual, 0)) AS balanced_accuracy,
    avg(if(correct = 0, 0, 2 * correct / (actual + predicted))) AS macro_f1,
    (row_number() OVER (PARTITION BY sous_groupe ORDER BY round(macro_f1, 12) DESC,
        valeur))::INTEGER
        AS rang
FROM classes
GROUP BY sous_groupe, valeur
HAVING support >= 20
