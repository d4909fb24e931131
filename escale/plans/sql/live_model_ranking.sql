-- uses: labelled_predictions
WITH classes AS (
    SELECT model_name, k, count(*) FILTER (classe = k) AS actual,
        count(*) FILTER (classe_predite = k) AS predicted,
        count(*) FILTER (classe = k AND correct) AS hits
    FROM (
        SELECT *, unnest(seen) AS k
        FROM (SELECT *, list_distinct([0, 1, 2] || list(DISTINCT classe_predite) OVER ()) AS seen
              FROM labelled_predictions))
    GROUP BY ALL
)
SELECT model_name, sum(actual)::BIGINT AS support, sum(hits) / sum(actual) AS accuracy,
    avg(hits / nullif(actual, 0)) AS balanced_accuracy,
    avg(2 * hits / nullif(actual + predicted, 0)) AS macro_f1,
    2 * max(actual) / (max(actual) + sum(actual)) / count(*) FILTER (actual > 0)
        AS baseline_macro_f1,
    macro_f1 - baseline_macro_f1 AS gain_vs_baseline,
    (row_number() OVER (ORDER BY round(macro_f1, 12) DESC, model_name))::INTEGER AS rang
FROM classes
GROUP BY model_name
HAVING support >= 20
