-- uses: served_scores
WITH scored AS (
    SELECT *, quantile_cont(budget_total, [0.25, 0.5, 0.75]) OVER () AS quartiles
    FROM served_scores WHERE kind = 'history'
)
SELECT if(budget_total IS NULL, 0, 1 + len([q FOR q IN quartiles IF q < budget_total]))::INTEGER
    AS band,
    count(*) AS support, min(budget_total) AS min_budget, max(budget_total) AS max_budget,
    avg((classe_predite <> classe)::INTEGER) AS error_rate,
    avg((classe_predite < classe)::INTEGER) AS underrated_rate,
    avg((classe_predite > classe)::INTEGER) AS overrated_rate
FROM scored
GROUP BY 1
