-- uses: history_cases satisfaction_classes
WITH ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
    FROM history_cases WINDOW by_score AS (PARTITION BY k ORDER BY round(score, 13))
), areas AS (
    SELECT libelle, count(*) FILTER (positive) AS n,
        (sum(mean_rank) FILTER (positive) - n * (n + 1) / 2)
            / nullif(n * count(*) FILTER (NOT positive), 0) AS area
    FROM satisfaction_classes LEFT JOIN ranked ON k = classe
    GROUP BY libelle
)
SELECT 'roc_auc_' || libelle AS metrique, area AS valeur, n AS support FROM areas
UNION ALL SELECT 'roc_auc_ovr_macro', avg(area), sum(n)::BIGINT FROM areas
UNION ALL SELECT 'roc_auc_ovr_weighted', weighted_avg(area, n), sum(n)::BIGINT FROM areas
