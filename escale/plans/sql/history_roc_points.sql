-- uses: history_cases
SELECT DISTINCT k AS classe, round_even(score, 4) AS threshold,
    count(*) FILTER (positive) OVER from_top AS true_positives,
    count(*) FILTER (NOT positive) OVER from_top AS false_positives,
    true_positives / nullif(count(*) FILTER (positive) OVER (PARTITION BY k), 0) AS tpr,
    false_positives / nullif(count(*) FILTER (NOT positive) OVER (PARTITION BY k), 0) AS fpr
FROM history_cases
WINDOW from_top AS (PARTITION BY k ORDER BY round_even(score, 4) DESC)
