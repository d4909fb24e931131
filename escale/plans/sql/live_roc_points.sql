-- uses: labelled_predictions
WITH cases AS (
    SELECT request_id, p.classe AS k, p.classe = truth.classe AS positive, max(p.probabilite)
        AS score
    FROM (SELECT request_id, unnest(probabilities) AS p FROM prediction_log)
        JOIN labelled_predictions AS truth USING (request_id)
    WHERE p.classe IN (0, 1, 2) AND p.probabilite IS NOT NULL
    GROUP BY ALL
)
SELECT DISTINCT k AS classe, score AS threshold,
    count(*) FILTER (positive) OVER from_top AS true_positives,
    count(*) FILTER (NOT positive) OVER from_top AS false_positives,
    true_positives / nullif(count(*) FILTER (positive) OVER (PARTITION BY k), 0) AS tpr,
    false_positives / nullif(count(*) FILTER (NOT positive) OVER (PARTITION BY k), 0) AS fpr
FROM cases
WINDOW from_top AS (PARTITION BY k ORDER BY score DESC)
