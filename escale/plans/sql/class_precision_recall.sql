-- uses: confusion_counts
WITH counts AS (
    SELECT libelle, predit_0 + predit_1 + predit_2 AS support,
        [predit_0, predit_1, predit_2][classe + 1] AS correct,
        [sum(predit_0) OVER (), sum(predit_1) OVER (), sum(predit_2) OVER ()][classe + 1]
            AS predicted
    FROM confusion_counts
), classes AS (
    SELECT *, if(predicted = 0, 0, correct / predicted) AS p, if(support = 0, 0, correct / support)
        AS r,
        if(correct = 0, 0, 2 * p * r / (p + r)) AS f,
        if(support = 0, 0, support / sum(support) OVER ()) AS share
    FROM counts
)
SELECT libelle, p AS precision_value, r AS recall_value, f AS f1_value, support FROM classes
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes
UNION ALL SELECT 'weighted avg', sum(p * share), sum(r * share), sum(f * share),
    sum(support)::BIGINT
    FROM classes
UNION ALL SELECT 'accuracy', sum(r * share), sum(r * share), sum(r * share), sum(support)::BIGINT
    FROM classes
