-- uses: record_training_runs
WITH runs AS (
    SELECT run_id, document IS NULL AS unreadable, document ->> 'model_name' AS model_name,
        (epoch_us(TIMESTAMP '2026-07-06') - epoch_us(try_cast(
            regexp_replace(document ->> 'created_at_utc', '(T[0-9:.]+)$', '\1Z') AS TIMESTAMPTZ)))
            / 86400e6 AS age_days
    FROM run_documents
), checks AS (
    SELECT run_id,
        unnest(['minimum:accuracy', 'minimum:balanced_accuracy', 'minimum:macro_f1',
            'drop:accuracy',
            'drop:balanced_accuracy', 'drop:macro_f1', 'rows:train_rows', 'rows:test_rows'])
                AS label,
        unnest([0.3, 0.3, 0.3, 0.2936, 0.2928, 0.2862, 1000, 200]::DOUBLE[]) AS lowest
    FROM runs
), failed AS (
    SELECT c.run_id, label FROM checks AS c ANTI JOIN record_training_runs AS m
        ON m.run_id = c.run_id AND m.name = split_part(label, ':', 2) AND m.number_value >= lowest
    UNION ALL SELECT run_id, 'age' FROM runs WHERE age_days IS NULL OR age_days > 30
)
SELECT run_id, model_name, age_days,
    if(unreadable, ['unreadable'], list_sort(list_distinct(list(label)))) AS failures,
    failures = [] AS passed
FROM runs LEFT JOIN failed USING (run_id)
GROUP BY run_id, model_name, age_days, unreadable
