-- uses: training_categories
SELECT feature, category, count(*) AS n_rows,
    (sum(count(*)) OVER (PARTITION BY feature))::BIGINT AS n_values,
    n_rows / n_values AS share
FROM training_categories
WHERE category IS NOT NULL
GROUP BY feature, category
