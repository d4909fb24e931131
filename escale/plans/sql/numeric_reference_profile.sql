-- uses: training_numbers
SELECT feature, count(*) AS n_values, avg(value) AS mean, stddev_pop(value) AS std,
    min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM training_numbers
WHERE value IS NOT NULL
GROUP BY feature
