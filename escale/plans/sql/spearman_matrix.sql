-- uses: training_numbers
WITH cells AS (
    SELECT row_id, feature, value FROM training_numbers
    UNION ALL SELECT row_id, 'classe', classe FROM training_rows
), pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.value AS x, b.value AS y,
        a.value IS NOT NULL AND b.value IS NOT NULL AS complete
    FROM cells AS a JOIN cells AS b USING (row_id)
), ranked AS (
    SELECT *, (rank() OVER by_x + count(*) OVER by_x) / 2 AS rank_x,
        (rank() OVER by_y + count(*) OVER by_y) / 2 AS rank_y
    FROM pairs
    WINDOW by_x AS (PARTITION BY feature_a, feature_b, complete ORDER BY x),
        by_y AS (PARTITION BY feature_a, feature_b, complete ORDER BY y)
)
SELECT feature_a, feature_b, count(*) FILTER (complete) AS n_pairs,
    nullif(corr(rank_x, rank_y) FILTER (complete), 'nan') AS rho
FROM ranked
GROUP BY 1, 2
