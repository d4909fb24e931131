-- uses: training_numbers
WITH medians AS (
    SELECT *, quantile_cont(value, 0.5) OVER (PARTITION BY feature) AS fill_value
    FROM training_numbers
    WHERE feature IN ('budget_total', 'duree_jours', 'prix_vol', 'budget_par_jour',
        'part_vol_budget')
), stages AS (
    SELECT *, coalesce(value, fill_value) AS filled,
        quantile_cont(filled, 0.25) OVER (PARTITION BY feature) AS q1,
        quantile_cont(filled, 0.75) OVER (PARTITION BY feature) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_bound,
        q3 + 1.5 * (q3 - q1) AS upper_bound,
        filled NOT BETWEEN lower_bound AND upper_bound AS outside,
        if(outside, fill_value, filled) AS kept
    FROM medians
    WHERE fill_value IS NOT NULL
)
SELECT feature, fill_value, count(*) - count(value) AS n_filled, q1, q3, lower_bound, upper_bound,
    count(*) FILTER (outside) AS n_replaced, avg(kept) AS center,
    if(min(kept) = max(kept), 1, stddev_pop(kept)) AS spread
FROM stages
GROUP BY ALL
