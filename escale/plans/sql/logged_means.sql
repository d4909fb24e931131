-- uses: logged_periods
SELECT grain, period, feature, count(*) AS n_values, avg(value) AS current_mean
FROM logged_periods UNPIVOT (value FOR feature IN (budget_total, duree_jours, prix_vol,
    budget_par_jour, part_vol_budget, sejour_long, meteo_risque, client_business, hebergement_luxe))
WHERE isfinite(value)
GROUP BY ALL
