-- uses: normalize_trips
SELECT trip_id, client_type, destination, budget_total, prix_vol,
    round_even(prix_vol - budget_total, 2) AS ecart_vol_budget,
    coalesce(respect_budget = 1, false) AS contradiction,
    rank() OVER (ORDER BY ecart_vol_budget DESC) AS rang
FROM normalize_trips
WHERE prix_vol > budget_total
