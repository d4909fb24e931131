-- uses: logged_periods
SELECT grain, period, feature, category, count(*) AS n, min(timestamp_utc) AS first_seen_utc,
    n / sum(n) OVER (PARTITION BY grain, period, feature) AS current_share
FROM logged_periods UNPIVOT (category FOR feature IN (
    client_type, destination, saison, type_hebergement, meteo_prevue, activite_principale))
GROUP BY grain, period, feature, category
