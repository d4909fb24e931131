-- Each log row with its features, once per kind of period; 'all' has a single period.
WITH dated AS (SELECT *, make_timestamp(epoch_us(timestamp_utc))::DATE AS jour FROM prediction_log)
SELECT unnest(['all', 'day', 'week', 'month']) AS grain,
    unnest([DATE '1970-01-01', jour, date_trunc('week', jour)::DATE, date_trunc('month',
        jour)::DATE])
        AS period,
    timestamp_utc, low_confidence, input.* REPLACE (input.duree_jours::DOUBLE AS duree_jours),
    input.budget_total / input.duree_jours AS budget_par_jour,
    input.prix_vol / input.budget_total AS part_vol_budget,
    (input.duree_jours >= 14)::DOUBLE AS sejour_long,
    (input.meteo_prevue IN ('pluie', 'variable'))::DOUBLE AS meteo_risque,
    (input.client_type = 'business')::DOUBLE AS client_business,
    (input.type_hebergement IN ('resort', 'villa'))::DOUBLE AS hebergement_luxe
FROM dated
