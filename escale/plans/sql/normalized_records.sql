-- The history and the deliveries, with every cell normalised.
WITH raw AS (
    SELECT 'history' AS source, * FROM trips
    UNION ALL BY NAME
    SELECT 'delivery' AS source, * FROM trip_deliveries
), folded AS (
    SELECT source, delivery_id, received_at, trip_id,
        lower(regexp_replace(COLUMNS(* EXCLUDE (source, delivery_id, received_at, trip_id)),
                             '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g'))
    FROM raw
), typed AS (
    SELECT source, delivery_id, received_at, trip_id,
        nullif(regexp_replace(
            COLUMNS(['client_type', 'destination', 'saison', 'type_hebergement', 'meteo_prevue',
                     'activite_principale', 'imprevus', 'retour_client']),
            '^(nan|na|n/a|null|none)$', ''), ''),
        nullif(nullif(try_cast(regexp_extract(
            COLUMNS(['budget_total', 'duree_jours', 'prix_vol', 'satisfaction_client',
                     'reorganisation_necessaire', 'respect_budget']),
            '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?$') AS DOUBLE), 'inf'), '-inf')
    FROM folded
)
SELECT source, delivery_id, received_at, trip_id, client_type, budget_total, destination, saison,
    duree_jours, type_hebergement, prix_vol, meteo_prevue, activite_principale, satisfaction_client,
    imprevus, reorganisation_necessaire, respect_budget, retour_client
FROM typed
