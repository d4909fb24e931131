-- uses: trip_features
WITH cells AS (
    SELECT COLUMNS(* EXCLUDE (trip_id, satisfaction_client, retour_client))::VARCHAR
    FROM trip_features
)
SELECT feature,
    CASE WHEN feature IN ('client_type', 'destination', 'saison', 'type_hebergement',
                          'meteo_prevue', 'activite_principale', 'imprevus') THEN 'categorical'
        WHEN bool_and(try_cast(value AS DOUBLE) IN (0, 1)) THEN 'binary'
        ELSE 'continuous' END AS feature_role,
    count(value) AS n_values,
    NOT regexp_matches(feature, '^(imprevu|reorganisation|respect)') AS known_before_trip
FROM cells UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))
GROUP BY feature
