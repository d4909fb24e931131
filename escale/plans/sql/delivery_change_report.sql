-- uses: normalize_trips winning_deliveries
WITH old AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM normalize_trips)
    UNPIVOT INCLUDE NULLS (was FOR colonne IN (COLUMNS(* EXCLUDE trip_id)))
), new AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM winning_deliveries)
    UNPIVOT INCLUDE NULLS (becomes FOR colonne IN (COLUMNS(* EXCLUDE trip_id)))
)
SELECT colonne,
    count(new.trip_id) FILTER (was IS NULL AND becomes IS NOT NULL) AS n_filled,
    count(new.trip_id) FILTER (was IS NOT NULL AND becomes IS NULL) AS n_emptied,
    count(new.trip_id) FILTER (was <> becomes) AS n_changed,
    count(new.trip_id) - n_filled - n_emptied - n_changed AS n_same
FROM old LEFT JOIN new USING (trip_id, colonne)
GROUP BY colonne
