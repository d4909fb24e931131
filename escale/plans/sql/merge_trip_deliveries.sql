-- uses: normalize_trips winning_deliveries
SELECT *, 'history' AS origine, NULL::BIGINT AS delivery_id
FROM normalize_trips ANTI JOIN winning_deliveries USING (trip_id)
UNION ALL BY NAME
SELECT * EXCLUDE received_at,
    if(trip_id IN (SELECT trip_id FROM trips), 'updated', 'inserted') AS origine
FROM winning_deliveries
