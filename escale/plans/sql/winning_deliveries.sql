-- uses: normalized_records
SELECT * EXCLUDE source FROM normalized_records
WHERE source = 'delivery'
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC, delivery_id DESC) = 1
