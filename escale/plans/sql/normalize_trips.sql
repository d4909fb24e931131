-- uses: normalized_records
SELECT * EXCLUDE (source, delivery_id, received_at) FROM normalized_records WHERE source = 'history'
