-- uses: clean_records
SELECT * EXCLUDE (source, delivery_id, received_at) FROM clean_records WHERE source = 'history'
