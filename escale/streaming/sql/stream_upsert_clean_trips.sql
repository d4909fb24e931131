-- uses: clean_records winning_deliveries
SELECT DISTINCT * EXCLUDE (source, delivery_id, received_at), delivery_id, received_at
FROM clean_records SEMI JOIN winning_deliveries USING (delivery_id)
