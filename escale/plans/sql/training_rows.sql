-- uses: pre_trip_training_set
SELECT row_number() OVER (ORDER BY t) AS row_id, * FROM pre_trip_training_set AS t
