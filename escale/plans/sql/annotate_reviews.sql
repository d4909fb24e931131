-- uses: annotated_texts
SELECT trip_id, annotated_texts.* EXCLUDE retour_client
FROM clean_trips JOIN annotated_texts USING (retour_client)
