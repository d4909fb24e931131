-- uses: review_words
WITH counts AS (
    SELECT trip_id, word, count(*) AS tf, count(*) OVER (PARTITION BY word) AS df,
        tf * ln(count(DISTINCT trip_id) OVER () / df) AS score
    FROM (SELECT DISTINCT trip_id, retour_client FROM clean_trips)
        JOIN review_words USING (retour_client)
    WHERE is_useful
    GROUP BY trip_id, word
)
SELECT trip_id, (row_number() OVER (PARTITION BY trip_id ORDER BY score DESC, word))::INTEGER
    AS rang,
    word, tf, df, score
FROM counts
QUALIFY rang <= 5
