-- uses: clean_trips
WITH texts AS (
    SELECT DISTINCT retour_client, regexp_extract_all(retour_client, '[\pL\pM\p{Nd}]+') AS tokens
    FROM clean_trips
), placed AS (
    SELECT retour_client, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place FROM texts
)
SELECT retour_client, place, word, coalesce(lemma, word) AS lemma, nullif(polarity, 0) AS polarity,
    NOT coalesce(is_stop, false) AS is_useful, pos IN ('ADJ', 'NOUN', 'PROPN') AS is_key
FROM placed LEFT JOIN review_lexicon USING (word)
