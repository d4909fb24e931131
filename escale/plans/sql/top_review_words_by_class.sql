-- uses: review_words rating_classes
WITH written AS (
    SELECT classe, retour_client, count(*) OVER (PARTITION BY classe) AS n_written
    FROM clean_trips JOIN rating_classes USING (satisfaction_client)
    WHERE retour_client <> ''
), mentions AS (
    SELECT DISTINCT retour_client, lemma FROM review_words WHERE is_key
)
SELECT classe,
    (row_number() OVER (PARTITION BY classe ORDER BY count(*) DESC, lemma))::INTEGER AS rang,
    lemma, count(*) AS n_reviews, count(*) / n_written AS share
FROM written JOIN mentions USING (retour_client)
GROUP BY classe, lemma, n_written
QUALIFY rang <= 20
