WITH classed AS (
    SELECT *,
        lower(regexp_replace(raw_label, '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g')) AS label,
        CASE WHEN regexp_full_match(label, '[45] stars|positive|positif|label_[234]') THEN 2
            WHEN regexp_full_match(label, '1 star|2 stars|negative|negatif|label_0') THEN 0
            ELSE 1 END AS sentiment_avis
    FROM sentiment_outputs
)
SELECT trip_id, analyser, raw_label,
    coalesce(round_even((sentiment_avis - 1) * score::DECIMAL(18, 12) * 100, 0) / 100, 0)
        AS score_avis,
    ['negatif', 'neutre', 'positif'][sentiment_avis + 1] AS sentiment_avis_label, sentiment_avis
FROM classed
