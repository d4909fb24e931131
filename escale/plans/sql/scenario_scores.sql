-- uses: served_scores
SELECT request_id, type_hebergement, classe_predite, round_even(COLUMNS('proba_.'), 3),
    type_hebergement = asked_for AS requested,
    row_number() OVER (PARTITION BY request_id ORDER BY s.proba_2 DESC, type_hebergement) = 1
        AS best
FROM served_scores AS s
WHERE kind = 'scenario'
