-- uses: business_rule_checks
SELECT regle,
    count(*) FILTER (hit) AS nb_cas,
    count(DISTINCT trip_id) FILTER (hit) AS nb_sejours,
    coalesce(list_sort(list(DISTINCT trip_id) FILTER (hit))[:10], []) AS exemples
FROM business_rule_checks
GROUP BY regle
