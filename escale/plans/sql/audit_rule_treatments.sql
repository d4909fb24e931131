-- uses: business_rule_checks
SELECT regle,
    CASE WHEN regle IN ('cible_invalide', 'reorganisation_sans_imprevu') THEN 'supprimer'
        WHEN regle LIKE '%negatif' THEN 'à supprimer ou corriger'
        ELSE 'conserver et documenter' END AS decision,
    count(*) FILTER (hit) AS nb_cas,
    count(*) FILTER (hit AND satisfaction_client BETWEEN 1 AND 5
        AND NOT coalesce(prix_vol > budget_total, false)
        AND NOT coalesce(imprevus = 'aucun' AND reorganisation_necessaire = 1, false)
    ) AS nb_cas_conserves
FROM business_rule_checks
GROUP BY regle
