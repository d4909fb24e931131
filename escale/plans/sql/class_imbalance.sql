-- uses: class_distribution
SELECT first(libelle ORDER BY pourcentage DESC, classe) AS classe_majoritaire,
    first(libelle ORDER BY pourcentage, classe) AS classe_minoritaire,
    max(pourcentage) AS pct_majoritaire,
    min(pourcentage) AS pct_minoritaire,
    round(pct_majoritaire - pct_minoritaire, 2) AS ecart,
    CASE WHEN ecart >= 20 THEN 'déséquilibre important' WHEN ecart >= 10 THEN 'déséquilibre modéré'
        ELSE 'équilibre acceptable' END AS niveau
FROM class_distribution
WHERE cible = '3_classes'
HAVING count(*) > 0
