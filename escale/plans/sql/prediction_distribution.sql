SELECT dimension, coalesce(value, 'inconnu') AS valeur, count(*) AS nombre,
    round_even(100 * count(*) / (SELECT count(*) FROM prediction_log), 2) AS pourcentage
FROM (SELECT libelle_prediction AS label, model_name AS model FROM prediction_log)
    UNPIVOT INCLUDE NULLS (value FOR dimension IN (label, model))
GROUP BY 1, 2
