-- uses: training_rows
SELECT row_id, feature, category
FROM training_rows UNPIVOT INCLUDE NULLS (category FOR feature IN (
    client_type, destination, saison, type_hebergement, meteo_prevue, activite_principale))
