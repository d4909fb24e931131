SELECT *,
    count(*) OVER (PARTITION BY trip_id) AS n_same_id,
    count(*) OVER (PARTITION BY t) AS n_same_row,
    row_number() OVER (PARTITION BY trip_id ORDER BY
        client_type NULLS FIRST, budget_total NULLS FIRST, destination NULLS FIRST,
        saison NULLS FIRST, duree_jours NULLS FIRST, type_hebergement NULLS FIRST,
        prix_vol NULLS FIRST, meteo_prevue NULLS FIRST, activite_principale NULLS FIRST,
        satisfaction_client NULLS FIRST, imprevus NULLS FIRST,
        reorganisation_necessaire NULLS FIRST, respect_budget NULLS FIRST,
        retour_client NULLS FIRST) AS occurrence,
    occurrence > 1 AS surplus
FROM trips AS t
QUALIFY n_same_id > 1
