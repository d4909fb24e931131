-- uses: training_rows
SELECT row_id, classe, feature, value
FROM training_rows UNPIVOT INCLUDE NULLS (value FOR feature IN (
    budget_total, duree_jours, prix_vol, budget_par_jour, part_vol_budget,
    sejour_long, meteo_risque, client_business, hebergement_luxe))
