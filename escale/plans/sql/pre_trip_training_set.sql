-- uses: trip_features rating_classes
SELECT trip_id, client_type, budget_total, destination, saison, duree_jours, type_hebergement,
    prix_vol, meteo_prevue, activite_principale, budget_par_jour, part_vol_budget, sejour_long,
    meteo_risque, client_business, hebergement_luxe, classe, libelle
FROM trip_features JOIN rating_classes USING (satisfaction_client)
