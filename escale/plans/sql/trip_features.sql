-- uses: clean_trips
SELECT *,
    if(isfinite(budget_total / duree_jours), budget_total / duree_jours, NULL) AS budget_par_jour,
    if(isfinite(prix_vol / budget_total), prix_vol / budget_total, NULL) AS part_vol_budget,
    (duree_jours >= 14)::DOUBLE AS sejour_long,
    (meteo_prevue IN ('pluie', 'variable'))::DOUBLE AS meteo_risque,
    (client_type = 'business')::DOUBLE AS client_business,
    (type_hebergement IN ('resort', 'villa'))::DOUBLE AS hebergement_luxe,
    (imprevus <> 'aucun')::DOUBLE AS imprevu_present,
    (imprevus IN ('retard_vol', 'annulation', 'bagages'))::DOUBLE AS imprevu_transport,
    (imprevus IN ('météo', 'meteo'))::DOUBLE AS imprevu_meteo
FROM clean_trips
