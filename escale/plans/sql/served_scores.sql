-- uses: training_rows checked_inputs
-- Past trips, valid inputs and their lodging scenarios, scored term by term.
WITH inputs AS (
    SELECT 'history' AS kind, * EXCLUDE (budget_par_jour, part_vol_budget, sejour_long,
        meteo_risque, client_business, hebergement_luxe) FROM training_rows
    UNION ALL BY NAME
    SELECT if(request_id IS NULL, 'upload', 'request') AS kind, * FROM checked_inputs WHERE accepted
    UNION ALL BY NAME
    SELECT 'scenario' AS kind, * RENAME (type_hebergement AS asked_for),
        unnest(['appartement', 'hôtel', 'resort', 'villa']) AS type_hebergement
    FROM checked_inputs WHERE accepted AND request_id IS NOT NULL
), numbered AS (
    SELECT row_number() OVER (ORDER BY i) AS input_id, * FROM inputs AS i
), numbers AS (
    FROM (
        SELECT input_id, 1::DOUBLE AS intercept, budget_total, duree_jours, prix_vol,
            budget_total / duree_jours AS budget_par_jour, prix_vol / budget_total
                AS part_vol_budget,
            (duree_jours >= 14)::DOUBLE AS sejour_long,
            (meteo_prevue IN ('pluie', 'variable'))::DOUBLE AS meteo_risque,
            (client_type = 'business')::DOUBLE AS client_business,
            (type_hebergement IN ('resort', 'villa'))::DOUBLE AS hebergement_luxe
        FROM numbered)
    UNPIVOT INCLUDE NULLS (value FOR term IN (COLUMNS(* EXCLUDE input_id)))
), categories AS (
    SELECT input_id, feature, category
    FROM numbered UNPIVOT INCLUDE NULLS (category FOR feature IN (
        client_type, destination, saison, type_hebergement, meteo_prevue, activite_principale))
), term_values AS (
    SELECT input_id, value, served_model.* FROM numbers JOIN served_model USING (term)
    UNION ALL
    SELECT input_id, (term = feature || '=' || category)::DOUBLE, served_model.*
    FROM categories JOIN served_model ON feature || '=' = regexp_extract(term, '^[^=]*=')
), scaled AS (
    SELECT *, (if(value BETWEEN lower_bound AND upper_bound, value, fill_value) - center)
        / if(spread = 0, 1, spread) AS x
    FROM term_values
), scores AS (
    SELECT input_id, [fsum(x * weight_0), fsum(x * weight_1), fsum(x * weight_2)] AS z
    FROM scaled GROUP BY input_id
), odds AS (
    SELECT *, [exp(score - list_max(z)) FOR score IN z] AS e FROM scores
)
SELECT numbered.*, (list_position(z, list_max(z)) - 1)::INTEGER AS classe_predite,
    ['insatisfait_1_2', 'neutre_3', 'satisfait_4_5'][classe_predite + 1] AS libelle_prediction,
    e[1] / list_sum(e) AS proba_0, e[2] / list_sum(e) AS proba_1, e[3] / list_sum(e) AS proba_2,
    round_even(list_max(e) / list_sum(e), 4) AS confidence
FROM numbered JOIN odds USING (input_id)
