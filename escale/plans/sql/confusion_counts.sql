-- uses: score_trip_history satisfaction_classes
SELECT classe, libelle,
    count(*) FILTER (classe_predite = 0) AS predit_0,
    count(*) FILTER (classe_predite = 1) AS predit_1,
    count(*) FILTER (classe_predite = 2) AS predit_2
FROM satisfaction_classes LEFT JOIN score_trip_history USING (classe)
GROUP BY classe, libelle
