SELECT * FROM (VALUES
    (1, '1_tres_insatisfait', 0, 'insatisfait_1_2'),
    (2, '2_insatisfait', 0, 'insatisfait_1_2'),
    (3, '3_neutre', 1, 'neutre_3'),
    (4, '4_satisfait', 2, 'satisfait_4_5'),
    (5, '5_tres_satisfait', 2, 'satisfait_4_5')
) AS ratings(satisfaction_client, rating_name, classe, libelle)
