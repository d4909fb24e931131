-- uses: spearman_matrix
SELECT feature_a AS feature, n_pairs, rho,
    (row_number() OVER (ORDER BY abs(rho) DESC NULLS LAST, feature_a))::INTEGER AS rang
FROM spearman_matrix
WHERE feature_b = 'classe' AND feature_a <> 'classe'
