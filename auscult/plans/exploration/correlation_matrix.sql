SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n_rows,
       nullif(corr(a.value, b.value), 'nan'::DOUBLE) AS pearson_r
FROM feature_values a JOIN feature_values b USING (patient_id) WHERE a.is_measure AND b.is_measure GROUP BY ALL
