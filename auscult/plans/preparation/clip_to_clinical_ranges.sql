WITH clipped AS (
    SELECT patient_id, feature, value, CASE WHEN value < low THEN low WHEN value > high THEN high ELSE value END AS kept
    FROM cohort_measures JOIN (VALUES
        ('age_years', 30, 100), ('height', 130, 230), ('weight', 40, 300), ('systolic_bp', 70, 250),
        ('diastolic_bp', 40, 150)
    ) AS ranges(feature, low, high) USING (feature)
)
SELECT * FROM (SELECT patient_id, feature, kept FROM clipped)
PIVOT (max(kept) FOR feature IN ('age_years', 'height', 'weight', 'systolic_bp', 'diastolic_bp'))
JOIN (SELECT patient_id, count(*) FILTER (kept != value) AS n_clipped FROM clipped GROUP BY ALL) USING (patient_id)
