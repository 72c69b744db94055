WITH coded AS (
    SELECT patient_id, column_name,
           CASE WHEN category IS NOT NULL
                THEN dense_rank() OVER (PARTITION BY column_name ORDER BY category NULLS LAST) - 1 END AS code
    FROM cohort_labels
)
SELECT * FROM coded PIVOT (max(code) FOR column_name IN (
    'sex', 'cholesterol_level', 'glucose_level', 'smoking_status', 'alcohol_intake', 'physical_activity', 'target'))
