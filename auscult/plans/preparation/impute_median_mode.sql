WITH measures AS (
    SELECT patient_id, feature, coalesce(value, median(value) OVER (PARTITION BY feature)) AS value FROM cohort_measures
), modes AS (
    SELECT column_name, category AS most_frequent FROM cohort_labels WHERE category IS NOT NULL
    GROUP BY column_name, category
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) = 1
), texts AS (
    SELECT patient_id, column_name, coalesce(category, most_frequent) AS category
    FROM cohort_labels LEFT JOIN modes USING (column_name)
)
SELECT *
FROM (FROM measures PIVOT (max(value) FOR feature IN ('age_years', 'height', 'weight', 'systolic_bp', 'diastolic_bp')))
JOIN (FROM texts PIVOT (max(category) FOR column_name IN (
    'sex', 'cholesterol_level', 'glucose_level', 'smoking_status', 'alcohol_intake', 'physical_activity', 'target'))
) USING (patient_id)
