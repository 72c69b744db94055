WITH filled AS (
    SELECT patient_id, feature, coalesce(value, median(value) OVER (PARTITION BY feature)) AS value FROM cohort_measures
), scaled AS (
    SELECT patient_id, feature, (value - q[2]) / coalesce(nullif(q[3] - q[1], 0), 1) AS value
    FROM (SELECT *, quantile_cont(value, [0.25, 0.5, 0.75]) OVER (PARTITION BY feature) AS q FROM filled)
)
SELECT * FROM scaled PIVOT (max(value) FOR feature IN ('age_years', 'height', 'weight', 'systolic_bp', 'diastolic_bp'))
