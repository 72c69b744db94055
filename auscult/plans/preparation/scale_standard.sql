WITH scaled AS (
    SELECT patient_id, feature,
           (value - avg(value) OVER measure) / coalesce(nullif(stddev_pop(value) OVER measure, 0), 1) AS value
    FROM cohort_measures WINDOW measure AS (PARTITION BY feature)
)
SELECT * FROM scaled PIVOT (max(value) FOR feature IN ('age_years', 'height', 'weight', 'systolic_bp', 'diastolic_bp'))
