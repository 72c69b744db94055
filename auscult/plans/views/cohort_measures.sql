-- One row per measure of the cohort; the value is null where it is missing.
SELECT patient_id, feature, IF(isfinite(cell), cell, NULL) AS value
FROM cohort UNPIVOT INCLUDE NULLS (cell FOR feature IN (age_years, height, weight, systolic_bp, diastolic_bp))
