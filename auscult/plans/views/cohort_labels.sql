-- One row per label of the cohort.
SELECT patient_id, outcome, column_name, category
FROM (SELECT *, target AS outcome FROM cohort)
UNPIVOT INCLUDE NULLS (category FOR column_name IN (
    sex, cholesterol_level, glucose_level, smoking_status, alcohol_intake, physical_activity, target))
