-- One row per finite feature value.
SELECT patient_id, target, feature, value,
       feature IN ('age_years', 'bmi', 'systolic_bp', 'diastolic_bp') AS is_measure,
       feature LIKE '%risk' OR feature LIKE '%score' AS is_score
FROM (SELECT patient_id, target, COLUMNS(* EXCLUDE (patient_id, target))::DOUBLE FROM patient_features)
UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (patient_id, target))))
WHERE isfinite(value)
