-- The numbers in each readable request, in the order of the features; null where it gives none.
SELECT request_id, model_id, list_transform(
    json_extract_string(body, [
        'systolic_bp', 'diastolic_bp', 'age_years', 'bmi', 'systolic_age_risk', 'diastolic_age_risk',
        'metabolic_syndrome_score', 'low_risk_paradox_score', 'sex', 'cholesterol_level', 'glucose_level',
        'smoking_status', 'alcohol_intake', 'physical_activity']),
    lambda cell: CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                       AND isfinite(TRY_CAST(cell AS DOUBLE)) THEN TRY_CAST(cell AS DOUBLE) END) AS numbers
FROM requests WHERE body IS NOT NULL
