WITH points AS (
    SELECT patient_id,
        1.8 * greatest(age_years - 45, 0) / 10 + 2.5 * greatest(systolic_bp - 120, 0) / 20
        + 1.2 * greatest(diastolic_bp - 80, 0) / 10 + 0.8 * greatest(weight / (height / 100) ** 2 - 23, 0) / 5
        + CASE cholesterol_level WHEN 'Normal' THEN 0 WHEN 'High' THEN 2.5 ELSE 1 END
        + CASE glucose_level WHEN 'Normal' THEN 0 WHEN 'Diabetes' THEN 2.2 ELSE 0.8 END
        + IF(physical_activity = 'Inactive/Low', 0.6, 0) + IF(smoking_status = 'Smoker', 1.2, 0)
        + IF(alcohol_intake = 'Yes/Regularly', 0.4, 0) AS raw_score
    FROM cohort WHERE isfinite(age_years + height + weight + systolic_bp + diastolic_bp) AND height > 0
)
SELECT patient_id, raw_score, (ln(1 + raw_score) - q[2]) / coalesce(nullif(q[3] - q[1], 0), 1) AS low_risk_paradox_score
FROM (SELECT *, quantile_cont(ln(1 + raw_score), [0.25, 0.5, 0.75]) OVER () AS q FROM points)
