SELECT patient_id,
    CASE WHEN isnan(age_years) OR age_years < 0 THEN NULL
         WHEN age_years < 40 THEN '<40' WHEN age_years < 45 THEN '40-44'
         WHEN age_years < 50 THEN '45-49' WHEN age_years < 55 THEN '50-54' WHEN age_years < 60 THEN '55-59'
         WHEN age_years < 65 THEN '60-64' WHEN age_years < 70 THEN '65-69' WHEN age_years < 120 THEN '70+'
    END AS age_group,
    CASE WHEN isnan(bmi) OR bmi < 0 THEN NULL
         WHEN bmi < 25 THEN 'Normal/Underweight' WHEN bmi < 30 THEN 'Overweight'
         WHEN bmi < 35 THEN 'Obese I' WHEN bmi < 100 THEN 'Obese II/III' END AS bmi_group,
    CASE WHEN s < 120 AND d < 80 THEN 'Normal' WHEN s >= 120 AND s < 130 AND d < 80 THEN 'Elevated'
         WHEN s >= 130 AND s < 140 OR d >= 80 AND d < 90 THEN 'Stage 1 Hypertension'
         ELSE 'Stage 2+ Hypertension' END AS bp_group
FROM (
    SELECT *, IF(isfinite(systolic_bp), systolic_bp, NULL) AS s, IF(isfinite(diastolic_bp), diastolic_bp, NULL) AS d
    FROM patient_features
)
