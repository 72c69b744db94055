SELECT patient_id, risk_score, actual_disease,
    CASE WHEN risk_score <= 0.35e0 THEN 'Low' WHEN risk_score <= 0.65e0 THEN 'Moderate' ELSE 'High' END AS risk_level,
    CASE sex WHEN 0 THEN 'Female' WHEN 1 THEN 'Male' END AS sex,
    CASE smoking_status WHEN 0 THEN 'Non-Smoker' WHEN 1 THEN 'Smoker' END AS smoking_status,
    CASE alcohol_intake WHEN 0 THEN 'No/Rarely' WHEN 1 THEN 'Yes/Regularly' END AS alcohol_intake,
    CASE physical_activity WHEN 0 THEN 'Inactive/Low' WHEN 1 THEN 'Active' END AS physical_activity,
    CASE cholesterol_level WHEN 0 THEN 'Normal (<200)' WHEN 1 THEN 'Borderline (200-239)' WHEN 2 THEN 'High (≥240)'
    END AS cholesterol_category,
    CASE glucose_level WHEN 0 THEN 'Normal (<100)' WHEN 1 THEN 'Prediabetes (100-125)' WHEN 2 THEN 'Diabetes (≥126)'
    END AS glucose_category,
    CASE WHEN s < 120 AND d < 80 THEN 'Normal' WHEN s >= 120 AND s < 130 AND d < 80 THEN 'Elevated'
         WHEN s >= 130 AND s < 140 OR d >= 80 AND d < 90 THEN 'Stage 1' ELSE 'Stage 2' END AS bp_category,
    CASE WHEN isnan(age_years) OR age_years < 0 THEN NULL
         WHEN age_years < 45 THEN '<45' WHEN age_years < 60 THEN '45-60'
         WHEN age_years < 120 THEN '>60' END AS age_group,
    CASE WHEN isnan(bmi) OR bmi < 0 THEN NULL
         WHEN bmi < 18.5 THEN 'Underweight' WHEN bmi < 24.9 THEN 'Normal'
         WHEN bmi < 29.9 THEN 'Overweight' WHEN bmi < 100 THEN 'Obese' END AS bmi_group
FROM predictions JOIN (
    SELECT *, IF(isfinite(systolic_bp), systolic_bp, NULL) AS s, IF(isfinite(diastolic_bp), diastolic_bp, NULL) AS d
    FROM patient_features
) USING (patient_id)
WHERE risk_score BETWEEN 0 AND 1
