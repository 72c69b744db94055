WITH grouped AS (
    SELECT target,
        CASE WHEN isnan(age_years) OR age_years < 0 THEN NULL
             WHEN age_years < 40 THEN '<40' WHEN age_years < 45 THEN '40-44'
             WHEN age_years < 50 THEN '45-49' WHEN age_years < 55 THEN '50-54' WHEN age_years < 60 THEN '55-59'
             WHEN age_years < 65 THEN '60-64' WHEN age_years < 70 THEN '65-69' WHEN age_years < 120 THEN '70+'
        END AS age_group,
        CASE WHEN isnan(bmi) OR bmi < 0 THEN NULL
             WHEN bmi < 25 THEN 'Normal/Underweight' WHEN bmi < 30 THEN 'Overweight'
             WHEN bmi < 35 THEN 'Obese I' WHEN bmi < 100 THEN 'Obese II/III' END AS bmi_group,
        CASE WHEN isfinite(systolic_bp + diastolic_bp) IS NOT TRUE THEN NULL
             WHEN systolic_bp < 120 AND diastolic_bp < 80 THEN 'Normal'
             WHEN systolic_bp < 130 AND diastolic_bp < 80 THEN 'Elevated'
             WHEN systolic_bp >= 130 AND systolic_bp < 140 OR diastolic_bp >= 80 AND diastolic_bp < 90
             THEN 'Stage 1 Hypertension' ELSE 'Stage 2+ Hypertension' END AS bp_group
    FROM patient_features WHERE target IN (0, 1)
)
SELECT factor, group_name, count(*) FILTER (target = 0) AS n_no_disease, count(*) FILTER (target = 1) AS n_disease,
       100 * avg(target) AS pct_disease
FROM grouped UNPIVOT (group_name FOR factor IN (age_group, bmi_group, bp_group)) GROUP BY ALL
