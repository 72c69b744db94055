-- Each outcome once per protected factor under which it has a group.
SELECT factor, group_name, score, diseased, flagged
FROM (
    SELECT score, diseased, flagged, sex_label AS sex,
        CASE WHEN isnan(age_years) OR age_years < 0 THEN NULL
             WHEN age_years < 45 THEN '<45' WHEN age_years < 60 THEN '45-60'
             WHEN age_years < 120 THEN '>60' END AS age_group,
        CASE WHEN isfinite(systolic_bp + diastolic_bp) IS NOT TRUE THEN NULL
             WHEN systolic_bp < 120 AND diastolic_bp < 80 THEN 'Normal'
             WHEN systolic_bp < 130 AND diastolic_bp < 80 THEN 'Elevated'
             WHEN systolic_bp >= 130 AND systolic_bp < 140 OR diastolic_bp >= 80 AND diastolic_bp < 90 THEN 'Stage 1'
             ELSE 'Stage 2' END AS bp_category
    FROM outcomes
) UNPIVOT (group_name FOR factor IN (sex, age_group, bp_category))
