WITH products AS (
    SELECT patient_id, age_years AS a,
        CASE WHEN a < 30 THEN 0.25 WHEN a < 40 THEN 0.5 WHEN a < 50 THEN 1 WHEN a < 60 THEN 1.8 WHEN a < 70 THEN 3.2
             ELSE 5.5 END + IF(a >= 50, exp(0.035 * (a - 50)) - 1, 0) + IF(a >= 60, (a - 60) ** 2 / 100, 0) AS age_risk,
        age_risk * CASE WHEN systolic_bp < 120 THEN 1 WHEN systolic_bp < 130 THEN 1.8 WHEN systolic_bp < 140 THEN 2.8
                        ELSE 5 END AS s,
        age_risk * CASE WHEN diastolic_bp < 80 THEN 1 WHEN diastolic_bp < 90 THEN 1.6 WHEN diastolic_bp < 100 THEN 2.5
                        ELSE 4 END AS d
    FROM cohort WHERE isfinite(age_years + systolic_bp + diastolic_bp)
)
SELECT patient_id, age_risk,
    (s - qs[2]) / coalesce(nullif(qs[3] - qs[1], 0), 1) AS systolic_age_risk,
    (d - qd[2]) / coalesce(nullif(qd[3] - qd[1], 0), 1) AS diastolic_age_risk
FROM (
    SELECT *, quantile_cont(s, [0.25, 0.5, 0.75]) OVER () AS qs, quantile_cont(d, [0.25, 0.5, 0.75]) OVER () AS qd
    FROM products
)
