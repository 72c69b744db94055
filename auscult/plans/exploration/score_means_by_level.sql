SELECT factor, level_code, count(*) AS n_rows, avg(low_risk_paradox_score) AS mean_score, avg(target) AS disease_rate
FROM patient_features UNPIVOT (level_code FOR factor IN (cholesterol_level, glucose_level))
WHERE isfinite(low_risk_paradox_score) AND target IN (0, 1) GROUP BY ALL
