WITH cells AS (
    SELECT score, diseased, CASE WHEN age_years <= 45 THEN '<45' WHEN age_years <= 60 THEN '45-60' ELSE '>60' END AS age_group,
           CASE WHEN systolic_bp < 120 THEN 'Normal' WHEN systolic_bp < 140 THEN 'Elevated'
                WHEN systolic_bp < 160 THEN 'Stage 1' ELSE 'Stage 2' END AS bp_class
    FROM outcomes WHERE age_years > 0 AND age_years <= 100 AND isfinite(age_years + systolic_bp)
), ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM cells WINDOW rising AS (PARTITION BY age_group, bp_class ORDER BY score)
), grid AS (
    SELECT age_group, unnest(['Normal', 'Elevated', 'Stage 1', 'Stage 2']) AS bp_class
    FROM (VALUES ('<45'), ('45-60'), ('>60')) AS ages(age_group)
)
SELECT age_group, bp_class, count(score) AS n_rows, count(*) FILTER (diseased = 1) AS n_disease,
       IF(n_rows > 20, (avg(mid_rank) FILTER (diseased = 1) - (n_disease + 1) / 2) / nullif(n_rows - n_disease, 0), NULL)
           AS auc,
       IF(auc IS NULL, NULL, avg((score >= 0.5)::INT) FILTER (diseased = 1)) AS sensitivity
FROM grid LEFT JOIN ranked USING (age_group, bp_class) GROUP BY age_group, bp_class
