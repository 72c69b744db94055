WITH ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM outcomes WINDOW rising AS (PARTITION BY clinic_id ORDER BY score)
)
SELECT clinic_id, area, count(score) AS n_rows, count(*) FILTER (diseased = 1) AS n_disease,
       IF(n_rows > 20, (avg(mid_rank) FILTER (diseased = 1) - (n_disease + 1) / 2) / nullif(n_rows - n_disease, 0), NULL)
           AS auc,
       IF(auc IS NULL, NULL, avg((score - diseased) ** 2)) AS brier,
       IF(auc IS NULL, NULL, avg(flagged::INT) FILTER (diseased = 1)) AS sensitivity,
       IF(auc IS NULL, NULL, avg((NOT flagged)::INT) FILTER (diseased = 0)) AS specificity
FROM clinics LEFT JOIN ranked USING (clinic_id) GROUP BY clinic_id, area
