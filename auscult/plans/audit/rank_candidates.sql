WITH ranked AS (
    SELECT *, avg(diseased) OVER (PARTITION BY model_name, holdout ORDER BY score DESC) AS ppv,
           (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM candidates WINDOW rising AS (PARTITION BY model_name, holdout ORDER BY score)
)
SELECT model_name, holdout, count(*) AS n_rows,
       (avg(mid_rank) FILTER (diseased = 1) - (sum(diseased) + 1) / 2) / nullif(sum(1 - diseased), 0) AS auc,
       IF(auc IS NULL, NULL, avg(ppv) FILTER (diseased = 1)) AS average_precision,
       row_number() OVER (PARTITION BY holdout ORDER BY auc DESC NULLS LAST, model_name) AS auc_rank
FROM ranked GROUP BY model_name, holdout
