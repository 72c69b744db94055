WITH ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM protected_groups WINDOW rising AS (PARTITION BY factor, group_name ORDER BY score)
)
SELECT factor, group_name, count(*) AS n_rows,
       (avg(mid_rank) FILTER (diseased = 1) - (sum(diseased) + 1) / 2) / nullif(sum(1 - diseased), 0) AS auc,
       avg((score - diseased) ** 2) AS brier,
       avg(flagged::INT) FILTER (diseased = 1) AS sensitivity,
       avg((NOT flagged)::INT) FILTER (diseased = 0) AS specificity,
       avg(diseased) FILTER (flagged) AS ppv,
       avg(1 - diseased) FILTER (NOT flagged) AS npv
FROM ranked GROUP BY factor, group_name
