WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY value)
              + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mid_rank
    FROM feature_values WHERE is_score AND target IN (0, 1)
)
SELECT feature, count(*) AS n_rows,
    (avg(value) FILTER (target = 1) - avg(value) FILTER (target = 0))
        / nullif(sqrt((var_samp(value) FILTER (target = 1) + var_samp(value) FILTER (target = 0)) / 2), 0) AS cohens_d,
    (avg(mid_rank) FILTER (target = 1) - (sum(target) + 1) / 2) / nullif(sum(1 - target), 0) AS auc,
    nullif(corr(mid_rank, target), 'nan'::DOUBLE) AS spearman_r
FROM ranked GROUP BY ALL
