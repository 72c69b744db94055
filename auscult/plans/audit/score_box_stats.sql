WITH members AS (
    FROM (SELECT score, risk_level, sex_label AS sex FROM outcomes) UNPIVOT (group_name FOR factor IN (risk_level, sex))
), fenced AS (
    SELECT *, score BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM members JOIN (
        SELECT factor, group_name, quantile_cont(score, 0.25) AS q1, median(score) AS median_value,
               quantile_cont(score, 0.75) AS q3
        FROM members GROUP BY ALL
    ) USING (factor, group_name)
)
SELECT factor, group_name, count(*) AS n_rows, q1, median_value, q3, min(score) FILTER (inside) AS whisker_low,
       max(score) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM fenced GROUP BY ALL
