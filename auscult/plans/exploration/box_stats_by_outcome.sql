WITH members AS (
    SELECT feature, value, unnest(['All', CASE target WHEN 0 THEN 'No Disease' WHEN 1 THEN 'Disease' END]) AS group_name
    FROM feature_values WHERE is_measure
), fenced AS (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM members JOIN (
        SELECT feature, group_name, quantile_cont(value, 0.25) AS q1, median(value) AS median_value,
               quantile_cont(value, 0.75) AS q3
        FROM members GROUP BY ALL
    ) USING (feature, group_name)
)
SELECT feature, group_name, count(*) AS n_values, q1, median_value, q3, min(value) FILTER (inside) AS whisker_low,
       max(value) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM fenced GROUP BY ALL
