WITH caps AS (
    SELECT feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
           q1 - 1.5 * nullif(q3 - q1, 0) AS lower_cap, q3 + 1.5 * nullif(q3 - q1, 0) AS upper_cap
    FROM feature_values GROUP BY feature
)
SELECT caps.*, count(*) FILTER (value < lower_cap - 1e-9) AS n_raised,
       count(*) FILTER (value > upper_cap + 1e-9) AS n_lowered, avg(value) AS mean_before,
       avg(least(greatest(value, lower_cap), upper_cap)) AS mean_after
FROM caps JOIN feature_values USING (feature) GROUP BY ALL
