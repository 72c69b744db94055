WITH cells AS (
    SELECT error_type, feature, IF(isfinite(cell), cell, NULL) AS value
    FROM outcomes UNPIVOT INCLUDE NULLS (cell FOR feature IN (age_years, systolic_bp, diastolic_bp))
), fenced AS (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM cells JOIN (
        SELECT error_type, feature, quantile_cont(value, 0.25) AS q1, median(value) AS median_value,
               quantile_cont(value, 0.75) AS q3
        FROM cells GROUP BY ALL
    ) USING (error_type, feature)
)
SELECT error_type, feature, count(*) AS n_rows, count(value) AS n_values, q1, median_value, q3,
       min(value) FILTER (inside) AS whisker_low, max(value) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers
FROM fenced GROUP BY ALL
