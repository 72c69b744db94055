WITH points AS (
    SELECT a.feature AS x_feature, b.feature AS y_feature, a.value AS x, b.value AS y,
           unnest(['All', CASE a.target WHEN 0 THEN 'No Disease' WHEN 1 THEN 'Disease' END]) AS group_name
    FROM feature_values a JOIN feature_values b USING (patient_id)
    WHERE a.is_measure AND b.is_measure AND a.feature != b.feature
)
SELECT x_feature, y_feature, group_name, count(*) AS n_rows, IF(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       IF(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept
FROM points WHERE group_name IS NOT NULL GROUP BY ALL
