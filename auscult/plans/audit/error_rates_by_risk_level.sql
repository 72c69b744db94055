WITH members AS (
    SELECT unnest(['All', risk_level]) AS risk_level, error_type AS actual FROM outcomes
)
SELECT risk_level, error_type, count(*) FILTER (actual = error_type) AS n_rows, 100 * n_rows / count(*) AS pct
FROM (SELECT *, unnest(['Correct', 'False Positive', 'False Negative']) AS error_type FROM members)
GROUP BY risk_level, error_type
