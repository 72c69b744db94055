SELECT column_name, category, sum(n) AS n_rows, 100 * n_rows / (SELECT count(*) FROM cohort) AS pct,
       max(label_order) AS label_order
FROM (
    SELECT column_name, category, 1 AS n FROM cohort_labels
    UNION ALL BY NAME
    SELECT *, 0 AS n FROM standard_labels
)
GROUP BY column_name, category
