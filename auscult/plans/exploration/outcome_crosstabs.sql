SELECT column_name, category, count(*) FILTER (outcome = 'No Disease') AS n_no_disease,
       count(*) FILTER (outcome = 'Disease') AS n_disease, 100 * n_no_disease / count(*) AS pct_no_disease,
       100 * n_disease / count(*) AS pct_disease
FROM cohort_labels JOIN standard_labels USING (column_name, category)
WHERE column_name != 'target' AND outcome IN ('No Disease', 'Disease')
GROUP BY column_name, category
