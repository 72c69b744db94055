SELECT risk_level, count(score) AS n_rows, 100 * n_rows / greatest(sum(n_rows) OVER (), 1) AS pct_rows,
       coalesce(100 * avg(diseased), 0) AS prevalence_pct, coalesce(avg(score), 0) AS mean_score,
       count(*) FILTER (flagged AND diseased = 1) AS tp, count(*) FILTER (flagged AND diseased = 0) AS fp,
       count(*) FILTER (NOT flagged AND diseased = 0) AS tn, count(*) FILTER (NOT flagged AND diseased = 1) AS fn,
       tp / greatest(tp + fn, 1) AS sensitivity, tn / greatest(tn + fp, 1) AS specificity,
       tp / greatest(tp + fp, 1) AS ppv, tn / greatest(tn + fn, 1) AS npv, (tp + tn) / greatest(n_rows, 1) AS accuracy,
       CASE WHEN accuracy >= 0.75 THEN 'Excellent' WHEN accuracy >= 0.65 THEN 'Good' ELSE 'Review' END AS rating,
       row_number() OVER (ORDER BY accuracy DESC, level_order) AS accuracy_rank
FROM (VALUES ('Low', 1), ('Moderate', 2), ('High', 3)) AS levels(risk_level, level_order)
LEFT JOIN outcomes USING (risk_level) GROUP BY risk_level, level_order
