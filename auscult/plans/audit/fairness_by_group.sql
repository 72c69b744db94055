SELECT factor, group_name, count(*) AS n_rows,
       count(*) FILTER (flagged AND diseased = 1) AS tp, count(*) FILTER (flagged AND diseased = 0) AS fp,
       count(*) FILTER (NOT flagged AND diseased = 0) AS tn, count(*) FILTER (NOT flagged AND diseased = 1) AS fn,
       100 * avg(diseased) AS prevalence_pct, 100 * tp / greatest(tp + fn, 1) AS sensitivity_pct,
       100 * fn / greatest(tp + fn, 1) AS fnr_pct, 100 * fp / greatest(fp + tn, 1) AS fpr_pct
FROM protected_groups GROUP BY factor, group_name
