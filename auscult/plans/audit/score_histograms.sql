SELECT bin_no, bin_no / 49 AS lower_edge, (bin_no + 1) / 49 AS upper_edge,
       count(*) FILTER (diseased = 0) AS n_healthy, count(*) FILTER (diseased = 1) AS n_disease,
       count(*) FILTER (error_type = 'False Positive') AS n_false_positive,
       count(*) FILTER (error_type = 'False Negative') AS n_false_negative
FROM range(49) AS bins(bin_no)
LEFT JOIN (SELECT *, len(list_filter(range(1, 49), lambda k: k / 49 <= score)) AS bin_no FROM outcomes) USING (bin_no)
GROUP BY ALL
