SELECT factor, group_name, count(*) AS n_rows, avg(score) AS mean_score, median(score) AS median_score,
       stddev_samp(score) AS std_score, min(score) AS min_score, max(score) AS max_score
FROM (
    SELECT score, 'All' AS "all", IF(diseased = 1, 'Disease', 'No Disease') AS outcome, risk_level, sex_label AS sex
    FROM outcomes
) UNPIVOT (group_name FOR factor IN ("all", outcome, risk_level, sex)) GROUP BY ALL
