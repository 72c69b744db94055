SELECT step_no, step_no / 100 AS threshold,
       count(*) FILTER (score >= step_no / 100 AND diseased = 1) AS tp,
       count(*) FILTER (score >= step_no / 100 AND diseased = 0) AS fp,
       IF(step_no = 100, 0, tp / count(*) - fp / count(*) * threshold / (1 - threshold)) AS net_benefit,
       greatest(net_benefit, 0) AS net_benefit_floored,
       IF(threshold <= avg(diseased), avg(diseased), 0) AS treat_all_flat,
       IF(step_no = 100, 0, avg(diseased) - avg(1 - diseased) * threshold / (1 - threshold)) AS treat_all_weighted
FROM (SELECT score, diseased, unnest(range(101)) AS step_no FROM outcomes) GROUP BY step_no
