SELECT factor, group_name, count(*) AS n_rows, avg((score - diseased) ** 2) AS brier,
       avg(-ln(least(greatest(IF(diseased = 1, score, 1 - score), 2 ** -52), 1 - 2 ** -52))) AS log_loss
FROM (SELECT score, diseased, 'All' AS "all", sex_label AS sex, risk_level FROM outcomes)
UNPIVOT (group_name FOR factor IN ("all", sex, risk_level)) GROUP BY ALL
