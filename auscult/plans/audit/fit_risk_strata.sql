WITH RECURSIVE weighted AS (
    SELECT score, count(*) AS n, sum(diseased) AS n_disease, n_disease / (2 * sum(n_disease) OVER ()) AS p,
           (n - n_disease) / (2 * sum(n - n_disease) OVER ()) AS q
    FROM outcomes GROUP BY score
), tree AS (
    SELECT *, 0 AS depth, 0 AS node FROM weighted
    UNION ALL
    SELECT score, n, n_disease, p, q, depth + 1,
           2 * node + IF(best[1] >= 0.01 AND score > -best[2], 1, 0)
    FROM (
        SELECT *, max([2 * (ap * aq / (ap + aq) - lp * lq / (lp + lq) - (ap - lp) * (aq - lq) / (ap - lp + aq - lq)), -score])
                  FILTER (least(n_left, n_all - n_left) >= 500 AND isfinite(ap + aq)) OVER (PARTITION BY node) AS best
        FROM (
            SELECT *, sum(n) OVER up_to AS n_left, sum(p) OVER up_to AS lp, sum(q) OVER up_to AS lq,
                   sum(n) OVER whole AS n_all, sum(p) OVER whole AS ap, sum(q) OVER whole AS aq
            FROM tree WHERE depth < 2 WINDOW whole AS (PARTITION BY node), up_to AS (PARTITION BY node ORDER BY score)
        )
    )
), leaves AS (
    SELECT row_number() OVER (ORDER BY node) AS leaf_no, (max(score) + lead(min(score)) OVER (ORDER BY node)) / 2 AS upper_cut,
           sum(n) AS n_rows, sum(n_disease) / n_rows AS prevalence, sum(n * score) / n_rows AS mean_score,
           ['Low', 'Moderate', 'High', 'High'][row_number() OVER (ORDER BY prevalence, node)] AS risk_group
    FROM tree WHERE depth = 2 GROUP BY node
)
SELECT * EXCLUDE (rate), CASE WHEN rate < 0.2 THEN 'Reassure' WHEN rate < 0.4 THEN 'Monitor' ELSE 'Intervention' END
       AS clinical_action
FROM (SELECT *, sum(prevalence * n_rows) OVER named / sum(n_rows) OVER named AS rate
      FROM leaves WINDOW named AS (PARTITION BY risk_group))
