WITH calls AS (
    SELECT *, (11 + 2 * step_no) / 220 AS threshold FROM (SELECT score, diseased, unnest(range(100)) AS step_no FROM outcomes)
)
SELECT step_no, threshold,
       count(*) FILTER (score >= threshold AND diseased = 1) AS tp,
       count(*) FILTER (score >= threshold AND diseased = 0) AS fp,
       count(*) FILTER (score < threshold AND diseased = 0) AS tn,
       count(*) FILTER (score < threshold AND diseased = 1) AS fn,
       tp / greatest(tp + fn, 1) AS sensitivity, tn / greatest(tn + fp, 1) AS specificity,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM calls GROUP BY step_no, threshold
