WITH scored AS (
    SELECT *, ceil(cutoff * 100 - 0.5) / 100 AS t FROM verdicts WHERE kind = 'patient' AND is_newest
)
SELECT model_id, count(*) AS n_rows, cutoff AS threshold, avg(target) AS prevalence, t AS grid_threshold,
       IF(t = 1, 0, avg(IF(probability >= t, target - (1 - target) * t / (1 - t), 0))) AS net_benefit,
       net_benefit - prevalence AS improvement, improvement > 0 AS is_useful,
       net_benefit - IF(t = 1, 0, prevalence - (1 - prevalence) * t / (1 - t)) AS improvement_weighted,
       improvement_weighted > 0 AS is_useful_weighted
FROM scored GROUP BY model_id, cutoff, t
