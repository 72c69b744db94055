WITH described AS (
    SELECT risk_level, feature, diseased, value, count(DISTINCT value) OVER cell <= 15 AS listed,
           min(value) OVER cell AS lo, max(value) OVER cell AS hi, dense_rank() OVER (cell ORDER BY value) - 1 AS place
    FROM outcomes JOIN feature_values USING (patient_id) WINDOW cell AS (PARTITION BY risk_level, feature)
), bucketed AS (
    SELECT *, IF(listed, place, least(floor((value - lo) * 10 / (hi - lo)), 9))::INT AS bucket_no FROM described
)
SELECT risk_level, feature, bucket_no, IF(listed, 'value', 'bin') AS kind,
       IF(listed, value, lo + bucket_no * (hi - lo) / 10) AS bucket_start,
       count(*) FILTER (diseased = 0) AS n_healthy, count(*) FILTER (diseased = 1) AS n_disease
FROM bucketed GROUP BY ALL
