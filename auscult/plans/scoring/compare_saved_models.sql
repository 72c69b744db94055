WITH compared AS (
    SELECT *, arg_max(prediction, is_newest::INT) OVER patient AS newest_prediction,
           arg_max(band.risk_group, is_newest::INT) OVER patient AS newest_group
    FROM verdicts WHERE kind = 'patient' WINDOW patient AS (PARTITION BY row_key)
)
SELECT model_id, count(*) AS n_rows, avg(probability) AS mean_probability, avg((probability - target) ** 2) AS brier,
       avg(prediction) FILTER (target = 1) AS sensitivity, avg(1 - prediction) FILTER (target = 0) AS specificity,
       count(*) FILTER (prediction != newest_prediction) AS n_other_prediction,
       count(*) FILTER (band.risk_group != newest_group) AS n_other_group
FROM compared GROUP BY ALL
