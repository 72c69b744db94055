-- The calibrated probability, prediction and band for each row of leaf_hits.
SELECT kind, row_key, target, model_id,
    model_id = (SELECT model_id FROM model_packages ORDER BY created_at DESC, model_id DESC LIMIT 1) AS is_newest,
    CASE WHEN calibration_method = 'beta' AND beta_params IS NOT NULL
         THEN 1 / (1 + exp(-(beta_params[1] * ln(p) - beta_params[2] * ln(1 - p) + beta_params[3])))
         WHEN calibration_method = 'isotonic' AND iso_points IS NOT NULL
         THEN coalesce(lo.y + (hi.y - lo.y) * (p - lo.x) / (hi.x - lo.x), lo.y, hi.y)
         ELSE p END AS probability,
    coalesce(threshold, 0.5e0) AS cutoff,
    (probability >= cutoff)::INT AS prediction,
    coalesce(list_filter(risk_bands, lambda band: band.max_score >= probability)[1],
             {max_score: 1e0, risk_group: 'Moderate', disease_prevalence: 0e0, mean_risk_score: 0e0}) AS band
FROM (
    SELECT *, 1 / (1 + exp(-(bias + leaf_sum))) AS p,
           list_filter(iso_points, lambda point: point.x <= p)[-1] AS lo,
           list_filter(iso_points, lambda point: point.x > p)[1] AS hi
    FROM (SELECT kind, row_key, target, model_id, sum(leaf_value) AS leaf_sum FROM leaf_hits GROUP BY ALL)
    JOIN model_packages USING (model_id)
)
