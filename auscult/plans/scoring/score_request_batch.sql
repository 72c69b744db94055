SELECT request_id, requests.model_id,
       CASE WHEN body IS NULL THEN 'bad_payload' WHEN row_key IS NULL THEN 'unknown_model' ELSE 'ok' END AS status,
       probability, cutoff AS threshold, prediction, ['No Disease', 'Disease'][prediction + 1] AS predicted_class,
       band.risk_group, band.disease_prevalence, band.mean_risk_score
FROM requests LEFT JOIN (SELECT * FROM verdicts WHERE kind = 'request') ON row_key = request_id
