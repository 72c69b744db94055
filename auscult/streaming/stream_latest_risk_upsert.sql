SELECT patient_id, request_id, requests.model_id, probability, prediction, band.risk_group
FROM requests JOIN verdicts ON kind = 'request' AND row_key = request_id
WHERE patient_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY requested_at DESC, request_id DESC) = 1
