-- Each request once, with the package it asks for.
SELECT DISTINCT request_id, patient_id, requested_at,
       coalesce(model_id, (SELECT model_id FROM model_packages ORDER BY created_at DESC, model_id DESC LIMIT 1))
           AS model_id,
       CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS body
FROM score_requests
