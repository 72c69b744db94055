SELECT row_key AS patient_id, probability AS risk_score, band.risk_group AS risk_level, cutoff AS threshold,
       prediction AS predicted_disease, target AS actual_disease, (prediction = target)::INT AS correct
FROM verdicts WHERE kind = 'patient' AND is_newest
