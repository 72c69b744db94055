SELECT row_key AS request_id, model_id, probability, prediction, band.risk_group FROM verdicts WHERE kind = 'request'
