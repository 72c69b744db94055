-- Predictions that can be judged, with the patient's features where there are any.
SELECT * EXCLUDE (risk_score, actual_disease, target), risk_score AS score, actual_disease AS diseased,
       score >= 0.381e0 AS flagged,
       CASE WHEN score <= 0.35e0 THEN 'Low' WHEN score <= 0.65e0 THEN 'Moderate' ELSE 'High' END AS risk_level,
       CASE WHEN flagged = (diseased = 1) THEN 'Correct' WHEN flagged THEN 'False Positive'
            ELSE 'False Negative' END AS error_type,
       CASE sex WHEN 0 THEN 'Female' WHEN 1 THEN 'Male' END AS sex_label
FROM predictions LEFT JOIN patient_features USING (patient_id)
WHERE risk_score BETWEEN 0 AND 1 AND actual_disease IN (0, 1)
