WITH sized AS (
    SELECT *, CASE WHEN isfinite(weight) AND isfinite(height) AND height > 0 THEN weight / (height / 100) ** 2 END AS own
    FROM cohort
)
SELECT patient_id,
    list_position(['Female', 'Male'], sex) - 1 AS sex,
    list_position(['Normal', 'Borderline High', 'High'], cholesterol_level) - 1 AS cholesterol_level,
    list_position(['Normal', 'Prediabetes', 'Diabetes'], glucose_level) - 1 AS glucose_level,
    list_position(['Non-Smoker', 'Smoker'], smoking_status) - 1 AS smoking_status,
    list_position(['No/Rarely', 'Yes/Regularly'], alcohol_intake) - 1 AS alcohol_intake,
    list_position(['Inactive/Low', 'Active'], physical_activity) - 1 AS physical_activity,
    list_position(['No Disease', 'Disease'], target) - 1 AS target,
    CASE cholesterol_level WHEN 'Normal' THEN 180 WHEN 'Borderline High' THEN 220 WHEN 'High' THEN 260
    END AS cholesterol_mg_dl,
    CASE glucose_level WHEN 'Normal' THEN 90 WHEN 'Prediabetes' THEN 110 WHEN 'Diabetes' THEN 140 END AS glucose_mg_dl,
    coalesce(own, median(own) OVER ()) AS bmi
FROM sized
