WITH distinct_exams AS (
    SELECT min(id) AS id, age, gender, IF(isnan(height), NULL, height) AS height, IF(isnan(weight), NULL, weight) AS weight,
           ap_hi, ap_lo, cholesterol, gluc, smoke, alco, active, cardio
    FROM exams GROUP BY ALL
), repaired AS (
    SELECT *,
        CASE WHEN ap_hi BETWEEN 700 AND 2500 THEN ap_hi / 10 WHEN ap_hi BETWEEN 7 AND 9 THEN ap_hi * 10
             WHEN ap_hi BETWEEN 10 AND 299 THEN ap_hi END AS hi,
        CASE WHEN ap_lo BETWEEN 400 AND 900 OR ap_lo BETWEEN 1000 AND 1500 THEN ap_lo / 10
             WHEN ap_lo BETWEEN 4 AND 9 THEN ap_lo * 10 WHEN ap_lo BETWEEN 10 AND 299 THEN ap_lo END AS lo,
        CASE WHEN height BETWEEN 1 AND 2.5 THEN height * 100 WHEN height BETWEEN 1000 AND 2500 THEN height / 10
             ELSE height END AS cm,
        CASE WHEN weight BETWEEN 400 AND 3000 THEN weight / 10 ELSE weight END AS kg,
        IF(hi < lo, lo, hi) AS systolic,
        IF(hi < lo, hi, lo) AS diastolic
    FROM distinct_exams
)
SELECT id,
    CASE WHEN age / 365.25e0 BETWEEN 30 AND 100 THEN age / 365.25e0 END AS age_years,
    CASE WHEN cm BETWEEN 130 AND 230 THEN cm END AS height,
    CASE WHEN kg BETWEEN 40 AND 300 THEN kg END AS weight,
    CASE WHEN systolic BETWEEN 70 AND 250 THEN systolic END AS systolic_bp,
    CASE WHEN diastolic BETWEEN 40 AND 150 THEN diastolic END AS diastolic_bp,
    CASE gender WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' END AS sex,
    CASE cholesterol WHEN 1 THEN 'Normal' WHEN 2 THEN 'Borderline High' WHEN 3 THEN 'High' END AS cholesterol_level,
    CASE gluc WHEN 1 THEN 'Normal' WHEN 2 THEN 'Prediabetes' WHEN 3 THEN 'Diabetes' END AS glucose_level,
    CASE smoke WHEN 0 THEN 'Non-Smoker' WHEN 1 THEN 'Smoker' END AS smoking_status,
    CASE alco WHEN 0 THEN 'No/Rarely' WHEN 1 THEN 'Yes/Regularly' END AS alcohol_intake,
    CASE active WHEN 0 THEN 'Inactive/Low' WHEN 1 THEN 'Active' END AS physical_activity,
    CASE cardio WHEN 0 THEN 'No Disease' WHEN 1 THEN 'Disease' END AS target
FROM repaired
