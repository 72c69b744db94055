SELECT request_id,
    coalesce(numbers[1], 120) AS systolic_bp, coalesce(numbers[2], 80) AS diastolic_bp,
    coalesce(numbers[3], 50) AS age_years, coalesce(numbers[4], 25) AS bmi,
    coalesce(numbers[5], 0) AS systolic_age_risk, coalesce(numbers[6], 0) AS diastolic_age_risk,
    coalesce(numbers[7], 0) AS metabolic_syndrome_score, coalesce(numbers[8], 0) AS low_risk_paradox_score,
    coalesce(numbers[9], 1) AS sex, coalesce(numbers[10], 1) AS cholesterol_level,
    coalesce(numbers[11], 1) AS glucose_level, coalesce(numbers[12], 1) AS smoking_status,
    coalesce(numbers[13], 1) AS alcohol_intake, coalesce(numbers[14], 2) AS physical_activity,
    14 - list_count(numbers) AS n_defaulted
FROM request_numbers
