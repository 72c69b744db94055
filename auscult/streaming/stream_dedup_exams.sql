SELECT min(id) AS id, count(*) AS n_copies, age, gender, IF(isnan(height), NULL, height) AS height,
       IF(isnan(weight), NULL, weight) AS weight, ap_hi, ap_lo, cholesterol, gluc, smoke, alco, active, cardio
FROM exams GROUP BY ALL
