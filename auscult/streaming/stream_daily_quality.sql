SELECT make_timestamp(epoch_us(coalesce(examined_at, received_at)))::DATE AS exam_date, count(*) AS n_exams,
    count(*) FILTER (
        isfinite(height + weight + age + gender + ap_hi + ap_lo + cholesterol + gluc + smoke + alco + active + cardio)
        IS NOT TRUE) AS n_incomplete,
    count(*) FILTER (ap_hi NOT BETWEEN 70 AND 250 OR ap_lo NOT BETWEEN 40 AND 150 OR ap_hi < ap_lo) AS n_bad_pressure,
    count(*) FILTER (
        isfinite(height) AND height NOT BETWEEN 130 AND 230 OR isfinite(weight) AND weight NOT BETWEEN 40 AND 300
    ) AS n_bad_body,
    count(*) FILTER (received_at > examined_at + INTERVAL 24 HOURS) AS n_late
FROM exams GROUP BY ALL
