WITH flagged AS (
    SELECT coalesce(clinic_name, 'Unknown') AS clinic, coalesce(area, 'Unknown') AS area, 'All' AS "all",
        isfinite(height + weight + age + gender + ap_hi + ap_lo + cholesterol + gluc + smoke + alco + active + cardio)
            IS NOT TRUE AS incomplete,
        isfinite(height) AND height NOT BETWEEN 130 AND 230 OR isfinite(weight) AND weight NOT BETWEEN 40 AND 300
            OR ap_hi NOT BETWEEN 70 AND 250 OR ap_lo NOT BETWEEN 40 AND 150 OR age / 365.25e0 NOT BETWEEN 30 AND 100
            AS implausible,
        id > min(id) OVER (PARTITION BY age, gender, IF(isnan(height), NULL, height), IF(isnan(weight), NULL, weight),
                           ap_hi, ap_lo, cholesterol, gluc, smoke, alco, active, cardio) AS duplicate,
        received_at > examined_at + INTERVAL 24 HOURS AS late
    FROM exams LEFT JOIN clinics USING (clinic_id)
)
SELECT scope, group_name, count(*) AS n_exams, count(*) FILTER (incomplete) AS n_incomplete,
       count(*) FILTER (implausible) AS n_implausible, count(*) FILTER (duplicate) AS n_duplicate,
       count(*) FILTER (late) AS n_late
FROM flagged UNPIVOT (group_name FOR scope IN (clinic, area, "all")) GROUP BY ALL
