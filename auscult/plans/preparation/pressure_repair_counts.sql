WITH repaired AS (
    SELECT ap_hi, ap_lo,
        CASE WHEN ap_hi BETWEEN 700 AND 2500 THEN ap_hi / 10 WHEN ap_hi BETWEEN 7 AND 9 THEN ap_hi * 10
             WHEN ap_hi BETWEEN 10 AND 299 THEN ap_hi END AS hi,
        CASE WHEN ap_lo BETWEEN 400 AND 900 OR ap_lo BETWEEN 1000 AND 1500 THEN ap_lo / 10
             WHEN ap_lo BETWEEN 4 AND 9 THEN ap_lo * 10 WHEN ap_lo BETWEEN 10 AND 299 THEN ap_lo END AS lo
    FROM exams
), readings AS (
    SELECT 'systolic_bp' AS measure, ap_hi AS raw, hi != ap_hi AS rescaled, hi < lo AS swapped,
           IF(hi < lo, lo, hi) AS value, value BETWEEN 70 AND 250 AS inside
    FROM repaired
    UNION ALL
    SELECT 'diastolic_bp', ap_lo, lo != ap_lo, hi < lo, IF(hi < lo, hi, lo) AS value, value BETWEEN 40 AND 150
    FROM repaired
)
SELECT measure, count(*) - count(raw) AS n_null, count(*) FILTER (raw <= 0) AS n_nonpositive,
       count(*) FILTER (raw >= 1000) AS n_extreme, count(*) FILTER (raw BETWEEN 300 AND 999) AS n_decimal,
       count(*) FILTER (raw BETWEEN 1 AND 9) AS n_single_digit, count(*) FILTER (rescaled) AS n_rescaled,
       count(*) FILTER (swapped) AS n_swapped, count(*) FILTER (NOT inside) AS n_out_of_range,
       count(*) FILTER (inside) AS n_valid, avg(value) FILTER (inside) AS mean_valid
FROM readings GROUP BY ALL
