WITH readings AS (
    SELECT measure, value AS raw, low, high,
        CASE WHEN measure = 'age_years' THEN value / 365.25e0
             WHEN measure = 'height' AND value BETWEEN 1 AND 2.5 THEN value * 100
             WHEN measure = 'height' AND value BETWEEN 1000 AND 2500 THEN value / 10
             WHEN measure = 'weight' AND value BETWEEN 400 AND 3000 THEN value / 10 ELSE value END AS repaired,
        CASE WHEN repaired BETWEEN low AND high THEN repaired END AS kept
    FROM exam_cells JOIN (VALUES
        ('height', 'height', 130, 230), ('weight', 'weight', 40, 300), ('age', 'age_years', 30, 100)
    ) AS limits(column_name, measure, low, high) USING (column_name)
)
SELECT measure, count(*) - count(raw) AS n_missing, count(*) FILTER (raw <= 0) AS n_nonpositive,
       count(*) FILTER (measure != 'age_years' AND repaired != raw) AS n_rescaled,
       count(*) FILTER (raw > 0 AND repaired < low) AS n_too_low, count(*) FILTER (repaired > high) AS n_too_high,
       count(kept) AS n_valid, avg(kept) AS mean_valid, median(kept) AS median_valid, stddev_samp(kept) AS std_valid
FROM readings GROUP BY ALL
