SELECT feature AS measure, min_allowed, max_allowed, count(*) - count(value) AS n_missing,
       count(*) FILTER (value < min_allowed) AS n_below, count(*) FILTER (value > max_allowed) AS n_above,
       min(value) AS min_value, max(value) AS max_value, n_missing + n_below + n_above = 0 AS passed
FROM cohort_measures JOIN (VALUES
    ('age_years', 30e0, 100e0), ('height', 130, 230), ('weight', 40, 300), ('systolic_bp', 70, 250),
    ('diastolic_bp', 40, 150)
) AS ranges(feature, min_allowed, max_allowed) USING (feature)
GROUP BY feature, min_allowed, max_allowed
