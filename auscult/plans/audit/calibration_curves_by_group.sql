WITH grouped AS (
    SELECT score, diseased, len(list_filter(range(1, 10), lambda k: k / 10 < score)) AS bin_no,
           'All' AS "all", sex_label AS sex, risk_level,
           CASE WHEN isnan(age_years) OR age_years <= 0 THEN NULL
                WHEN age_years <= 45 THEN 'Young' WHEN age_years <= 60 THEN 'Middle'
                WHEN age_years <= 100 THEN 'Elderly' END AS age_group
    FROM outcomes
)
SELECT factor, group_name, bin_no, count(*) AS n_rows, avg(score) AS mean_score, avg(diseased) AS disease_rate
FROM grouped UNPIVOT (group_name FOR factor IN ("all", sex, risk_level, age_group)) GROUP BY ALL
