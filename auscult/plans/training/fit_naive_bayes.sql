WITH used AS (
    SELECT * FROM feature_values WHERE target IN (0, 1) QUALIFY count(*) OVER (PARTITION BY patient_id) = 14
), classes AS (
    SELECT feature, target AS class, count(*) AS n, avg(value) AS mean,
           var_pop(value) + 1e-9 * (SELECT max(v) FROM (SELECT var_pop(value) AS v FROM used GROUP BY feature)) AS spread
    FROM used GROUP BY feature, target
), posteriors AS (
    SELECT patient_id, target,
           1 / (1 + exp(least(sum((1 - 2 * class) * (ln(n) / 14 - ln(spread) / 2 - (value - mean) ** 2 / (2 * spread))),
                              700))) AS posterior
    FROM used JOIN classes USING (feature) GROUP BY ALL
)
SELECT patient_id, target, IF(posterior < 1e-12, 0, posterior) AS probability FROM posteriors
