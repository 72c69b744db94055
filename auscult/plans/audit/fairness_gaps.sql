WITH misses AS (
    SELECT factor, group_name, 100 * count(*) FILTER (NOT flagged) / count(*) AS rate
    FROM protected_groups WHERE diseased = 1 GROUP BY ALL
)
SELECT factor, count(rate) AS n_groups, IF(n_groups > 1, max(rate) - min(rate), NULL) AS fnr_gap,
       IF(n_groups > 1, first(group_name ORDER BY rate DESC, group_name), NULL) AS worst_group,
       IF(n_groups > 1, first(group_name ORDER BY rate, group_name), NULL) AS best_group, fnr_gap < 5 AS passed
FROM (VALUES ('sex'), ('age_group'), ('bp_category')) AS factors(factor) LEFT JOIN misses USING (factor) GROUP BY factor
