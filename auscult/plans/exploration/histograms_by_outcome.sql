WITH extents AS (
    SELECT feature, target, count(*) AS n, IF(feature = 'age_years', 20, 30) AS bins,
           min(value) - IF(min(value) = max(value), 0.5, 0) AS lo, max(value) + IF(min(value) = max(value), 0.5, 0) AS hi
    FROM feature_values WHERE is_measure AND target IN (0, 1) GROUP BY feature, target
), counts AS (
    SELECT feature, target, least(floor((value - lo) * bins / (hi - lo)), bins - 1)::INT AS bin_no, count(*) AS found
    FROM feature_values JOIN extents USING (feature, target) GROUP BY ALL
)
SELECT feature, target, bin_no, lo + bin_no * (hi - lo) / bins AS lower_edge, coalesce(found, 0) AS n_rows,
       n_rows / n / ((hi - lo) / bins) AS density
FROM (SELECT *, unnest(range(bins)) AS bin_no FROM extents) LEFT JOIN counts USING (feature, target, bin_no)
