WITH extents AS (
    SELECT feature, IF(feature = 'age_years', 20, 30) AS bins,
           min(value) - IF(min(value) = max(value), 0.5, 0) AS lo, max(value) + IF(min(value) = max(value), 0.5, 0) AS hi
    FROM feature_values WHERE is_measure GROUP BY feature
), counts AS (
    SELECT feature, least(floor((value - lo) * bins / (hi - lo)), bins - 1)::INT AS bin_no, count(*) AS found
    FROM feature_values JOIN extents USING (feature) GROUP BY ALL
)
SELECT feature, bin_no, lo + bin_no * (hi - lo) / bins AS lower_edge,
       IF(bin_no = bins - 1, hi, lo + (bin_no + 1) * (hi - lo) / bins) AS upper_edge, coalesce(found, 0) AS n_rows
FROM (SELECT *, unnest(range(bins)) AS bin_no FROM extents) LEFT JOIN counts USING (feature, bin_no)
