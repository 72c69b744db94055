WITH used AS (
    SELECT * FROM feature_values WHERE is_score AND target IN (0, 1)
), cuts AS (
    SELECT feature, list_sort(list_distinct(list_transform(
        range(6), lambda k: sorted[k * top // 5 + 1]
            + (sorted[(k * top + 4) // 5 + 1] - sorted[k * top // 5 + 1]) * (k * top % 5) / 5))) AS edges
    FROM (SELECT feature, list(value ORDER BY value) AS sorted, count(*) - 1 AS top FROM used GROUP BY ALL)
), binned AS (
    SELECT *, greatest(len(list_filter(edges, lambda edge: edge < value)), 1) AS bin_no
    FROM used JOIN cuts USING (feature)
)
SELECT feature, bin_no, edges[bin_no] AS lower_edge, coalesce(edges[bin_no + 1], edges[1]) AS upper_edge,
       count(*) AS n_rows, avg(target) AS disease_rate
FROM binned GROUP BY ALL
