WITH tested AS (
    SELECT * FROM candidates WHERE holdout = 'test'
), cuts AS (
    SELECT model_name, list_transform(
        range(1, 10), lambda k: sorted[k * top // 10 + 1]
            + (sorted[(k * top + 9) // 10 + 1] - sorted[k * top // 10 + 1]) * (k * top % 10) / 10) AS edges
    FROM (SELECT model_name, list(score ORDER BY score) AS sorted, count(*) - 1 AS top FROM tested GROUP BY ALL)
)
SELECT model_name, len(list_filter(edges, lambda edge: edge < score)) AS bin_no, count(*) AS n_rows,
       avg(score) AS mean_score, avg(diseased) AS disease_rate
FROM tested JOIN cuts USING (model_name) GROUP BY ALL
