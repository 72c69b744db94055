SELECT DISTINCT score AS threshold, count(*) OVER falling AS n_flagged, sum(diseased) OVER falling / n_flagged AS ppv,
       sum(diseased) OVER falling / nullif(sum(diseased) OVER (), 0) AS sensitivity,
       ppv * sum(diseased) OVER (PARTITION BY score) / nullif(sum(diseased) OVER (), 0) AS ap_contribution
FROM outcomes WINDOW falling AS (ORDER BY score DESC)
