SELECT DISTINCT score AS threshold, sum(diseased) OVER falling AS tp, sum(1 - diseased) OVER falling AS fp,
       tp / nullif(sum(diseased) OVER (), 0) AS tpr, fp / nullif(sum(1 - diseased) OVER (), 0) AS fpr
FROM outcomes WINDOW falling AS (ORDER BY score DESC)
