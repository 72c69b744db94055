WITH points AS (
    SELECT DISTINCT score AS threshold, sum(diseased) OVER falling AS tp, sum(1 - diseased) OVER falling AS fp,
           sum(1 - diseased) OVER () - fp AS tn, sum(diseased) OVER () - tp AS fn
    FROM outcomes WINDOW falling AS (ORDER BY score DESC)
)
SELECT *, tp / (tp + fn) AS sensitivity, tn / (tn + fp) AS specificity, fn / (tp + fn) AS fnr, tp / (tp + fp) AS ppv,
       tn / greatest(tn + fn, 1) AS npv, 2 * tp / (2 * tp + fp + fn) AS f1, (tp + tn) / (tp + fp + tn + fn) AS accuracy,
       sensitivity + specificity - 1 AS youden_j
FROM points WHERE tp + fn > 0 AND fp + tn > 0 AND 5 * tp >= 4 * (tp + fn)
ORDER BY tp * tn - fp * fn DESC, threshold DESC LIMIT 1
