SELECT date_trunc('week', make_timestamp(epoch_us(scored_at)))::DATE AS week_start, coalesce(sex_label, 'Unknown') AS sex,
       count(*) FILTER (flagged AND diseased = 1) AS tp, count(*) FILTER (flagged AND diseased = 0) AS fp,
       count(*) FILTER (NOT flagged AND diseased = 0) AS tn, count(*) FILTER (NOT flagged AND diseased = 1) AS fn,
       fn / nullif(tp + fn, 0) AS fnr, fp / nullif(fp + tn, 0) AS fpr, avg((score - diseased) ** 2) AS brier
FROM outcomes WHERE scored_at IS NOT NULL GROUP BY 1, 2
