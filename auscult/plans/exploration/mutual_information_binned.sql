WITH binned AS (
    SELECT feature, target,
        IF(count(DISTINCT value) OVER (PARTITION BY feature) <= 20, value,
           20 * (rank() OVER (PARTITION BY feature ORDER BY value) - 1) // count(*) OVER (PARTITION BY feature)) AS bin
    FROM feature_values WHERE target IN (0, 1)
), cells AS (
    SELECT feature, bin, count(*) AS n, sum(count(*)) OVER (PARTITION BY feature) AS total,
           sum(count(*)) OVER (PARTITION BY feature, bin) AS in_bin,
           sum(count(*)) OVER (PARTITION BY feature, target) AS in_class
    FROM binned GROUP BY feature, bin, target
)
SELECT feature, sum(n) AS n_rows, count(DISTINCT bin) AS n_bins,
       sum(n / total * ln(n * total / (in_bin * in_class))) AS mutual_info
FROM cells GROUP BY ALL
