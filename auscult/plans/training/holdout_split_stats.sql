WITH draws AS (
    SELECT count(*) AS n, sum(target) AS ones,
           (3 * n + 9) // 10 AS held, (2 * held * ones + n) // (2 * n) AS held_ones,
           (held + 2) // 3 AS val, (2 * val * held_ones + held) // (2 * held) AS val_ones,
           held - val AS rest, held_ones - val_ones AS rest_ones,
           (rest + 1) // 2 AS test, (2 * test * rest_ones + rest) // (2 * rest) AS test_ones
    FROM patient_features WHERE target IN (0, 1)
), sets AS (
    SELECT unnest(['train', 'val', 'test', 'cal']) AS split_name, unnest([n - held, val, test, rest - test]) AS size,
           unnest([ones - held_ones, val_ones, test_ones, rest_ones - test_ones]) AS diseased
    FROM draws
)
SELECT split_name, target, n_rows, 100 * n_rows / nullif(size, 0) AS pct
FROM (SELECT *, unnest([0, 1]) AS target, unnest([size - diseased, diseased]) AS n_rows FROM sets)
