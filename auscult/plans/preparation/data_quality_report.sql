SELECT column_name, IF(column_name IN ('height', 'weight'), 'double', 'int') AS data_type, count(*) AS n_rows,
       count(*) - count(value) AS n_missing, 100 * n_missing / n_rows AS missing_pct,
       count(DISTINCT value) AS n_distinct, row_number() OVER (ORDER BY n_missing DESC, column_name) AS missing_rank
FROM exam_cells GROUP BY column_name
