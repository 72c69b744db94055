-- One row per cell of the raw exams; the value is null where it is missing.
SELECT column_name, IF(isfinite(cell), cell, NULL) AS value
FROM (SELECT COLUMNS(* EXCLUDE (id, clinic_id, examined_at, received_at))::DOUBLE FROM exams)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
