WITH k AS (SELECT src_row, mat_number, regexp_replace(trim(mat_number), '[.]0$', '') AS repaired FROM kanban)
SELECT src_row, mat_number, repaired,
       repaired IN (SELECT mat_number FROM safety_stock WHERE mat_number IS NOT NULL) AS matches_master
FROM k WHERE mat_number <> repaired
